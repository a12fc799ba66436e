-- uses: clean_changes
WITH counted AS (
    SELECT *, count(*) OVER (PARTITION BY owner, quote_number, attribute) AS attribute_count
    FROM clean_changes
    WHERE quote_number IS NOT NULL
)
SELECT owner, (row_number() OVER (PARTITION BY owner ORDER BY count(*) DESC, quote_number))::INTEGER AS rank,
    quote_number, count(*) AS edit_count,
    first(attribute ORDER BY attribute_count DESC, attribute) FILTER (attribute IS NOT NULL) AS top_attribute,
    max(action_ts) AS last_edit_ts
FROM counted
GROUP BY owner, quote_number
QUALIFY rank <= 5
