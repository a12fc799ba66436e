-- uses: valid_lines
WITH cells AS (
    SELECT snapshot_id, quote, row_seq,
        unnest(['status', 'owner', 'customer']) AS field, unnest([status, owner, customer]) AS value
    FROM valid_lines
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY snapshot_id, quote, field, value) AS lines,
        arg_min(value, row_seq) OVER (PARTITION BY snapshot_id, quote, field) AS chosen_value
    FROM cells
    WHERE value IS NOT NULL
)
SELECT snapshot_id, quote.*, field, count(DISTINCT value) AS value_count, chosen_value,
    first(value ORDER BY lines DESC, value) AS majority_value,
    count(*) FILTER (value <> chosen_value) AS overruled_lines
FROM counted
GROUP BY ALL
HAVING value_count > 1
