-- The Jaccard similarity of the first part sets of every two quotes with five parts or more that share one.
-- uses: quote_states
WITH starts AS (
    SELECT quote.quote_number, parts FROM quote_states
    WHERE quote.quote_number IS NOT NULL
    QUALIFY snapshot_id = min(snapshot_id) OVER (PARTITION BY quote.quote_number)
), members AS (
    SELECT *, count(*) OVER (PARTITION BY quote_number) AS size
    FROM (SELECT DISTINCT quote_number, unnest(parts) AS part FROM starts)
    QUALIFY size >= 5
)
SELECT a.quote_number, a.size AS part_count, b.quote_number AS similar_quote,
    count(*) / (a.size + b.size - count(*)) AS similarity
FROM members a JOIN members b ON a.part = b.part AND a.quote_number <> b.quote_number
GROUP BY a.quote_number, a.size, b.quote_number, b.size
