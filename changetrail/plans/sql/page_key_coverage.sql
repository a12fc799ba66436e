-- uses: quote_key_lookup
WITH saved AS (
    SELECT regexp_replace(file_name, '\.html?$', '') AS id
    FROM history_pages
    WHERE file_name LIKE '%.htm' OR file_name LIKE '%.html'
), ids AS (
    SELECT id FROM saved UNION SELECT transaction_id FROM raw_changes UNION SELECT transaction_id FROM quote_key_lookup
), counted AS (
    SELECT id,
        (SELECT count(*) FROM saved WHERE saved.id = ids.id) AS page_count,
        (SELECT count(DISTINCT row_seq) FROM raw_changes WHERE transaction_id = ids.id) AS raw_row_count
    FROM ids
)
SELECT id AS transaction_id,
    CASE
        WHEN k.transaction_id IS NULL THEN 'orphan'
        WHEN page_count = 0 AND raw_row_count = 0 THEN 'missing'
        ELSE 'covered'
    END AS coverage,
    page_count, raw_row_count, owner
FROM counted LEFT JOIN quote_key_lookup k ON k.transaction_id = id
