-- The Sales rows of all key reports that name a transaction, each once.
SELECT * FROM (
    SELECT DISTINCT * REPLACE (
        regexp_replace(transaction_id, '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g') AS transaction_id
    )
    FROM key_report_rows
    WHERE classification = 'Sales'
)
WHERE transaction_id <> ''
