WITH tidy AS (
    SELECT transaction_id, row_seq, regexp_replace(
        trim(regexp_replace(COLUMNS('attribute|.*_value'), '[\t-\r\x1c-\x1f\x85\pZ]+', ' ', 'g'), ' '),
        '\\(&[lg]t;)', '\1', 'g'
    ) AS "\0"
    FROM raw_changes
)
SELECT transaction_id, row_seq,
    nullif(regexp_replace(COLUMNS('attribute|.*_value'), '^(_-nothing-_|- nothing -|—|–)$', ''), '') AS "\0"
FROM tidy
