SELECT transaction_id, row_seq,
    trim(regexp_replace(COLUMNS('attribute|.*_value'), '[\t-\r\x1c-\x1f\x85\pZ]+', ' ', 'g'), ' ') AS "\0"
FROM raw_changes
