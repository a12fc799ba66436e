SELECT transaction_id, row_seq, regexp_replace(COLUMNS('attribute|.*_value'), '\\(&[lg]t;)', '\1', 'g') AS "\0"
FROM raw_changes
