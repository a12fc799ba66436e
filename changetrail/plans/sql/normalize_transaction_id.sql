SELECT report_name, row_seq, transaction_id,
    nullif(regexp_replace(transaction_id, '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g'), '') AS clean_id
FROM key_report_rows
