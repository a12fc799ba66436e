-- uses: judged_rows
SELECT * EXCLUDE (date_identity, dropped_as)
FROM judged_rows
WHERE dropped_as IS NULL
QUALIFY row_seq = min(row_seq) OVER (
    PARTITION BY transaction_id, attribute, original_num, original_text, new_num, new_text, date_identity
)
