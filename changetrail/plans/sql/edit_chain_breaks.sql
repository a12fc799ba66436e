-- uses: dated_edits
SELECT transaction_id, row_seq, attribute, action_ts, lag(row_seq) OVER field AS previous_row_seq,
    lag(new_num) OVER field AS expected_num, lag(new_text) OVER field AS expected_text, original_num, original_text
FROM dated_edits
WINDOW field AS (PARTITION BY transaction_id, attribute ORDER BY action_ts, row_seq)
QUALIFY previous_row_seq IS NOT NULL AND was IS DISTINCT FROM lag(became) OVER field
