-- uses: dated_edits
SELECT transaction_id, row_seq, attribute, action_ts, original_num, original_text, new_num, new_text,
    lead(row_seq) OVER field AS revert_row_seq,
    date_diff('second', action_ts, lead(action_ts) OVER field) AS seconds_lasted
FROM dated_edits
WHERE was IS DISTINCT FROM became
WINDOW field AS (PARTITION BY transaction_id, attribute ORDER BY action_ts, row_seq)
QUALIFY lead(was) OVER field IS NOT DISTINCT FROM became AND lead(became) OVER field IS NOT DISTINCT FROM was
