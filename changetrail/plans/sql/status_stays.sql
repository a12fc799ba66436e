-- Each stay of a transaction in a status, by the audit trail.
-- uses: dated_edits
SELECT *, date_diff('second', action_ts, lead(action_ts) OVER in_order) AS seconds
FROM (
    SELECT transaction_id, action_ts, row_seq, new_text AS status
    FROM dated_edits
    WHERE attribute = 'Status' AND new_text IS NOT NULL
    QUALIFY new_text IS DISTINCT FROM lag(new_text) OVER (PARTITION BY transaction_id ORDER BY action_ts, row_seq)
)
WINDOW in_order AS (PARTITION BY transaction_id ORDER BY action_ts, row_seq)
