-- uses: dated_edits, quote_key_lookup
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY action_ts, row_seq) AS edit_no FROM dated_edits
)
SELECT e.transaction_id, e.row_seq, k.quote_number, k.owner, e.action_user, e.action_ts, e.attribute,
    e.original_num, e.original_text, e.new_num, e.new_text, s.new_text AS status, s.action_ts AS status_since
FROM numbered e
ASOF JOIN (SELECT * FROM numbered WHERE attribute = 'Status') s
    ON s.transaction_id = e.transaction_id AND e.edit_no > s.edit_no
JOIN quote_key_lookup k ON k.transaction_id = e.transaction_id
WHERE e.attribute <> 'Status' AND s.new_text IN ('Approved', 'Sent', 'Won') AND e.was IS DISTINCT FROM e.became
