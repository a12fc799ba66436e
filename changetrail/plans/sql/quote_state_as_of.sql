-- uses: dated_edits
WITH past AS (SELECT * FROM dated_edits WHERE action_ts <= TIMESTAMP '2024-04-01 00:00:00')
SELECT transaction_id, attribute, new_num AS value_num, new_text AS value_text, action_ts AS set_at
FROM past
QUALIFY row_number() OVER (PARTITION BY transaction_id, attribute ORDER BY action_ts DESC, row_seq DESC) = 1
UNION ALL
SELECT transaction_id, attribute, original_num, original_text, NULL
FROM dated_edits ANTI JOIN past USING (transaction_id, attribute)
WHERE transaction_id IN (SELECT transaction_id FROM past)
QUALIFY row_number() OVER (PARTITION BY transaction_id, attribute ORDER BY action_ts, row_seq) = 1
