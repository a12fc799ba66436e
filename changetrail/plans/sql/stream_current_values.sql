-- uses: judged_rows
SELECT transaction_id, attribute, new_num AS value_num, new_text AS value_text, action_ts, row_seq, action_user
FROM judged_rows
WHERE dropped_as IS NULL AND attribute IS NOT NULL AND action_ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY transaction_id, attribute ORDER BY action_ts DESC, row_seq DESC) = 1
