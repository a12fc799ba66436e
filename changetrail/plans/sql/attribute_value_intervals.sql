-- uses: dated_edits
WITH instants AS (
    SELECT * FROM dated_edits
    QUALIFY row_seq = max(row_seq) OVER (PARTITION BY transaction_id, attribute, action_ts)
), starts AS (
    SELECT * FROM instants
    QUALIFY became IS DISTINCT FROM lag(became) OVER (PARTITION BY transaction_id, attribute ORDER BY action_ts)
)
SELECT transaction_id, attribute, action_ts AS valid_from,
    lead(action_ts) OVER (PARTITION BY transaction_id, attribute ORDER BY action_ts) AS valid_to,
    new_num AS value_num, new_text AS value_text
FROM starts
