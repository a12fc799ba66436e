-- uses: parse_action_dates
SELECT transaction_id, row_seq, action_date_raw, action_ts
FROM clean_cell_text LEFT JOIN parse_action_dates USING (action_date_raw)
