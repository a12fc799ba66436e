-- uses: judged_rows, quote_key_lookup
SELECT action_ts, attribute, original_num, original_text, new_num, new_text,
    quote_number, owner, opportunity_number, version
FROM judged_rows JOIN quote_key_lookup USING (transaction_id)
WHERE dropped_as IS NULL
GROUP BY date_identity, 1, 2, 3, 4, 5, 6, 7, 8, 9, 10
