-- uses: clean_cell_text, quote_key_lookup
SELECT transaction_id, row_seq, attribute, original_value, new_value, quote_number, owner, opportunity_number, version
FROM clean_cell_text JOIN quote_key_lookup USING (transaction_id)
