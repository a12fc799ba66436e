-- uses: is_noise
SELECT transaction_id, row_seq, attribute, n.original_value, n.new_value
FROM clean_cell_text JOIN is_noise n USING (transaction_id, row_seq)
WHERE NOT (original_is_noise AND new_is_noise)
