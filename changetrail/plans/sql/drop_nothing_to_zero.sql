-- uses: is_zero
SELECT transaction_id, row_seq, attribute, original_value, z.new_value
FROM clean_cell_text JOIN is_zero z USING (transaction_id, row_seq)
WHERE NOT (z.is_zero AND contains(translate(coalesce(original_value, ''), 'NOTHIG', 'nothig'), 'nothing'))
