-- uses: classify_values
SELECT transaction_id, row_seq, new_value, coalesce(v.is_zero, false) AS is_zero
FROM clean_cell_text LEFT JOIN classify_values v ON v.value = new_value
