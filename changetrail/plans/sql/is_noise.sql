-- uses: classify_values
SELECT transaction_id, row_seq, original_value, new_value,
    coalesce(o.is_noise, true) AS original_is_noise, coalesce(n.is_noise, true) AS new_is_noise
FROM clean_cell_text
LEFT JOIN classify_values o ON o.value = original_value
LEFT JOIN classify_values n ON n.value = new_value
