-- uses: cleaned_rows
SELECT transaction_id, row_seq, attribute, original_value, new_value FROM cleaned_rows
