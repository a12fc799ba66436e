-- uses: judged_rows
SELECT transaction_id, row_seq, original_num, original_text, new_num, new_text FROM judged_rows
