-- The edits from a number other than zero to a number, with their relative change.
-- uses: clean_edit_log
SELECT transaction_id, row_seq, attribute, original_num, new_num, (new_num - original_num) / abs(original_num) AS change
FROM clean_edit_log
WHERE attribute IS NOT NULL AND new_num IS NOT NULL AND original_num <> 0
