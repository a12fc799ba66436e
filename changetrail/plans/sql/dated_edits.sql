-- The edits with a time and an attribute, with each side's value as one comparable struct.
-- uses: clean_edit_log
SELECT *, {'num': original_num, 'text': original_text} AS was, {'num': new_num, 'text': new_text} AS became
FROM clean_edit_log
WHERE action_ts IS NOT NULL AND attribute IS NOT NULL
