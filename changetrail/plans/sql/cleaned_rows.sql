-- Every delivered row of the feed with its cells cleaned and its values shortened.
WITH tidy AS (
    SELECT *, [
        regexp_replace(trim(regexp_replace(cell, '[\t-\r\x1c-\x1f\x85\pZ]+', ' ', 'g'), ' '), '\\(&[lg]t;)', '\1', 'g')
        FOR cell IN [action_user, action_date_raw, attribute, original_value, new_value]
    ] AS texts
    FROM raw_changes
), cleaned AS (
    SELECT *, [if(text IN ('', '_-nothing-_', '- nothing -', '—', '–'), NULL, text) FOR text IN texts] AS cells
    FROM tidy
)
SELECT transaction_id, row_seq, action_seq, cells[1] AS action_user, cells[2] AS action_date_raw,
    cells[3] AS attribute,
    if(length(cells[4]) > 50, left(cells[4], 38) || '…[TRUNCATED]', cells[4]) AS original_value,
    if(length(cells[5]) > 50, left(cells[5], 38) || '…[TRUNCATED]', cells[5]) AS new_value,
    received_at
FROM cleaned
