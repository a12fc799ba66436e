WITH trimmed AS (
    SELECT list_id, '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$' AS padding,
        regexp_replace(coalesce(parts_text, ''), padding, '', 'g') AS text
    FROM part_lists
), split AS (
    SELECT list_id, [
        regexp_replace(piece, padding, '', 'g')
        FOR piece IN if(text LIKE '{%}', string_split(text[2:-2], ','), [text])
    ] AS pieces
    FROM trimmed
), sets AS (
    SELECT list_id, list_sort(list_distinct([piece FOR piece IN pieces IF piece <> ''])) AS parts FROM split
)
SELECT *, concat('{', array_to_string(parts, ', '), '}') AS canonical_text FROM sets
