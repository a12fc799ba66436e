SELECT snapshot_id, row_seq, nullif(nullif(
    regexp_replace(part_number, '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g'), ''
), 'nan') AS part_number
FROM snapshot_lines
