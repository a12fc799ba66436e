-- Each line of a valid snapshot once, with its clean part and with its quote key as one struct.
-- uses: valid_snapshots
SELECT DISTINCT l.*, snapshot_no, struct_pack(quote_number, opportunity_number, version) AS quote,
    nullif(nullif(
        regexp_replace(part_number, '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g'), ''
    ), 'nan') AS part
FROM snapshot_lines l JOIN valid_snapshots USING (snapshot_id)
