-- The exports that have all required columns, numbered by label.
SELECT snapshot_id, captured_at, header, list_contains(header, 'Status') AS has_status,
    row_number() OVER (ORDER BY snapshot_id) AS snapshot_no
FROM snapshot_files
WHERE list_has_all(header, ['Quote Number', 'Opportunity Number', 'Version Number', 'Part Number'])
