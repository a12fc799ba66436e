-- uses: valid_snapshots
SELECT ids.snapshot_id, f.snapshot_id IS NOT NULL AS is_listed,
    CASE WHEN is_listed THEN [
        name FOR name IN ['Quote Number', 'Opportunity Number', 'Version Number', 'Part Number']
        IF NOT list_contains(f.header, name)
    ] END AS missing_columns,
    v.snapshot_id IS NOT NULL AS is_valid, coalesce(list_contains(f.header, 'Status'), false) AS has_status,
    (SELECT count(DISTINCT row_seq) FROM snapshot_lines l WHERE l.snapshot_id = ids.snapshot_id) AS line_count,
    (SELECT max(p.snapshot_id) FROM valid_snapshots p WHERE p.snapshot_id < v.snapshot_id) AS previous_valid
FROM (SELECT snapshot_id FROM snapshot_files UNION SELECT snapshot_id FROM snapshot_lines) ids
LEFT JOIN snapshot_files f ON f.snapshot_id = ids.snapshot_id
LEFT JOIN valid_snapshots v ON v.snapshot_id = ids.snapshot_id
