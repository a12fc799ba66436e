SELECT DISTINCT *
FROM snapshot_lines
WHERE snapshot_id = (
    SELECT max(snapshot_id) FROM (SELECT * FROM snapshot_files ORDER BY arrived_at DESC, snapshot_id DESC OFFSET 1)
)
