WITH exports AS (
    SELECT snapshot_id, row_number() OVER (ORDER BY arrived_at, snapshot_id) AS arrival,
        (SELECT count(DISTINCT row_seq) FROM snapshot_lines l WHERE l.snapshot_id = f.snapshot_id) AS line_count
    FROM snapshot_files f
)
SELECT e.snapshot_id, e.line_count, max(p.snapshot_id) AS previous_snapshot_id,
    coalesce(arg_max(p.line_count, p.snapshot_id), 0) AS previous_line_count
FROM exports e LEFT JOIN exports p ON p.arrival < e.arrival
GROUP BY ALL
