-- Neighbouring valid snapshots, and with `is_monthly` the neighbouring month ends.
-- uses: valid_snapshots
SELECT is_monthly, lag(snapshot_id) OVER series AS ts1, snapshot_id AS ts2,
    lag(captured_at) OVER series AS old_time, captured_at AS new_time,
    list_intersect(header, lag(header) OVER series) AS shared_header
FROM (
    SELECT *, false AS is_monthly FROM valid_snapshots
    UNION ALL
    SELECT *, true FROM valid_snapshots
    QUALIFY snapshot_id = max(snapshot_id) OVER (PARTITION BY date_trunc('month', captured_at))
)
WINDOW series AS (PARTITION BY is_monthly ORDER BY snapshot_id)
QUALIFY ts1 IS NOT NULL
