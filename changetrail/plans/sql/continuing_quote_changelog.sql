-- uses: quote_states
WITH steps AS (
    SELECT lag(snapshot_id) OVER keys AS ts1, snapshot_id AS ts2, quote, lag(parts) OVER keys AS old_parts, parts,
        lag(status) OVER keys AS old_status, status AS new_status
    FROM quote_states JOIN valid_snapshots USING (snapshot_id)
    WINDOW keys AS (PARTITION BY quote ORDER BY snapshot_id)
    QUALIFY ts1 IS NOT NULL
), status_steps AS (
    SELECT lag(snapshot_id) OVER keys AS ts1, snapshot_id AS ts2, quote, parts AS old_parts, parts,
        lag(status) OVER keys AS old_status, status AS new_status
    FROM quote_states JOIN valid_snapshots USING (snapshot_id)
    WHERE has_status
    WINDOW keys AS (PARTITION BY quote ORDER BY snapshot_id)
    QUALIFY ts1 IS NOT NULL
), events AS (
    SELECT *, 'Added' AS change_type, unnest([p FOR p IN parts IF NOT list_contains(old_parts, p)]) AS part_number
    FROM steps
    UNION ALL
    SELECT *, 'Removed', unnest([p FOR p IN old_parts IF NOT list_contains(parts, p)]) FROM steps
    UNION ALL
    SELECT *, 'Status Changed', NULL FROM status_steps WHERE old_status IS DISTINCT FROM new_status
)
SELECT ts1, ts2, quote.*, change_type, part_number, if(part_number IS NULL, change_type, NULL) AS details,
    old_status, new_status
FROM events
