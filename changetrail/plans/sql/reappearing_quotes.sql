-- uses: quote_states
SELECT quote.*, lag(snapshot_id) OVER keys AS last_seen, snapshot_id AS returned_in,
    snapshot_no - lag(snapshot_no) OVER keys - 1 AS missed_snapshots, parts = lag(parts) OVER keys AS same_parts
FROM quote_states
WINDOW keys AS (PARTITION BY quote ORDER BY snapshot_id)
QUALIFY missed_snapshots > 0
