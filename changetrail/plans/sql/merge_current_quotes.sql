-- uses: quote_states
SELECT quote.*, parts, status, owner, min(snapshot_id) OVER keys AS first_seen, snapshot_id AS last_seen,
    count(*) OVER keys AS snapshot_count, snapshot_id = (SELECT max(snapshot_id) FROM valid_snapshots) AS is_listed
FROM quote_states
WINDOW keys AS (PARTITION BY quote)
QUALIFY snapshot_id = max(snapshot_id) OVER keys
