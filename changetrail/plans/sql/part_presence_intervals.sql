-- uses: quote_states
WITH held AS (
    SELECT *, snapshot_no - row_number() OVER (PARTITION BY quote, part ORDER BY snapshot_no) AS run
    FROM (SELECT quote, snapshot_id, snapshot_no, unnest(parts) AS part FROM quote_states)
), runs AS (
    SELECT quote, part, min(snapshot_id) AS first_id, max(snapshot_no) AS last_no, count(*) AS snapshot_count
    FROM held
    GROUP BY quote, part, run
)
SELECT quote.*, part AS part_number, first_id AS from_snapshot, snapshot_id AS until_snapshot, snapshot_count
FROM runs LEFT JOIN valid_snapshots ON snapshot_no = last_no + 1
