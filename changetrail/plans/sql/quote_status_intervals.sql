-- uses: quote_states
WITH series AS (
    SELECT snapshot_id, captured_at, row_number() OVER (ORDER BY snapshot_id) AS place
    FROM valid_snapshots
    WHERE has_status
), marked AS (
    SELECT quote, status, place,
        place - 1 IS DISTINCT FROM lag(place) OVER keys OR status IS DISTINCT FROM lag(status) OVER keys AS opens
    FROM quote_states JOIN series USING (snapshot_id)
    WINDOW keys AS (PARTITION BY quote ORDER BY place)
), runs AS (
    SELECT quote, status, min(place) AS first_place, count(*) AS snapshot_count
    FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY quote ORDER BY place) AS run FROM marked)
    GROUP BY quote, status, run
)
SELECT quote.*, status, f.snapshot_id AS from_snapshot, u.snapshot_id AS until_snapshot,
    f.captured_at AS valid_from, u.captured_at AS valid_to, snapshot_count
FROM runs
JOIN series f ON f.place = first_place
LEFT JOIN series u ON u.place = first_place + snapshot_count
