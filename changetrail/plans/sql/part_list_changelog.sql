-- uses: parse_part_lists
WITH states AS (
    SELECT snapshot_id, struct_pack(quote_number, opportunity_number, version) AS quote,
        list_distinct(flatten(list(parts))) AS parts, arg_min(status, list_id) AS status
    FROM part_lists JOIN parse_part_lists USING (list_id)
    GROUP BY ALL
), pairs AS (
    SELECT lag(snapshot_id) OVER (ORDER BY snapshot_id) AS ts1, snapshot_id AS ts2
    FROM (SELECT DISTINCT snapshot_id FROM part_lists)
    QUALIFY ts1 IS NOT NULL
), steps AS (
    SELECT c.*, o.status AS old_status, n.status AS new_status,
        coalesce(o.parts, []) AS old_parts, coalesce(n.parts, []) AS new_parts
    FROM (SELECT DISTINCT ts1, ts2, quote FROM pairs JOIN states ON snapshot_id IN (ts1, ts2)) c
    LEFT JOIN states o ON o.snapshot_id = ts1 AND o.quote IS NOT DISTINCT FROM c.quote
    LEFT JOIN states n ON n.snapshot_id = ts2 AND n.quote IS NOT DISTINCT FROM c.quote
), events AS (
    SELECT *, 'Added' AS change_type, unnest([p FOR p IN new_parts IF NOT list_contains(old_parts, p)]) AS part_number
    FROM steps
    UNION ALL
    SELECT *, 'Removed', unnest([p FOR p IN old_parts IF NOT list_contains(new_parts, p)]) FROM steps
    UNION ALL
    SELECT *, 'Status Changed', NULL FROM steps WHERE old_status IS DISTINCT FROM new_status
)
SELECT ts1, ts2, quote.*, change_type, part_number, if(part_number IS NULL, change_type, NULL) AS details,
    old_status, new_status
FROM events
