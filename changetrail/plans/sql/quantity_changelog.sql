-- uses: valid_lines
WITH amounts AS (
    SELECT snapshot_id, snapshot_no, quote, part, sum(quantity)::BIGINT AS quantity, count(*) AS lines
    FROM valid_lines
    GROUP BY ALL
)
SELECT o.snapshot_id AS ts1, n.snapshot_id AS ts2, unnest(n.quote), n.part AS part_number,
    o.quantity AS old_quantity, n.quantity AS new_quantity, o.lines AS old_lines, n.lines AS new_lines
FROM amounts o
JOIN amounts n ON n.snapshot_no = o.snapshot_no + 1 AND n.quote IS NOT DISTINCT FROM o.quote AND n.part = o.part
WHERE o.quantity IS DISTINCT FROM n.quantity OR o.lines <> n.lines
