-- uses: valid_lines
WITH prices AS (
    SELECT snapshot_id, snapshot_no, quote, part, arg_min(unit_price, row_seq) AS price
    FROM valid_lines
    WHERE isfinite(unit_price)
    GROUP BY ALL
)
SELECT o.snapshot_id AS ts1, n.snapshot_id AS ts2, unnest(n.quote), n.part AS part_number,
    o.price AS old_price, n.price AS new_price, (n.price - o.price) / nullif(abs(o.price), 0) AS change
FROM prices o
JOIN prices n ON n.snapshot_no = o.snapshot_no + 1 AND n.quote IS NOT DISTINCT FROM o.quote AND n.part = o.part
WHERE o.price <> n.price
