-- uses: quote_steps
WITH totals AS (
    SELECT snapshot_id, quote, sum(quantity * unit_price) FILTER (isfinite(unit_price)) AS total
    FROM valid_lines
    GROUP BY ALL
)
SELECT p.ts1, p.ts2,
    coalesce(sum(o.total) FILTER (NOT in_new), 0) AS vanished_value,
    coalesce(sum(o.total) FILTER (in_new), 0) AS kept_old_value,
    coalesce(sum(n.total) FILTER (in_old), 0) AS kept_new_value,
    coalesce(sum(n.total) FILTER (NOT in_old), 0) AS new_value
FROM snapshot_pairs p
LEFT JOIN quote_steps s USING (ts2)
LEFT JOIN totals o ON o.snapshot_id = s.ts1 AND o.quote IS NOT DISTINCT FROM s.quote
LEFT JOIN totals n ON n.snapshot_id = s.ts2 AND n.quote IS NOT DISTINCT FROM s.quote
WHERE NOT p.is_monthly
GROUP BY p.ts1, p.ts2
