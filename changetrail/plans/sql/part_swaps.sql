-- uses: quote_steps
SELECT old_part, new_part, count(*) AS swap_count,
    count(*) / sum(count(*)) OVER (PARTITION BY old_part) AS share, max(ts2) AS last_snapshot
FROM (
    SELECT ts2, removed[1] AS old_part, added[1] AS new_part
    FROM quote_steps
    WHERE in_old AND in_new AND len(removed) = 1 AND len(added) = 1
)
GROUP BY old_part, new_part
