-- uses: quote_steps
SELECT p.ts1, p.ts2, count(*) FILTER (NOT in_old) AS new_keys, count(*) FILTER (NOT in_new) AS vanished_keys,
    count(*) FILTER (in_old AND in_new AND (old_parts <> new_parts OR s.status_changed)) AS changed_keys,
    count(*) FILTER (in_old AND in_new AND old_parts = new_parts AND NOT s.status_changed) AS unchanged_keys,
    coalesce(sum(len(s.added)), 0)::BIGINT AS added, coalesce(sum(len(s.removed)), 0)::BIGINT AS removed,
    count(*) FILTER (s.status_changed) AS status_changed
FROM snapshot_pairs p LEFT JOIN quote_steps s USING (ts2)
WHERE NOT p.is_monthly
GROUP BY p.ts1, p.ts2
