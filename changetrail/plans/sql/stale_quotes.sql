-- uses: snapshot_changelog
WITH touches AS (
    SELECT quote, min(snapshot_id) AS snapshot_id FROM quote_states GROUP BY ALL
    UNION ALL
    SELECT struct_pack(quote_number, opportunity_number, version), ts2 FROM snapshot_changelog
), latest AS (
    SELECT quote, max(snapshot_id) AS unchanged_since FROM touches GROUP BY ALL
)
SELECT unnest(s.quote), status, owner, unchanged_since,
    (newest.captured_at::DATE - since.captured_at::DATE)::INTEGER AS idle_days
FROM quote_states s
JOIN (SELECT * FROM valid_snapshots ORDER BY snapshot_id DESC LIMIT 1) newest USING (snapshot_id)
JOIN latest ON latest.quote IS NOT DISTINCT FROM s.quote
JOIN valid_snapshots since ON since.snapshot_id = unchanged_since
WHERE coalesce(status, '') NOT IN ('Won', 'Lost', 'Expired', 'Superseded') AND idle_days >= 28
