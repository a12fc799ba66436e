-- For each pair and each quote key in either snapshot, both sides' rows and the differences of their parts.
-- uses: snapshot_pairs, quote_states
WITH cases AS (
    SELECT DISTINCT p.*, s.quote FROM snapshot_pairs p JOIN quote_states s ON s.snapshot_id IN (p.ts1, p.ts2)
)
SELECT c.*, o AS older, n AS newer, o.parts IS NOT NULL AS in_old, n.parts IS NOT NULL AS in_new,
    coalesce(o.parts, []) AS old_parts, coalesce(n.parts, []) AS new_parts,
    [part FOR part IN old_parts IF NOT list_contains(new_parts, part)] AS removed,
    [part FOR part IN new_parts IF NOT list_contains(old_parts, part)] AS added,
    list_contains(shared_header, 'Status') AND o.status IS DISTINCT FROM n.status AS status_changed
FROM cases c
LEFT JOIN quote_states o ON o.snapshot_id = c.ts1 AND o.quote IS NOT DISTINCT FROM c.quote
LEFT JOIN quote_states n ON n.snapshot_id = c.ts2 AND n.quote IS NOT DISTINCT FROM c.quote
