-- uses: quote_states, dated_edits, quote_key_lookup
SELECT s.snapshot_id, k.transaction_id, unnest(s.quote),
    s.status AS snapshot_status, e.new_text AS audit_status, e.action_ts AS audit_ts
FROM quote_key_lookup k
JOIN quote_states s ON s.quote IS NOT DISTINCT FROM struct_pack(k.quote_number, k.opportunity_number, k.version)
JOIN valid_snapshots v ON v.snapshot_id = s.snapshot_id AND v.has_status
JOIN dated_edits e ON e.transaction_id = k.transaction_id AND e.attribute = 'Status' AND e.action_ts <= v.captured_at
QUALIFY row_number() OVER (PARTITION BY s.snapshot_id, k.transaction_id ORDER BY e.action_ts DESC, e.row_seq DESC) = 1
    AND s.status IS DISTINCT FROM e.new_text
