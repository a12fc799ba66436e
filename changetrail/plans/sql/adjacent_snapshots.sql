-- uses: snapshot_pairs, quote_states
SELECT ts1, ts2,
    (SELECT count(*) FROM quote_states WHERE snapshot_id = ts1) AS old_quotes,
    (SELECT count(*) FROM quote_states WHERE snapshot_id = ts2) AS new_quotes
FROM snapshot_pairs
WHERE NOT is_monthly
