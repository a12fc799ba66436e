-- uses: collapse_snapshots
SELECT snapshot_id, quote_number, opportunity_number, version, parts FROM collapse_snapshots
