-- uses: collapse_snapshots
SELECT snapshot_id, quote_number, opportunity_number, version, parts_text FROM collapse_snapshots
