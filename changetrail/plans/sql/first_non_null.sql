-- uses: collapse_snapshots
SELECT * EXCLUDE (parts, parts_text) FROM collapse_snapshots
