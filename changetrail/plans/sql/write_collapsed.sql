-- uses: collapse_snapshots
SELECT * EXCLUDE (parts) FROM collapse_snapshots
