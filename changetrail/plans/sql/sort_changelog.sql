-- uses: snapshot_changelog
SELECT * FROM snapshot_changelog ORDER BY ALL NULLS LAST
