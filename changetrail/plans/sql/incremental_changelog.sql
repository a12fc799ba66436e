-- uses: snapshot_changelog
SELECT * FROM snapshot_changelog
