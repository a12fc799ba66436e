-- uses: clean_changes
SELECT * FROM clean_changes ORDER BY ALL NULLS LAST
