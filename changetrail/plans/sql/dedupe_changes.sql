-- uses: clean_changes
SELECT * FROM clean_changes
