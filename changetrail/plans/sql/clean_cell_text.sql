-- uses: cleaned_rows
SELECT DISTINCT * EXCLUDE (received_at)
FROM cleaned_rows
WHERE coalesce(attribute, original_value, new_value) IS NOT NULL
