-- uses: nullify_placeholders
SELECT * FROM nullify_placeholders WHERE coalesce(attribute, original_value, new_value) IS NOT NULL
