SELECT site, file_name, created_at
FROM download_files
WHERE file_name LIKE '%.xlsx'
QUALIFY row_number() OVER (PARTITION BY site ORDER BY created_at DESC, file_name DESC) = 1
