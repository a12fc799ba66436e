-- uses: quote_key_lookup
SELECT file_name, saved_at
FROM history_pages
WHERE file_name IN (SELECT unnest([transaction_id || '.htm', transaction_id || '.html']) FROM quote_key_lookup)
