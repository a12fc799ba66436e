SELECT file_name, left(file_name, length(file_name) - strpos(reverse(file_name), '.')) AS transaction_id
FROM history_pages
