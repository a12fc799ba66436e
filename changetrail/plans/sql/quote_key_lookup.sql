-- uses: sales_key_rows
SELECT transaction_id, quote_number, owner, opportunity_number, version
FROM sales_key_rows
WHERE report_name = (SELECT report_name FROM key_reports ORDER BY created_at DESC, report_name DESC LIMIT 1)
QUALIFY row_seq = max(row_seq) OVER (PARTITION BY transaction_id)
