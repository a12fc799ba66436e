-- uses: sales_key_rows
SELECT report_name, transaction_id, quote_number, owner, opportunity_number, version
FROM sales_key_rows
QUALIFY row_seq = max(row_seq) OVER (PARTITION BY report_name, transaction_id)
