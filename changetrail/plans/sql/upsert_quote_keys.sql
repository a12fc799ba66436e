-- uses: sales_key_rows
WITH reports AS (
    SELECT report_name, row_number() OVER (ORDER BY created_at, report_name) AS report_no FROM key_reports
), reduced AS (
    SELECT *, [quote_number, owner, opportunity_number, version::VARCHAR] AS quote
    FROM sales_key_rows JOIN reports USING (report_name)
    QUALIFY row_seq = max(row_seq) OVER (PARTITION BY report_name, transaction_id)
), compared AS (
    SELECT *, quote IS DISTINCT FROM lag(quote, 1, quote) OVER (PARTITION BY transaction_id ORDER BY report_no) AS moved
    FROM reduced
)
SELECT transaction_id, quote_number, owner, opportunity_number, version,
    arg_min(report_name, report_no) OVER ids AS first_report, report_name AS last_report,
    count(*) FILTER (moved) OVER ids AS change_count, report_no = (SELECT max(report_no) FROM reports) AS is_current
FROM compared
WINDOW ids AS (PARTITION BY transaction_id)
QUALIFY report_no = max(report_no) OVER ids
