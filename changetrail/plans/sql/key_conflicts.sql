-- uses: sales_key_rows
SELECT report_name, transaction_id, count(*) AS row_count,
    count(DISTINCT (quote_number, owner, opportunity_number, version)) AS variant_count,
    list_where(
        ['quote_number', 'owner', 'opportunity_number', 'version'],
        [
            count(DISTINCT [quote_number]) > 1, count(DISTINCT [owner]) > 1,
            count(DISTINCT [opportunity_number]) > 1, count(DISTINCT [version]) > 1
        ]
    ) AS differing_columns,
    max(row_seq) AS winning_row_seq
FROM sales_key_rows
GROUP BY report_name, transaction_id
HAVING variant_count > 1
