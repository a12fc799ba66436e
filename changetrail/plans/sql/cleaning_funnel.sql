-- uses: cleaned_rows, judged_rows, clean_edit_log
SELECT r.attribute,
    CASE
        WHEN r.delivery > 1 THEN 'redelivered'
        WHEN j.row_seq IS NULL THEN 'empty'
        WHEN e.row_seq IS NULL THEN coalesce(j.dropped_as, 'duplicate')
        ELSE 'kept'
    END AS outcome,
    count(*) AS row_count, count(DISTINCT r.transaction_id) AS transaction_count
FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id, row_seq) AS delivery FROM cleaned_rows) r
LEFT JOIN judged_rows j USING (transaction_id, row_seq)
LEFT JOIN clean_edit_log e USING (transaction_id, row_seq)
GROUP BY ALL
