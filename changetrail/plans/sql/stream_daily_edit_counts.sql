-- uses: judged_rows
SELECT action_ts::DATE AS day, attribute, count(*) AS row_count,
    count(*) FILTER (received_at > action_ts + INTERVAL 24 HOURS) AS late_count,
    max(received_at) AS last_received_at
FROM judged_rows
JOIN (SELECT DISTINCT transaction_id, row_seq, received_at FROM raw_changes) USING (transaction_id, row_seq)
GROUP BY ALL
