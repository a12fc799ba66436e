-- uses: quote_steps
SELECT old_status, new_status, count(*) AS step_count, count(DISTINCT quote) AS quote_count,
    count(*) / sum(count(*)) OVER (PARTITION BY old_status) AS share
FROM (SELECT *, older.status AS old_status, newer.status AS new_status FROM quote_steps)
WHERE list_contains(shared_header, 'Status') AND old_status IS NOT NULL AND new_status IS NOT NULL
GROUP BY old_status, new_status
