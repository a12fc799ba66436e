-- uses: status_stays
SELECT status, date_trunc('month', action_ts)::DATE AS month, count(seconds) AS closed_stays,
    count(*) - count(seconds) AS open_stays, avg(seconds) AS mean_seconds,
    list(seconds ORDER BY seconds NULLS LAST)[(count(seconds) + 1) // 2] AS median_seconds,
    list(seconds ORDER BY seconds NULLS LAST)[(count(seconds) * 9 + 9) // 10] AS p90_seconds
FROM status_stays
GROUP BY status, month
