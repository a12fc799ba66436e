-- uses: status_stays
SELECT path, count(*) AS transaction_count, count(*) / sum(count(*)) OVER () AS share,
    len(list_distinct(path)) < len(path) AS has_rework, avg(seconds) AS mean_seconds
FROM (
    SELECT list(status ORDER BY action_ts, row_seq) AS path,
        date_diff('second', min(action_ts), max(action_ts)) AS seconds
    FROM status_stays
    GROUP BY transaction_id
)
GROUP BY path
