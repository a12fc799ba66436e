-- uses: clean_edit_log
WITH marked AS (
    SELECT *,
        action_ts > lag(action_ts) OVER (PARTITION BY action_user ORDER BY action_ts) + INTERVAL 30 MINUTES AS opens
    FROM clean_edit_log
    WHERE action_ts IS NOT NULL AND action_user IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY action_user ORDER BY action_ts) AS session_no FROM marked
)
SELECT action_user, min(action_ts) AS session_start, max(action_ts) AS session_end, count(*) AS edit_count,
    count(DISTINCT transaction_id) AS transaction_count
FROM numbered
GROUP BY action_user, session_no
