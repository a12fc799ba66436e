-- uses: change_events
SELECT * EXCLUDE (is_monthly) FROM change_events WHERE is_monthly
