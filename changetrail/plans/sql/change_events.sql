-- The events of all comparisons.
-- uses: compared_states
SELECT is_monthly, ts1, ts2, quote.*, change_type, part_number,
    if(part_number IS NULL, change_type, NULL) AS details, older.status AS old_status, newer.status AS new_status
FROM (
    SELECT is_monthly, ts1, ts2, quote, older, newer, 'Added' AS change_type, unnest(added) AS part_number
    FROM compared_states
    UNION ALL
    SELECT is_monthly, ts1, ts2, quote, older, newer, 'Removed', unnest(removed) FROM compared_states
    UNION ALL
    SELECT is_monthly, ts1, ts2, quote, older, newer, 'Status Changed', NULL FROM compared_states WHERE status_changed
)
