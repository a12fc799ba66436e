-- uses: snapshot_changelog, clean_edit_log, quote_key_lookup
WITH changed AS (
    SELECT ts1, ts2, struct_pack(quote_number, opportunity_number, version) AS quote, count(*) AS event_count
    FROM snapshot_changelog
    GROUP BY ALL
), matched AS (
    SELECT c.*, e.*, e.action_ts > p.old_time AND e.action_ts <= p.new_time AS in_period
    FROM changed c
    JOIN snapshot_pairs p ON p.ts2 = c.ts2 AND NOT p.is_monthly
    LEFT JOIN quote_key_lookup k
        ON c.quote IS NOT DISTINCT FROM struct_pack(k.quote_number, k.opportunity_number, k.version)
    LEFT JOIN clean_edit_log e ON e.transaction_id = k.transaction_id
)
SELECT ts1, ts2, quote.*, event_count, count(row_seq) > 0 AS is_audited, count(*) FILTER (in_period) AS edit_count,
    max(action_ts) FILTER (in_period) AS last_edit_ts,
    last(action_user ORDER BY action_ts, transaction_id, row_seq) FILTER (in_period) AS last_user
FROM matched
GROUP BY ALL
