-- uses: dated_edits
SELECT transaction_id, attribute, month, edit_count, opening.num AS opening_num, opening.text AS opening_text,
    closing.num AS closing_num, closing.text AS closing_text, opening IS DISTINCT FROM closing AS is_changed,
    closing.num - opening.num AS delta
FROM (
    SELECT transaction_id, attribute, date_trunc('month', action_ts)::DATE AS month, count(*) AS edit_count,
        first(was ORDER BY action_ts, row_seq) AS opening, last(became ORDER BY action_ts, row_seq) AS closing
    FROM dated_edits
    GROUP BY ALL
)
