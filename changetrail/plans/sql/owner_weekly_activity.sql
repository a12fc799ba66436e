-- uses: clean_changes
WITH weeks AS (
    SELECT owner, date_trunc('week', action_ts)::DATE AS week, count(*) AS edit_count,
        count(DISTINCT (quote_number, opportunity_number, version)) AS quote_count,
        count(*) FILTER (new_num > original_num) AS raised_count,
        count(*) FILTER (new_num < original_num) AS lowered_count
    FROM clean_changes
    GROUP BY ALL
)
SELECT *, (
    SELECT sum(edit_count)::BIGINT FROM weeks other
    WHERE other.owner IS NOT DISTINCT FROM weeks.owner AND other.week BETWEEN weeks.week - 21 AND weeks.week
) AS four_week_edits
FROM weeks
