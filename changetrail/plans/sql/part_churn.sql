-- uses: quote_steps
WITH kept AS (
    SELECT * FROM quote_steps WHERE in_old AND in_new
), cases AS (
    SELECT quote, 'held' AS kind, unnest(old_parts) AS part_number FROM kept
    UNION ALL
    SELECT quote, 'removed', unnest(removed) FROM kept
    UNION ALL
    SELECT quote, 'added', unnest(added) FROM kept
)
SELECT part_number, count(*) FILTER (kind = 'held') AS held_count, count(*) FILTER (kind = 'removed') AS removed_count,
    count(*) FILTER (kind = 'added') AS added_count, count(DISTINCT quote) FILTER (kind <> 'held') AS quotes_affected,
    removed_count / nullif(held_count, 0) AS removal_rate
FROM cases
GROUP BY part_number
