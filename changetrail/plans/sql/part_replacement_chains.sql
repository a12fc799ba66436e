-- uses: part_swaps
WITH RECURSIVE links AS (
    SELECT old_part, first(new_part ORDER BY swap_count DESC, new_part) AS new_part FROM part_swaps GROUP BY ALL
), walks AS (
    SELECT [old_part, new_part] AS path FROM links
    UNION ALL
    SELECT list_append(path, new_part) FROM walks JOIN links ON old_part = path[-1]
    WHERE NOT list_contains(path, new_part)
)
SELECT old_part AS part_number, new_part AS next_part, path[-1] AS final_part, len(path) - 1 AS hops,
    path IS NULL AS in_loop
FROM links
LEFT JOIN (SELECT path FROM walks WHERE path[-1] NOT IN (SELECT old_part FROM links)) ON path[1] = old_part
