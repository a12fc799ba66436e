-- uses: quote_states
WITH last_seen AS (
    SELECT quote.quote_number, quote.version, parts
    FROM quote_states
    WHERE quote.quote_number IS NOT NULL AND quote.version IS NOT NULL
    QUALIFY snapshot_id = max(snapshot_id) OVER (PARTITION BY quote.quote_number, quote.version)
), versions AS (
    SELECT quote_number, version, list_distinct(flatten(list(parts))) AS parts FROM last_seen GROUP BY ALL
), steps AS (
    SELECT *, lag(version) OVER quotes AS previous_version, lag(parts) OVER quotes AS previous_parts
    FROM versions
    WINDOW quotes AS (PARTITION BY quote_number ORDER BY version)
)
SELECT quote_number, version, previous_version,
    list_sort([part FOR part IN parts IF NOT list_contains(previous_parts, part)]) AS added_parts,
    list_sort([part FOR part IN previous_parts IF NOT list_contains(parts, part)]) AS removed_parts,
    len(list_intersect(parts, previous_parts)) AS kept_count
FROM steps
WHERE previous_version IS NOT NULL
