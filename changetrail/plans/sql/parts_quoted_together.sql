-- uses: quote_states
WITH baskets AS (
    SELECT quote, parts FROM quote_states
    QUALIFY snapshot_id = max(snapshot_id) OVER (PARTITION BY quote) AND len(parts) > 0
), members AS (
    SELECT *, count(*) OVER (PARTITION BY part) AS holding FROM (SELECT quote, unnest(parts) AS part FROM baskets)
)
SELECT a.part AS part_a, b.part AS part_b, count(*) AS together, a.holding AS baskets_a, b.holding AS baskets_b,
    count(*) * (SELECT count(*) FROM baskets) / (a.holding * b.holding) AS lift
FROM members a JOIN members b ON a.quote IS NOT DISTINCT FROM b.quote AND a.part < b.part
GROUP BY a.part, b.part, a.holding, b.holding
HAVING count(*) >= 3
