-- uses: quote_steps
WITH lone AS (
    SELECT *, quote.* FROM quote_steps
    WHERE in_old <> in_new
    QUALIFY count(*) OVER (PARTITION BY ts2, quote.quote_number, quote.version, in_old) = 1
)
SELECT o.ts1, o.ts2, o.quote_number, o.version,
    o.opportunity_number AS old_opportunity, n.opportunity_number AS new_opportunity,
    len(list_intersect(o.old_parts, n.new_parts)) AS kept_parts,
    len(o.old_parts) - kept_parts AS removed_parts, len(n.new_parts) - kept_parts AS added_parts
FROM lone o
JOIN lone n ON n.ts2 = o.ts2 AND n.quote_number = o.quote_number AND n.version IS NOT DISTINCT FROM o.version
WHERE o.in_old AND n.in_new
