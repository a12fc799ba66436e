-- uses: valid_lines
WITH RECURSIVE used AS (
    SELECT DISTINCT quote_number, opportunity_number FROM valid_lines WHERE quote_number IS NOT NULL
), links AS (
    SELECT DISTINCT a.quote_number AS one, b.quote_number AS other FROM used a JOIN used b USING (opportunity_number)
), reached AS (
    SELECT quote_number, quote_number AS member FROM used
    UNION
    SELECT quote_number, other FROM reached JOIN links ON one = member
)
SELECT r.quote_number, min(member) AS family_id, count(DISTINCT member) AS family_quotes,
    count(DISTINCT opportunity_number) AS family_opportunities
FROM reached r JOIN used ON used.quote_number = member
GROUP BY r.quote_number
