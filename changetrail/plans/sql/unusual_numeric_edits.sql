-- uses: numeric_edits
WITH medians AS (
    SELECT attribute, list_sort(list(change))[(count(*) + 1) // 2] AS middle FROM numeric_edits GROUP BY ALL
), deviations AS (
    SELECT e.*, abs(change - middle) AS deviation FROM numeric_edits e JOIN medians USING (attribute)
), spreads AS (
    SELECT attribute, list_sort(list(deviation))[(count(*) + 1) // 2] AS spread FROM deviations GROUP BY ALL
)
SELECT d.* EXCLUDE (deviation), deviation / spread AS score
FROM deviations d JOIN spreads USING (attribute)
WHERE spread > 0 AND deviation / spread > 10
