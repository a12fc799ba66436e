-- uses: clean_edit_log
WITH saves AS (
    SELECT *, count(*) OVER (PARTITION BY attribute) AS holding
    FROM (SELECT DISTINCT transaction_id, action_seq, attribute FROM clean_edit_log WHERE attribute IS NOT NULL)
), total AS (
    SELECT count(DISTINCT (transaction_id, action_seq)) FROM saves
)
SELECT a.attribute AS attribute_a, b.attribute AS attribute_b, count(*) AS together,
    a.holding AS saves_a, b.holding AS saves_b, count(*) * (FROM total) / (a.holding * b.holding) AS lift
FROM saves a JOIN saves b USING (transaction_id, action_seq)
WHERE a.attribute < b.attribute
GROUP BY a.attribute, b.attribute, a.holding, b.holding
