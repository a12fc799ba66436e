-- uses: clean_cell_text
SELECT value, count(*) AS occurrences,
    regexp_matches(
        translate(value, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '-nothing-|leavevalueunchanged|reverttodefault'
    ) AS is_noise,
    value SIMILAR TO '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'
        AND try_cast(value AS DOUBLE) IS NOT DISTINCT FROM 0 AS is_zero,
    CASE WHEN value SIMILAR TO '-?[0-9]+(\.[0-9]+)?' THEN value::DOUBLE + 0.0 END AS value_num,
    CASE WHEN value_num IS NULL THEN value END AS value_text
FROM (SELECT unnest([original_value, new_value]) AS value FROM clean_cell_text)
WHERE value IS NOT NULL
GROUP BY value
