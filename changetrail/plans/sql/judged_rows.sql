-- Each cleaned row with its split values, its dates and the rule that drops it, if any.
-- uses: clean_cell_text, classify_values, parse_action_dates
SELECT c.transaction_id, c.row_seq, c.action_seq, c.action_user, d.action_ts, c.attribute,
    o.value_num AS original_num, o.value_text AS original_text, n.value_num AS new_num, n.value_text AS new_text,
    coalesce('time ' || d.strict_ts, 'text ' || c.action_date_raw) AS date_identity,
    CASE
        WHEN coalesce(o.is_noise, true) AND coalesce(n.is_noise, true) THEN 'noise'
        WHEN contains(translate(c.original_value, 'NOTHIG', 'nothig'), 'nothing') AND n.is_zero THEN 'nothing_to_zero'
    END AS dropped_as
FROM clean_cell_text c
LEFT JOIN classify_values o ON o.value = c.original_value
LEFT JOIN classify_values n ON n.value = c.new_value
LEFT JOIN parse_action_dates d USING (action_date_raw)
