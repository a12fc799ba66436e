-- uses: clean_cell_text
WITH texts AS (
    SELECT action_date_raw AS text, count(*) AS row_count FROM clean_cell_text WHERE text IS NOT NULL GROUP BY ALL
), shapes AS (
    SELECT *, regexp_replace(regexp_replace(text, '[0-9]{4}', '####', 'g'), '[0-9]{1,2}', '#', 'g') AS shape
    FROM texts
), readings AS (
    SELECT *,
        CASE shape
            WHEN '####-#-# #:#:#' THEN try_strptime(text, '%Y-%m-%d %H:%M:%S')
            WHEN '####-#-# #:#' THEN try_strptime(text, '%Y-%m-%d %H:%M')
            WHEN '#/#/#### #:#:#' THEN try_strptime(text, '%m/%d/%Y %H:%M:%S')
            WHEN '#/#/#### #:#' THEN try_strptime(text, '%m/%d/%Y %H:%M')
        END AS strict_reading,
        CASE
            WHEN upper(shape) SIMILAR TO '#/#/#### #:#:# [AP]M' THEN try_strptime(text, '%m/%d/%Y %I:%M:%S %p')
            WHEN upper(shape) SIMILAR TO '#/#/#### #:# [AP]M' THEN try_strptime(text, '%m/%d/%Y %I:%M %p')
            WHEN shape = '####-#-#T#:#:#' THEN try_strptime(text, '%Y-%m-%dT%H:%M:%S')
            WHEN shape = '#/#/####' THEN try_strptime(text, '%m/%d/%Y')
            WHEN shape = '####-#-#' THEN try_strptime(text, '%Y-%m-%d')
            WHEN shape SIMILAR TO '[A-Za-z]{3} #, ####' THEN try_strptime(text, '%b %d, %Y')
        END AS other_reading
    FROM shapes
)
SELECT text AS action_date_raw,
    if(contains(text, '0000'), NULL, strict_reading) AS strict_ts,
    if(contains(text, '0000'), NULL, coalesce(strict_reading, other_reading)) AS action_ts,
    row_count
FROM readings
