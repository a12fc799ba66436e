-- uses: clean_cell_text
SELECT attribute, original_value, new_value, count(*) AS row_count
FROM clean_cell_text
GROUP BY ALL
HAVING count(*) * 500 >= (SELECT count(*) FROM clean_cell_text)
