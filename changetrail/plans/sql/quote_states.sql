-- One row per valid snapshot and quote key, with its set of parts and its first non-null values.
-- uses: valid_lines
SELECT snapshot_id, snapshot_no, quote, list_sort(list_distinct(list(part))) AS parts,
    arg_min(status, row_seq) AS status, arg_min(owner, row_seq) AS owner, arg_min(customer, row_seq) AS customer,
    arg_min(quantity, row_seq) AS quantity, arg_min(line_note, row_seq) AS line_note,
    arg_min(unit_price, row_seq) FILTER (NOT isnan(unit_price)) AS unit_price,
    arg_min(discount_pct, row_seq) FILTER (NOT isnan(discount_pct)) AS discount_pct
FROM valid_lines
GROUP BY snapshot_id, snapshot_no, quote
