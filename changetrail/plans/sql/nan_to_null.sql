SELECT snapshot_id, row_seq,
    if(isnan(unit_price), NULL, unit_price) AS unit_price, if(isnan(discount_pct), NULL, discount_pct) AS discount_pct
FROM snapshot_lines
