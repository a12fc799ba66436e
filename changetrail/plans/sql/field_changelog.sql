-- uses: quote_steps
WITH kept AS (SELECT * FROM quote_steps WHERE in_old AND in_new)
SELECT ts1, ts2, quote.*, 'owner' AS field, older.owner AS old_text, newer.owner AS new_text,
    NULL::DOUBLE AS old_num, NULL::DOUBLE AS new_num
FROM kept WHERE list_contains(shared_header, 'Owner') AND older.owner IS DISTINCT FROM newer.owner
UNION ALL
SELECT ts1, ts2, quote.*, 'customer', older.customer, newer.customer, NULL, NULL
FROM kept WHERE list_contains(shared_header, 'Customer') AND older.customer IS DISTINCT FROM newer.customer
UNION ALL
SELECT ts1, ts2, quote.*, 'discount_pct', NULL, NULL, older.discount_pct, newer.discount_pct
FROM kept WHERE list_contains(shared_header, 'Discount %') AND older.discount_pct IS DISTINCT FROM newer.discount_pct
