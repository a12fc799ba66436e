-- uses: quote_states
SELECT snapshot_id, quote.*, parts, concat('{', array_to_string(parts, ', '), '}') AS parts_text,
    status, owner, customer, quantity, unit_price, discount_pct, line_note
FROM quote_states
