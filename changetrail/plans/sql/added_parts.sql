-- uses: quote_steps
SELECT ts1, ts2, quote.*, unnest(added) AS part_number FROM quote_steps
