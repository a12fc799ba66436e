-- uses: quote_steps
SELECT ts1, ts2, quote.* FROM quote_steps
