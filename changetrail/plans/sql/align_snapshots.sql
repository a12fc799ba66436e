-- uses: quote_steps
SELECT ts1, ts2, quote.*, in_old, in_new, older.status AS old_status, newer.status AS new_status FROM quote_steps
