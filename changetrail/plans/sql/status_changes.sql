-- uses: quote_steps
SELECT ts1, ts2, quote.*, older.status AS old_status, newer.status AS new_status FROM quote_steps WHERE status_changed
