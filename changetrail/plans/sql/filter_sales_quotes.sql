SELECT * FROM key_report_rows WHERE classification = 'Sales'
