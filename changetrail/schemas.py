"""Column names, export headers and the declared schemas of the input tables."""

QUOTE_KEY = ("quote_number", "opportunity_number", "version")
QUOTE_COLUMNS = ("quote_number", "owner", "opportunity_number", "version")
VALUE_COLUMNS = ("original_num", "original_text", "new_num", "new_text")
HISTORY_COLUMNS = ("action_ts", "attribute", *VALUE_COLUMNS, *QUOTE_COLUMNS)

# Maps column names to their headers in the portal's quote-line exports.
LINE_HEADERS = {
    "quote_number": "Quote Number",
    "opportunity_number": "Opportunity Number",
    "version": "Version Number",
    "part_number": "Part Number",
    "status": "Status",
    "owner": "Owner",
    "customer": "Customer",
    "quantity": "Quantity",
    "unit_price": "Unit Price",
    "discount_pct": "Discount %",
    "line_note": "Line Note",
}
REQUIRED_LINE_HEADERS = tuple(
    LINE_HEADERS[name] for name in (*QUOTE_KEY, "part_number")
)

# Maps column names to their headers in the portal's key reports.
KEY_HEADERS = {
    "classification": "Quote Classification",
    "transaction_id": "Transaction BSID",
    "quote_number": "Quote Number",
    "owner": "Owner",
    "opportunity_number": "Opportunity Number",
    "version": "Version Number",
}

STATUS_ATTRIBUTE = "Status"
WON, LOST = "Won", "Lost"
CLOSED_STATUSES = (WON, LOST, "Expired", "Superseded")

TABLE_SCHEMAS = {
    "snapshot_lines": (
        "snapshot_id string, row_seq bigint, quote_number string, opportunity_number string, "
        "version bigint, part_number string, status string, owner string, customer string, "
        "quantity bigint, unit_price double, discount_pct double, line_note string"
    ),
    "snapshot_files": (
        "snapshot_id string, captured_at timestamp_ntz, arrived_at timestamp_ntz, header array<string>"
    ),
    "part_lists": (
        "list_id bigint, snapshot_id string, quote_number string, opportunity_number string, "
        "version bigint, parts_text string, status string"
    ),
    "key_reports": "report_name string, created_at timestamp_ntz",
    "key_report_rows": (
        "report_name string, row_seq bigint, classification string, transaction_id string, "
        "quote_number string, owner string, opportunity_number string, version bigint"
    ),
    "history_pages": "file_name string, saved_at timestamp_ntz, content binary",
    "page_refetches": "fetch_id bigint, file_name string, saved_at timestamp_ntz, content binary",
    "raw_changes": (
        "transaction_id string, row_seq bigint, action_seq bigint, action_user string, "
        "action_date_raw string, attribute string, original_value string, new_value string, "
        "received_at timestamp_ntz"
    ),
    "archive_files": "site string, file_name string, created_at timestamp_ntz, content binary",
    "download_files": "site string, file_name string, created_at timestamp_ntz, content binary",
}
