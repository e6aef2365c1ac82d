"""Column names and declared schemas of the input tables."""

TRANSACTION_COLUMNS = (
    "invoice_no",
    "stock_code",
    "description",
    "quantity",
    "invoice_date",
    "unit_price",
    "customer_id",
    "country",
)

# Maps the standard transaction CSV headers to column names.
HEADER_COLUMNS = {
    "InvoiceNo": "invoice_no",
    "StockCode": "stock_code",
    "Description": "description",
    "Quantity": "quantity",
    "InvoiceDate": "invoice_date",
    "UnitPrice": "unit_price",
    "CustomerID": "customer_id",
    "Country": "country",
}

# Required headers for each rule set. Missing headers are reported in this order.
SCORING_HEADERS = ("CustomerID", "InvoiceDate", "Quantity", "UnitPrice", "InvoiceNo")
REPORTING_HEADERS = (
    "CustomerID",
    "InvoiceDate",
    "Quantity",
    "UnitPrice",
    "Description",
    "StockCode",
    "InvoiceNo",
)

# The RFM metrics and their score digit columns.
METRICS = ("recency", "frequency", "monetary")
SCORE_DIGIT_COLUMNS = {"recency": "r", "frequency": "f", "monetary": "m"}
SCORE_COLUMNS = (*METRICS, *SCORE_DIGIT_COLUMNS.values(), "rfm_score")

# Error reason, source file and raw text of a record that failed to parse; otherwise all null.
PARSE_ERROR_COLUMNS = ("record_fault", "record_file", "record_text")

# Reserved names of all columns the library adds to invoice lines. Input columns must not use them.
DERIVED_COLUMNS = (
    *SCORE_COLUMNS,
    *PARSE_ERROR_COLUMNS,
    "total_price",
    "year",
    "month",
    "year_month",
    "day_of_week",
    "season",
    "product_category",
    "spend_tier",
    "purchase_frequency",
    "median_price",
    "action",
    "repaired_price",
    "lines",
    "copies",
    "sold_at",
    "reason",
    "keyword",
    "is_within",
    "commit",
)

_TRANSACTION_SCHEMA = (
    "invoice_no string, stock_code string, description string, quantity int, "
    "invoice_date string, unit_price double, customer_id bigint, country string"
)

TABLE_SCHEMAS = {
    "invoice_lines": _TRANSACTION_SCHEMA,
    "invoice_feed": f"delivery_id bigint, batch_no int, received_at timestamp_ntz, {_TRANSACTION_SCHEMA}",
    "uploads": (
        "upload_id bigint, file_name string, uploaded_at timestamp_ntz, "
        "customer_id_column string, invoice_date_column string, quantity_column string, "
        "unit_price_column string, description_column string"
    ),
    "upload_lines": "upload_id bigint, line_no bigint, line_text string",
    "segment_requests": (
        "request_id bigint, requested_at timestamp_ntz, "
        "recency bigint, frequency bigint, monetary double"
    ),
}
