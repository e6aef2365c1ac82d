"""DuckDB SQL versions of the queries over uploaded files."""

from basketlens.plans import rules_sql as rules
from basketlens.plans.lines_sql import PRODUCT_CATEGORY
from basketlens.plans.sales_sql import NUMBERS

_FIELD = '("(?:[^"]|"")*"|[^",]*)'
_INTEGER = r"'-?\d{1,18}'"
_DECIMAL = r"'-?\d{1,18}(\.\d+)?'"

_SPLIT = f"""
SELECT upload_id, line_no,
    CASE WHEN regexp_full_match(body, '({_FIELD},)+') THEN [
        if(item LIKE '"%', replace(item[2:-2], '""', '"'), item)
        FOR item IN regexp_extract_all(body, '{_FIELD},', 1)] END AS texts,
    [if(item = '' OR item IN {rules.MISSING_MARKERS}, NULL, item) FOR item IN texts] AS fields
FROM (
    SELECT *,
        if(line_no = 1 AND starts_with(line_text, chr(65279)), line_text[2:], line_text) || ','
            AS body
    FROM upload_lines)
"""

_HEADERS = f"SELECT upload_id, texts AS header FROM ({_SPLIT}) WHERE line_no = 1"

_LAYOUTS = f"""
SELECT upload_id, header,
    ['CustomerID', 'InvoiceDate', 'Quantity', 'UnitPrice', 'Description', 'StockCode', 'InvoiceNo']
        AS required,
    [customer_id_column, invoice_date_column, quantity_column, unit_price_column,
        description_column] AS typed,
    [list_position(header, coalesce(typed[i], required[i])) FOR i IN range(1, 8)] AS places,
    [required[i] FOR i IN range(1, 8) IF places[i] IS NULL] AS lacking
FROM uploads LEFT JOIN ({_HEADERS}) USING (upload_id)
"""

VALIDATE_UPLOADS = f"""
SELECT upload_id, len(lacking) = 0 AS accepted,
    coalesce(array_to_string(lacking, ', '), '') AS missing_columns,
    (SELECT count(*) FROM upload_lines WHERE upload_id = files.upload_id AND line_no > 1)
        AS data_lines
FROM ({_LAYOUTS}) AS files
"""

INGEST_UPLOADS = f"""
WITH judged AS (
    SELECT *, [fields[place] FOR place IN places] AS found, CASE
        WHEN len(fields) IS DISTINCT FROM len(header) THEN 'malformed'
        WHEN NOT regexp_full_match(found[3], '-?[0-9]{{1,9}}')
            OR NOT regexp_full_match(found[4], {_DECIMAL})
            OR NOT regexp_full_match(found[1], {_DECIMAL}) THEN 'bad_number'
        ELSE 'ok' END AS status
    FROM ({_SPLIT}) JOIN ({_LAYOUTS}) USING (upload_id)
    WHERE line_no > 1 AND len(lacking) = 0)
SELECT upload_id, line_no, status,
    found[7] AS invoice_no, found[6] AS stock_code, found[5] AS description,
    found[3]::INT AS quantity, found[2] AS invoice_date, found[4]::DOUBLE AS unit_price,
    string_split(found[1], '.')[1]::BIGINT AS customer_id,
    [item FOR item, place IN fields IF NOT list_contains(places, place)] AS other_fields
FROM judged WHERE status = 'ok'
UNION ALL BY NAME
SELECT upload_id, line_no, status FROM judged WHERE status <> 'ok'
"""

UPLOAD_COLUMN_TYPES = f"""
WITH columns AS (
    SELECT upload_id, len(header) AS width, generate_subscripts(header, 1)::INT AS position,
        unnest(header) AS column_name
    FROM ({_HEADERS})),
cells AS (
    SELECT columns.*, line_no, fields[position] AS cell
    FROM columns
    LEFT JOIN (SELECT *, len(fields) AS width FROM ({_SPLIT}) WHERE line_no > 1)
        USING (upload_id, width))
SELECT upload_id, position, column_name,
    CASE WHEN count(cell) = 0 THEN 'string'
        WHEN bool_and(regexp_full_match(cell, {_INTEGER})) THEN 'bigint'
        WHEN bool_and(regexp_full_match(cell, {_DECIMAL})) THEN 'double'
        WHEN count({rules.parse_sale_time_sql("cell")}) = count(cell) THEN 'timestamp'
        ELSE 'string' END AS inferred_type,
    count(cell) AS present, count(line_no) - count(cell) AS missing
FROM cells
GROUP BY upload_id, position, column_name
"""

ACCEPTED = f"SELECT upload_id FROM ({VALIDATE_UPLOADS}) WHERE accepted"
OK_ROWS = f"FROM ({INGEST_UPLOADS}) WHERE status = 'ok'"


def deduplicate_rows_sql(rows: str) -> str:
    """Build SQL to deduplicate ok rows. ``country`` is null if ``other_fields`` has a null."""
    return f"""
    SELECT * EXCLUDE (line_no), min(line_no) AS line_no,
        if(list_count(other_fields) = len(other_fields), 'complete', NULL) AS country
    FROM ({rows})
    GROUP BY ALL"""


def with_upload_fences_sql(distinct_rows: str) -> str:
    """Build SQL that selects the candidate rows and adds per-upload outlier fences."""
    return rules.with_fences_sql(
        rules.candidate_lines_sql(rules.valid_lines_sql(distinct_rows)), "upload_id"
    )


_REPORTING = f"FROM ({with_upload_fences_sql(deduplicate_rows_sql(OK_ROWS))}) WHERE is_within AND keyword IS NULL"

ANALYSE_UPLOADS = f"""
SELECT part AS upload_id, customer_id, recency, frequency, monetary, spend_tier
FROM ({rules.reporting_rfm_sql(_REPORTING, "upload_id")})
"""

UPLOAD_KEY_METRICS = f"""
SELECT upload_id, {rules.KEY_METRIC_EXPRS}
FROM ({ACCEPTED}) LEFT JOIN ({_REPORTING}) USING (upload_id)
GROUP BY upload_id
"""

UPLOAD_MONTHLY_GROWTH = f"""
SELECT upload_id, {rules.YEAR_MONTH} AS year_month, sum(total)::DOUBLE AS revenue,
    {rules.growth_sql("upload_id")} AS growth
FROM ({_REPORTING})
GROUP BY upload_id, year_month
"""

UPLOAD_TOP_PRODUCTS = f"""
SELECT upload_id, {rules.sales_rank_sql("upload_id")} AS position, description,
    sum(total)::DOUBLE AS revenue
FROM ({_REPORTING})
GROUP BY upload_id, description
QUALIFY position <= 10
"""

_PREPARED = f"""
WITH lines AS MATERIALIZED ({_REPORTING}),
medians AS (
    SELECT upload_id, stock_code,
        (list(price ORDER BY price)[(count(*) + 1) // 2]
            + list(price ORDER BY price)[count(*) // 2 + 1]) * 0.5 AS median
    FROM lines
    GROUP BY ALL)
SELECT upload_id, line_no, invoice_no, stock_code, description, quantity, invoice_date,
    CASE WHEN price > 100 * median THEN (price * 0.01)::DOUBLE
        WHEN price < 0.01 * median THEN (price * 100)::DOUBLE ELSE unit_price END AS unit_price,
    customer_id,
    [{rules.remove_punctuation_sql(rules.strip_whitespace_sql("item"))} FOR item IN other_fields] AS other_fields,
    total::DOUBLE AS total_price,
    year(invoice_date)::INT AS year, month(invoice_date)::INT AS month,
    (isodow(invoice_date) - 1)::INT AS day_of_week, {rules.SEASON} AS season,
    {PRODUCT_CATEGORY} AS product_category, spend_tier, purchase_frequency
FROM lines
JOIN medians USING (upload_id, stock_code)
JOIN (SELECT part AS upload_id, * FROM ({rules.reporting_rfm_sql("FROM lines", "upload_id")}))
    USING (upload_id, customer_id)
"""

UPLOAD_PREVIEW = f"""
FROM ({_PREPARED}) QUALIFY row_number() OVER (PARTITION BY upload_id ORDER BY line_no) <= 5
"""

UPLOAD_SUMMARY_STATISTICS = f"""
WITH cells AS (
    SELECT upload_id, unnest({list(NUMBERS)}) AS column_name,
        unnest([{", ".join(f'"{name}"::DOUBLE' for name in NUMBERS)}]) AS x
    FROM ({ACCEPTED}) LEFT JOIN ({_PREPARED}) USING (upload_id))
SELECT upload_id, column_name, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std,
    min(x) AS minimum, quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50,
    quantile_cont(x, 0.75) AS p75, max(x) AS maximum
FROM cells
GROUP BY ALL
"""

UPLOAD_DASHBOARD_TABLES = f"""
WITH ingested AS MATERIALIZED ({INGEST_UPLOADS}),
firsts AS MATERIALIZED ({deduplicate_rows_sql("FROM ingested WHERE status = 'ok'")}),
counts AS (
    SELECT upload_id,
        count(*) FILTER (ingested.status <> 'ok') AS broken,
        count(*) FILTER (ingested.status = 'ok' AND judged.status IS NULL) AS repeats,
        count(*) FILTER (reason = 'incomplete') AS incomplete,
        count(*) FILTER (reason = 'bad_date') AS bad_date,
        count(*) FILTER (reason = 'not_a_sale') AS not_a_sale,
        count(*) FILTER (NOT is_within) AS outliers,
        count(keyword) FILTER (is_within) AS non_products,
        count(*) FILTER (is_within AND keyword IS NULL) AS transactions,
        coalesce(sum(total) FILTER (is_within AND keyword IS NULL), 0)::DOUBLE AS revenue
    FROM ({ACCEPTED})
    LEFT JOIN ingested USING (upload_id)
    LEFT JOIN ({rules.validate_rows_sql("FROM firsts")}) AS judged USING (upload_id, line_no)
    LEFT JOIN ({with_upload_fences_sql("FROM firsts")}) USING (upload_id, line_no)
    GROUP BY upload_id)
SELECT upload_id,
    CASE WHEN transactions > 0 THEN 'analysed' WHEN accepted THEN 'empty' ELSE 'refused' END
        AS outcome,
    missing_columns, data_lines, counts.* EXCLUDE (upload_id)
FROM ({VALIDATE_UPLOADS}) LEFT JOIN counts USING (upload_id)
"""
