"""DuckDB SQL reference queries for cleaned invoice lines and data quality reports."""

from basketlens.plans import rules_sql as rules
from basketlens.plans.rules_sql import (
    LINES_WITH_FENCES,
    MEDIAN_PRICES,
    RAW_COLUMNS,
    REPORTING,
    SCORING,
    VALID,
)

PRODUCT_CATEGORY = """CASE
    WHEN upper(description) LIKE '%GIFT%' THEN 'Gift'
    WHEN upper(replace(description, 'ß', 'ss')) LIKE '%SET%' THEN 'Set'
    ELSE 'Regular' END"""

VALID_LINES = f"SELECT {RAW_COLUMNS}, total::DOUBLE AS total_price FROM ({VALID})"

SCORING_LINES = f"SELECT {rules.SCORING_COLUMNS} FROM ({SCORING})"

SCORED_LINES = f"""
SELECT {rules.SCORING_COLUMNS}, {rules.SCORE_COLUMNS}
FROM ({SCORING}) JOIN ({rules.SCORES}) USING (customer_id)
"""

REPORTING_LINES = f"""
SELECT {RAW_COLUMNS}, total::DOUBLE AS total_price, {PRODUCT_CATEGORY} AS product_category
FROM ({REPORTING})
"""

PREPARED_LINES = f"""
SELECT invoice_no, stock_code, description, quantity, invoice_date,
    coalesce(repaired::DOUBLE, lines.unit_price) AS unit_price, customer_id, country,
    total::DOUBLE AS total_price,
    year(invoice_date)::INT AS year, month(invoice_date)::INT AS month,
    (isodow(invoice_date) - 1)::INT AS day_of_week, {rules.SEASON} AS season,
    {PRODUCT_CATEGORY} AS product_category, spend_tier, purchase_frequency
FROM ({rules.price_check_sql(REPORTING, MEDIAN_PRICES)}) AS lines
JOIN ({rules.CUSTOMER_METRICS}) USING (customer_id)
"""

REJECTED_LINES = f"""
SELECT {RAW_COLUMNS}, if(copy_no > 1, 'repeat', reason) AS reason
FROM (
    SELECT *, row_number() OVER (PARTITION BY {RAW_COLUMNS}) AS copy_no
    FROM ({rules.validate_rows_sql("FROM invoice_lines")}))
WHERE copy_no > 1 OR reason IS NOT NULL
"""

_LEFT = "count(*), count(DISTINCT customer_id)"
_REVENUE = "coalesce(sum(total), 0)::DOUBLE"

CLEANING_FUNNEL = f"""
WITH judged AS ({rules.validate_rows_sql("SELECT DISTINCT * FROM invoice_lines")}),
fenced AS ({LINES_WITH_FENCES}),
stages (step, stage, rows_left, customers, revenue) AS (
    SELECT 1, 'raw', {_LEFT}, NULL FROM invoice_lines
    UNION ALL SELECT 2, 'distinct', {_LEFT}, NULL FROM judged
    UNION ALL SELECT 3, 'complete', {_LEFT}, NULL FROM judged
        WHERE reason IS DISTINCT FROM 'incomplete'
    UNION ALL SELECT 4, 'dated', {_LEFT}, NULL FROM judged
        WHERE reason IS NULL OR reason = 'not_a_sale'
    UNION ALL SELECT 5, 'valid', {_LEFT}, {_REVENUE} FROM ({VALID})
    UNION ALL SELECT 6, 'unmarked', {_LEFT}, {_REVENUE} FROM fenced
    UNION ALL SELECT 7, 'within_fences', {_LEFT}, {_REVENUE} FROM fenced WHERE is_within
    UNION ALL SELECT 8, 'products', {_LEFT}, {_REVENUE} FROM fenced
        WHERE is_within AND keyword IS NULL)
SELECT step, stage, rows_left,
    coalesce(lag(rows_left) OVER (ORDER BY step) - rows_left, 0) AS rows_dropped, customers, revenue
FROM stages
"""

MISSING_VALUE_PROFILE = f"""
WITH names AS (SELECT string_split('{RAW_COLUMNS}', ', ') AS list),
cells AS (
    SELECT row_no, unnest((FROM names)) AS column_name, unnest(texts) AS cell
    FROM (
        SELECT row_number() OVER () AS row_no, [
            invoice_no, stock_code, description, quantity::VARCHAR, invoice_date,
            if(isnan(unit_price), NULL, unit_price)::VARCHAR, customer_id::VARCHAR,
            country] AS texts
        FROM invoice_lines)),
gaps AS (
    SELECT *, count(*) OVER (PARTITION BY row_no) AS in_row
    FROM cells
    WHERE cell IS NULL OR cell = '' OR cell IN {rules.MISSING_MARKERS})
SELECT column_name,
    count(row_no) FILTER (cell IS NULL) AS nulls,
    count(row_no) FILTER (cell = '') AS empties,
    count(row_no) FILTER (cell <> '') AS markers,
    count(row_no) FILTER (in_row = 1) AS sole_cause
FROM (SELECT unnest(list) AS column_name FROM names) LEFT JOIN gaps USING (column_name)
GROUP BY column_name
"""

OUTLIER_FENCES = f"""
SELECT count(*) AS lines, min(q1)::DOUBLE AS q1, min(q3)::DOUBLE AS q3, min(q3 - q1)::DOUBLE AS iqr,
    min(lower_fence)::DOUBLE AS lower_fence, min(upper_fence)::DOUBLE AS upper_fence,
    count(*) FILTER (total < lower_fence) AS lines_below,
    count(*) FILTER (total > upper_fence) AS lines_above,
    coalesce(sum(total) FILTER (NOT is_within), 0)::DOUBLE AS revenue_outside
FROM ({LINES_WITH_FENCES})
"""

NON_PRODUCT_AUDIT = f"""
SELECT description, keyword, count(*) AS lines, count(DISTINCT customer_id) AS customers,
    sum(total)::DOUBLE AS revenue
FROM ({LINES_WITH_FENCES})
WHERE is_within AND keyword IS NOT NULL
GROUP BY description, keyword
"""

STOCK_CODE_COLLISIONS = f"""
SELECT stock_code, list(DISTINCT raw_code ORDER BY raw_code) AS raw_codes, count(*) AS lines,
    count(DISTINCT description) AS descriptions
FROM ({rules.candidate_lines_sql(VALID)})
GROUP BY stock_code
HAVING count(DISTINCT raw_code) > 1
"""

PRODUCT_MEDIAN_PRICES = (
    f"SELECT stock_code, lines, median::DOUBLE AS median_price FROM ({MEDIAN_PRICES})"
)

PRICE_REPAIRS = f"""
SELECT invoice_no, stock_code, customer_id, invoice_date, quantity, unit_price,
    total::DOUBLE AS total_price, median::DOUBLE AS median_price, action,
    repaired::DOUBLE AS repaired_price, (quantity * repaired)::DOUBLE AS repaired_total
FROM ({rules.price_check_sql(REPORTING, MEDIAN_PRICES)})
WHERE action IS NOT NULL
"""
