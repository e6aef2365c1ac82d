"""Cleaning and scoring rules in DuckDB SQL, shared by the ``*_sql`` modules.

Those modules are reference implementations of the queries. They favour simplicity over scalability
and use whole-table windows. They share no code with the Spark operators, so tests can cross-check
the two implementations. The ``price``, ``total`` and ``spend`` columns are exact decimals.
"""

RAW_COLUMNS = "invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id, country"
TEXT_COLUMNS = ("invoice_no", "stock_code", "description", "country")

# Strings treated as missing values, and keywords that identify non-product lines.
MISSING_MARKERS = """('NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>',
    '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')"""
NON_PRODUCT_KEYWORDS = (
    "['damaged', 'sample', 'postage', 'lost', 'found', 'check', 'adjustment']"
)

# The standard centroids, and the segment name and colour for the 1-based index ``nearest``.
STANDARD_CENTROIDS = "[[10, 200, 2000], [30, 60, 600], [90, 15, 150], [300, 10, 100]]"
NEAREST_SEGMENT = """
    ['High Value', 'Loyal Customers', 'Potential Loyalists', 'At Risk'][nearest] AS segment,
    ['red', 'blue', 'green', 'orange'][nearest] AS segment_color"""

_WHITESPACE_CHARS = r"\t-\r\x1C-\x1F\x85\pZ"

YEAR_MONTH = "strftime(invoice_date, '%Y-%m')"
SEASON = "['Winter', 'Spring', 'Summer', 'Autumn'][month(invoice_date) % 12 // 3 + 1]"
SPEND_TIER = (
    "CASE WHEN spend < 100 THEN 'Low' WHEN spend < 1000 THEN 'Medium' ELSE 'High' END"
)


def strip_whitespace_sql(expr: str) -> str:
    """Build an expression that strips leading and trailing whitespace."""
    return f"regexp_replace({expr}, '^[{_WHITESPACE_CHARS}]+|[{_WHITESPACE_CHARS}]+$', '', 'g')"


def remove_punctuation_sql(expr: str) -> str:
    """Build an expression that removes punctuation."""
    return rf"regexp_replace({expr}, '[^\pL\pN_{_WHITESPACE_CHARS}]', '', 'g')"


def parse_sale_time_sql(expr: str) -> str:
    """Build an expression that parses a date string to a timestamp, or null if it is invalid."""
    return rf"""CASE
        WHEN regexp_matches({expr}, '^0000-|/0000 ') THEN NULL
        WHEN regexp_full_match({expr}, '\d{{4}}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
            THEN try_strptime({expr}, '%Y-%m-%d %H:%M:%S')
        WHEN regexp_full_match({expr}, '\d\d?/\d\d?/\d{{4}} ([01]?\d|2[0-3]):[0-5]\d')
            THEN try_strptime({expr}, '%m/%d/%Y %H:%M')
    END"""


def validate_rows_sql(raw_query: str) -> str:
    """Build a query that adds each raw row's sale timestamp and first failed validation rule."""
    return f"""
    SELECT *, {parse_sale_time_sql("invoice_date")} AS sold_at, CASE
        WHEN ('' NOT IN (invoice_no, stock_code, description, invoice_date, country)
            AND NOT isnan(unit_price)
            AND quantity IS NOT NULL
            AND customer_id IS NOT NULL) IS NOT TRUE THEN 'incomplete'
        WHEN sold_at IS NULL THEN 'bad_date'
        WHEN quantity <= 0 OR unit_price <= 0 OR unit_price >= 1e12 THEN 'not_a_sale'
    END AS reason
    FROM ({raw_query})"""


def valid_lines_sql(raw_query: str) -> str:
    """Build a query for the rows that pass validation, with exact decimal price and total."""
    return f"""
    SELECT * EXCLUDE (sold_at, reason) REPLACE (sold_at AS invoice_date),
        try_cast(unit_price::VARCHAR AS DECIMAL(24, 6)) AS price,
        quantity * price AS total
    FROM ({validate_rows_sql(raw_query)})
    WHERE reason IS NULL"""


def scoring_lines_sql(valid_query: str) -> str:
    """Build a query that cleans the text columns of valid rows for scoring."""
    cleaned_columns = ", ".join(
        f"{strip_whitespace_sql(remove_punctuation_sql(name))} AS {name}"
        for name in TEXT_COLUMNS
    )
    return f"SELECT * REPLACE ({cleaned_columns}) FROM ({valid_query})"


def candidate_lines_sql(valid_query: str) -> str:
    """Build a query that drops rows with missing-value markers and cleans text for reporting.

    Each row also gets its raw stock code and the first matching non-product keyword, if any.
    """
    cleaned_columns = ", ".join(
        f"{remove_punctuation_sql(strip_whitespace_sql(name))} AS {name}"
        for name in TEXT_COLUMNS
    )
    no_missing_markers = " AND ".join(
        f"{name} NOT IN {MISSING_MARKERS}" for name in TEXT_COLUMNS
    )
    return f"""
    SELECT *, [word FOR word IN {NON_PRODUCT_KEYWORDS} IF contains(lower(description), word)][1] AS keyword
    FROM (
        SELECT * REPLACE ({cleaned_columns}), stock_code AS raw_code
        FROM ({valid_query})
        WHERE {no_missing_markers})"""


def with_fences_sql(candidate_query: str, partition_by: str = "NULL") -> str:
    """Build a query that adds per-partition quartiles and IQR fences to candidate rows."""

    def quartile_sql(probability: str) -> str:
        weight = (
            f"greatest(0, 1 - abs(place - {probability} * (size - 1)))::DECIMAL(3, 2)"
        )
        return f"(sum(total * {weight}) OVER (PARTITION BY {partition_by}))::DECIMAL(32, 8)"

    return f"""
    SELECT *, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence,
        total BETWEEN lower_fence AND upper_fence AS is_within
    FROM (
        SELECT *, {quartile_sql("0.25")} AS q1, {quartile_sql("0.75")} AS q3
        FROM (
            SELECT *,
                row_number() OVER (PARTITION BY {partition_by} ORDER BY total) - 1 AS place,
                count(*) OVER (PARTITION BY {partition_by}) AS size
            FROM ({candidate_query})))"""


def score_customers_sql(lines_query: str, partition_by: str = "NULL") -> str:
    """Build a query for customer RFM metrics, quartiles and scores per partition of scoring lines."""
    return f"""
    SELECT *,
        (ntile(4) OVER (PARTITION BY part ORDER BY recency, customer_id))::INT AS r,
        (ntile(4) OVER (PARTITION BY part ORDER BY frequency, customer_id))::INT AS f,
        (ntile(4) OVER (PARTITION BY part ORDER BY spend, customer_id))::INT AS m,
        concat(r, f, m) AS rfm_score
    FROM (
        SELECT part, customer_id, count(*) AS lines, max(invoice_date) AS last_purchase,
            (max(last_purchase) OVER (PARTITION BY part))::DATE - last_purchase::DATE AS recency,
            count(DISTINCT invoice_no) AS frequency,
            sum(total) AS spend,
            spend::DOUBLE AS monetary
        FROM (SELECT *, {partition_by} AS part FROM ({lines_query}))
        GROUP BY part, customer_id)"""


def reporting_rfm_sql(lines_query: str, partition_by: str = "NULL") -> str:
    """Build a query for customer RFM metrics per partition of reporting lines."""
    return f"""
    SELECT part, customer_id, max(invoice_date) AS last_purchase,
        date_sub('day', last_purchase, max(last_purchase) OVER (PARTITION BY part)) AS recency,
        count(*) AS frequency,
        sum(total) AS spend,
        spend::DOUBLE AS monetary,
        {SPEND_TIER} AS spend_tier,
        count(DISTINCT invoice_no) AS purchase_frequency
    FROM (SELECT *, {partition_by} AS part FROM ({lines_query}))
    GROUP BY part, customer_id"""


def price_check_sql(lines_query: str, medians_query: str) -> str:
    """Build a query that inner-joins lines to median prices and adds a repaired price if needed."""
    return f"""
    SELECT lines.*, median,
        CASE WHEN price > 100 * median THEN 'divided'
            WHEN price < 0.01 * median THEN 'multiplied' END AS action,
        price * CASE action WHEN 'divided' THEN 0.01 WHEN 'multiplied' THEN 100.00 END AS repaired
    FROM ({lines_query}) AS lines JOIN ({medians_query}) USING (stock_code)"""


def growth_sql(partition_by: str = "NULL") -> str:
    """Build an expression for the percentage change in ``revenue`` from the prior month with data."""
    previous_revenue = (
        f"lag(revenue) OVER (PARTITION BY {partition_by} ORDER BY year_month)"
    )
    return f"coalesce((revenue / nullif({previous_revenue}, 0) - 1) * 100, 0)"


def sales_rank_sql(partition_by: str = "NULL") -> str:
    """Build an expression that ranks grouped products by descending revenue."""
    return f"(row_number() OVER (PARTITION BY {partition_by} ORDER BY sum(total) DESC, description))::INT"


def round_to_cents_sql(amount: str, count: str = "1") -> str:
    """Build an expression for ``amount / count`` in integer cents, rounding half to even."""
    micros = f"({amount} * 1000000)::HUGEINT"
    divisor = f"({count} * 10000)"
    quotient = f"({micros} // {divisor})"
    twice_remainder = f"2 * ({micros} % {divisor})"
    return f"({quotient} + ({twice_remainder} + {quotient} % 2 > {divisor})::INT)"


def format_dollars_sql(cents: str) -> str:
    """Build an expression that formats integer cents as a dollar string."""
    return f"format('${{:,}}.{{:02d}}', ({cents} // 100)::BIGINT, ({cents} % 100)::INT)"


KEY_METRIC_EXPRS = f"""
    count(DISTINCT customer_id) AS customers,
    count(total) AS transactions,
    coalesce(sum(total), 0)::DOUBLE AS revenue,
    format('{{:,}}', customers) AS customers_text,
    format('{{:,}}', transactions) AS transactions_text,
    {format_dollars_sql(round_to_cents_sql("coalesce(sum(total), 0)"))} AS revenue_text"""

SCORING_COLUMNS = f"""
    {RAW_COLUMNS}, total::DOUBLE AS total_price,
    year(invoice_date)::INT AS year, month(invoice_date)::INT AS month,
    (dayofweek(invoice_date) + 1)::INT AS day_of_week, {SEASON} AS season"""

SCORE_COLUMNS = "recency, frequency, monetary, r, f, m, rfm_score"

VALID = valid_lines_sql("SELECT DISTINCT * FROM invoice_lines")
SCORING = scoring_lines_sql(VALID)
SCORES = score_customers_sql(SCORING)
LINES_WITH_FENCES = with_fences_sql(candidate_lines_sql(VALID))
REPORTING = f"SELECT * FROM ({LINES_WITH_FENCES}) WHERE is_within AND keyword IS NULL"
CUSTOMER_METRICS = reporting_rfm_sql(REPORTING)
MEDIAN_PRICES = f"""
    SELECT stock_code, lines, (prices[(lines + 1) // 2] + prices[lines // 2 + 1]) * 0.5 AS median
    FROM (
        SELECT stock_code, count(*) AS lines, list(price ORDER BY price) AS prices
        FROM ({REPORTING})
        GROUP BY stock_code)"""
