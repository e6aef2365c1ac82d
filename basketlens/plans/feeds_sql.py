"""DuckDB SQL batch equivalents of the incremental and streaming jobs' final output tables."""

from basketlens.plans import rules_sql as rules
from basketlens.plans.rules_sql import RAW_COLUMNS, SCORES, YEAR_MONTH

_LEDGER = rules.valid_lines_sql(f"""
    SELECT {RAW_COLUMNS}, if(bool_or(batch_no IS NULL), 0, min(batch_no)) AS first_batch
    FROM (FROM invoice_lines UNION ALL BY NAME FROM invoice_feed)
    GROUP BY ALL""")
_DELIVERIES = rules.valid_lines_sql("FROM invoice_feed")
_FEED_LINES = rules.valid_lines_sql(f"SELECT DISTINCT {RAW_COLUMNS} FROM invoice_feed")
_ON_TIME_LINES = rules.valid_lines_sql(
    f"""
    SELECT DISTINCT {RAW_COLUMNS}
    FROM invoice_feed
    WHERE received_at <= {rules.parse_sale_time_sql("invoice_date")} + INTERVAL 72 HOURS"""
)

MERGE_FEED_LINES = f"""
SELECT {RAW_COLUMNS}, total::DOUBLE AS total_price, first_batch FROM ({_LEDGER})
"""

UPSERT_CUSTOMER_SCORES = f"""
SELECT customer_id, {rules.SCORE_COLUMNS}, initial_score
FROM ({rules.score_customers_sql(rules.scoring_lines_sql(_LEDGER))})
LEFT JOIN (SELECT customer_id, rfm_score AS initial_score FROM ({SCORES})) USING (customer_id)
"""

REFRESH_MONTHLY_SALES = f"""
SELECT {YEAR_MONTH} AS year_month, count(*) AS lines, sum(total)::DOUBLE AS revenue,
    count(*) FILTER (first_batch > 0) AS added_lines,
    coalesce(sum(total) FILTER (first_batch > 0), 0)::DOUBLE AS added_revenue,
    {rules.growth_sql()} AS growth
FROM ({_LEDGER})
GROUP BY year_month
"""

STREAM_CLEAN_LINES = (
    f"SELECT {rules.SCORING_COLUMNS} FROM ({rules.scoring_lines_sql(_FEED_LINES)})"
)

STREAM_CUSTOMER_RFM = f"""
SELECT customer_id, last_purchase, recency, frequency, monetary, {rules.SPEND_TIER} AS spend_tier
FROM ({rules.score_customers_sql(rules.scoring_lines_sql(_FEED_LINES))})
"""

STREAM_DAILY_SALES = f"""
SELECT invoice_date::DATE AS sales_date, count(DISTINCT customer_id) AS customers,
    count(*) AS transactions, sum(total)::DOUBLE AS revenue
FROM ({_ON_TIME_LINES})
GROUP BY sales_date
"""

STREAM_TOP_PRODUCTS = f"""
WITH history AS ({rules.LINES_WITH_FENCES})
SELECT {YEAR_MONTH} AS year_month, {rules.sales_rank_sql("year_month")} AS position, description,
    sum(total)::DOUBLE AS revenue
FROM ({rules.candidate_lines_sql(_FEED_LINES)})
WHERE keyword IS NULL
    AND total >= (SELECT min(lower_fence) FROM history)
    AND total <= (SELECT min(upper_fence) FROM history)
GROUP BY year_month, description
QUALIFY position <= 10
"""

STREAM_ATTACH_SCORES = f"""
SELECT delivery_id, customer_id, invoice_date, total::DOUBLE AS total_price,
    recency, frequency, monetary, rfm_score
FROM ({_DELIVERIES}) LEFT JOIN ({SCORES}) USING (customer_id)
"""

_CODED_DELIVERIES = f"""
SELECT * REPLACE ({rules.remove_punctuation_sql(rules.strip_whitespace_sql("stock_code"))} AS stock_code)
FROM ({_DELIVERIES})
"""

STREAM_PRICE_ALERTS = f"""
SELECT delivery_id, stock_code, unit_price, median::DOUBLE AS median_price, action,
    repaired::DOUBLE AS repaired_price
FROM ({rules.price_check_sql(_CODED_DELIVERIES, rules.MEDIAN_PRICES)})
WHERE action IS NOT NULL
"""

STREAM_REQUEST_SEGMENTS = f"""
WITH spread AS (
    SELECT [
        coalesce(nullif(stddev_pop(recency), 0), 1),
        coalesce(nullif(stddev_pop(frequency), 0), 1),
        if(min(spend) < max(spend), stddev_pop(monetary), 1)]
    FROM ({rules.CUSTOMER_METRICS})),
requests AS (
    SELECT DISTINCT *, (FROM spread) AS sd, CASE
        WHEN recency IS NULL OR frequency IS NULL OR monetary IS NULL OR isnan(monetary)
            THEN 'incomplete'
        WHEN recency BETWEEN 0 AND 365 AND frequency BETWEEN 0 AND 8000
            AND monetary BETWEEN 0 AND 80000 THEN 'ok'
        ELSE 'out_of_range' END AS status
    FROM segment_requests),
placed AS (
    SELECT *,
        [pow((recency::DOUBLE - centre[1]) / sd[1], 2)
            + pow((frequency::DOUBLE - centre[2]) / sd[2], 2)
            + pow((monetary - centre[3]) / sd[3], 2)
            FOR centre IN {rules.STANDARD_CENTROIDS}] AS distances,
        if(status = 'ok', list_position(distances, list_min(distances)), NULL) AS nearest
    FROM requests)
SELECT request_id, status, {rules.NEAREST_SEGMENT} FROM placed
"""
