"""DuckDB SQL reference queries for the sales reports."""

from basketlens.plans import rules_sql as rules
from basketlens.plans.lines_sql import PREPARED_LINES, PRODUCT_CATEGORY
from basketlens.plans.rules_sql import REPORTING

KEY_METRICS = f"SELECT {rules.KEY_METRIC_EXPRS} FROM ({REPORTING})"

MONTHLY_SALES_GROWTH = f"""
SELECT {rules.YEAR_MONTH} AS year_month, sum(total)::DOUBLE AS revenue, {rules.growth_sql()} AS growth
FROM ({REPORTING})
GROUP BY year_month
"""

PRODUCT_REVENUE = f"""
SELECT description, count(*) AS lines, sum(quantity)::BIGINT AS units, sum(total)::DOUBLE AS revenue
FROM ({REPORTING})
GROUP BY description
"""

TOP_PRODUCTS = f"""
SELECT {rules.sales_rank_sql()} AS position, description, sum(total)::DOUBLE AS revenue
FROM ({REPORTING})
GROUP BY description
QUALIFY position <= 10
"""

SEASONAL_SALES_MIX = f"""
SELECT *, revenue / nullif(sum(revenue) OVER (PARTITION BY year, season), 0) AS season_share
FROM (
    SELECT year(invoice_date)::INT AS year, {rules.SEASON} AS season,
        {PRODUCT_CATEGORY} AS product_category, spend_tier,
        count(*) AS lines, count(DISTINCT customer_id) AS customers, sum(total)::DOUBLE AS revenue
    FROM ({REPORTING}) JOIN ({rules.CUSTOMER_METRICS}) USING (customer_id)
    GROUP BY ALL)
"""

NUMBERS = (
    "quantity",
    "unit_price",
    "customer_id",
    "total_price",
    "year",
    "month",
    "day_of_week",
    "purchase_frequency",
)

SUMMARY_STATISTICS = f"WITH prepared AS ({PREPARED_LINES})" + " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std,
        min(x) AS minimum, quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50,
        quantile_cont(x, 0.75) AS p75, max(x) AS maximum
    FROM (SELECT "{name}"::DOUBLE AS x FROM prepared)""" for name in NUMBERS)

PREPARED_LINES_PREVIEW = f"""
{PREPARED_LINES}
ORDER BY invoice_date, customer_id, invoice_no, stock_code, description, quantity,
    lines.unit_price, country
LIMIT 5
"""

SALES_DASHBOARD_TABLES = f"""
WITH figures AS ({KEY_METRICS}), months AS ({MONTHLY_SALES_GROWTH})
SELECT 'key_metrics' AS report, 'revenue' AS label, revenue AS value FROM figures
UNION ALL SELECT 'key_metrics', 'customers', customers FROM figures
UNION ALL SELECT 'key_metrics', 'transactions', transactions FROM figures
UNION ALL SELECT 'monthly_sales', year_month, revenue FROM months
UNION ALL SELECT 'monthly_growth', year_month, growth FROM months
UNION ALL SELECT 'top_products', description, revenue FROM ({TOP_PRODUCTS})
"""
