"""DuckDB SQL equivalents of the queries for customer metrics and scores."""

from basketlens.plans import rules_sql as rules
from basketlens.plans.rules_sql import (
    CUSTOMER_METRICS,
    SCORE_COLUMNS,
    SCORES,
    SCORING,
    YEAR_MONTH,
)

CUSTOMER_RFM_SCORES = f"SELECT customer_id, {SCORE_COLUMNS} FROM ({SCORES})"

RFM_SCORES_BY_COUNTRY = f"""
SELECT part AS country, customer_id, {SCORE_COLUMNS} FROM ({rules.score_customers_sql(SCORING, "country")})
"""

REPORTING_RFM = (
    f"SELECT customer_id, recency, frequency, monetary FROM ({CUSTOMER_METRICS})"
)

CUSTOMER_SPEND_TIERS = f"""
SELECT customer_id, monetary AS spend, spend_tier, purchase_frequency FROM ({CUSTOMER_METRICS})
"""

RFM_SCORE_SUMMARY = f"""
SELECT rfm_score, count(*) AS customers, sum(lines)::BIGINT AS lines,
    avg(recency) AS mean_recency, avg(frequency) AS mean_frequency, avg(monetary) AS mean_monetary,
    sum(spend)::DOUBLE AS revenue, revenue / nullif(sum(revenue) OVER (), 0) AS revenue_share
FROM ({SCORES})
GROUP BY rfm_score
"""

RFM_QUARTILE_RANGES = f"""
WITH scores AS ({SCORES}),
digits (metric, quartile, amount) AS (
    SELECT 'recency', r, recency FROM scores
    UNION ALL SELECT 'frequency', f, frequency FROM scores
    UNION ALL SELECT 'monetary', m, spend FROM scores)
SELECT metric, quartile, count(*) AS customers,
    min(amount)::DOUBLE AS low, max(amount)::DOUBLE AS high,
    count(*) FILTER (quartiles > 1) AS split_ties
FROM (
    SELECT *, count(DISTINCT quartile) OVER (PARTITION BY metric, amount) AS quartiles FROM digits)
GROUP BY metric, quartile
"""

RFM_RULE_COMPARISON = f"""
SELECT customer_id,
    s.recency AS scoring_recency, s.frequency AS scoring_frequency, s.monetary AS scoring_monetary,
    c.recency AS reporting_recency, c.frequency AS reporting_frequency,
    c.monetary AS reporting_monetary,
    s.lines - coalesce(c.frequency, 0) AS dropped_lines,
    (s.spend - coalesce(c.spend, 0))::DOUBLE AS dropped_revenue
FROM ({SCORES}) AS s LEFT JOIN ({CUSTOMER_METRICS}) AS c USING (customer_id)
"""

_LINES_SO_FAR = f"""
SELECT *
FROM ({SCORING})
JOIN (SELECT DISTINCT {YEAR_MONTH} AS year_month FROM ({SCORING})) ON {YEAR_MONTH} <= year_month
"""

MONTHLY_RFM_SNAPSHOTS = f"""
SELECT part AS year_month, customer_id, {SCORE_COLUMNS}
FROM ({rules.score_customers_sql(_LINES_SO_FAR, "year_month")})
"""

RFM_SCORE_MIGRATION = f"""
WITH snapshots AS (
    SELECT *, dense_rank() OVER (ORDER BY year_month) AS month_no FROM ({MONTHLY_RFM_SNAPSHOTS})),
earlier AS (SELECT customer_id, month_no + 1 AS month_no, rfm_score AS score FROM snapshots),
spending AS (
    SELECT customer_id, {YEAR_MONTH} AS year_month, sum(total) AS spend
    FROM ({SCORING})
    GROUP BY ALL)
SELECT year_month, coalesce(earlier.score, 'new') AS from_score, rfm_score AS to_score,
    count(*) AS customers, coalesce(sum(spend), 0)::DOUBLE AS month_revenue
FROM snapshots
LEFT JOIN earlier USING (customer_id, month_no)
LEFT JOIN spending USING (customer_id, year_month)
GROUP BY ALL
"""

SCORED_LINES_PREVIEW = f"""
SELECT customer_id, recency, frequency, monetary, rfm_score
FROM ({SCORING}) JOIN ({SCORES}) USING (customer_id)
ORDER BY invoice_date, customer_id
LIMIT 5
"""
