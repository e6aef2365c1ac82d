"""DuckDB SQL reference queries for the standard segments."""

from basketlens.plans import rules_sql as rules
from basketlens.plans.rules_sql import CUSTOMER_METRICS, REPORTING

_SCALED = f"""
SELECT *,
    coalesce(nullif(stddev_pop(recency) OVER (), 0), 1) AS sd_recency,
    coalesce(nullif(stddev_pop(frequency) OVER (), 0), 1) AS sd_frequency,
    if(min(spend) OVER () = max(spend) OVER (), 1, stddev_pop(monetary) OVER ()) AS sd_monetary,
    (recency - avg(recency) OVER ()) / sd_recency AS z_recency,
    (frequency - avg(frequency) OVER ()) / sd_frequency AS z_frequency,
    (monetary - avg(monetary) OVER ()) / sd_monetary AS z_monetary
FROM ({CUSTOMER_METRICS})
"""

_ASSIGNED = f"""
SELECT *,
    [pow((recency - centre[1]) / sd_recency, 2)
        + pow((frequency - centre[2]) / sd_frequency, 2)
        + pow((monetary - centre[3]) / sd_monetary, 2)
        FOR centre IN {rules.STANDARD_CENTROIDS}] AS distances,
    list_position(distances, list_min(distances)) AS nearest,
    {rules.NEAREST_SEGMENT}
FROM ({_SCALED})
"""

_MEANS_IN_CENTS = f"""
SELECT segment, count(*) AS customers, sum(recency) AS all_days, sum(spend) AS all_spend,
    {rules.round_to_cents_sql("sum(recency)", "count(*)")} AS days,
    {rules.round_to_cents_sql("sum(frequency)", "count(*)")} AS purchases,
    {rules.round_to_cents_sql("sum(spend)", "count(*)")} AS spent
FROM ({_ASSIGNED})
GROUP BY segment
"""

_SEGMENT_LINES = f"FROM ({REPORTING}) JOIN ({_ASSIGNED}) USING (customer_id)"

STANDARDIZED_RFM = (
    f"SELECT customer_id, z_recency, z_frequency, z_monetary FROM ({_SCALED})"
)

ASSIGNED_SEGMENTS = f"""
SELECT customer_id, recency, frequency, monetary, nearest - 1 AS cluster, segment, segment_color
FROM ({_ASSIGNED})
"""

SEGMENT_SUMMARY = f"""
SELECT segment, customers, customers / sum(customers) OVER () AS share,
    days / 100 AS mean_recency, purchases / 100 AS mean_frequency, spent / 100 AS mean_monetary,
    printf(
        'Customers who spent %s on average, made %.1f purchases, and last visited %.0f days ago',
        {rules.format_dollars_sql("spent")}, mean_frequency, mean_recency) AS description
FROM ({_MEANS_IN_CENTS})
"""

SEGMENT_DISTRIBUTION = f"SELECT segment, customers, share FROM ({SEGMENT_SUMMARY})"

_CELL_STARTS = [
    0,
    *(digit * 10**power for power in range(24) for digit in range(1, 10)),
]

SEGMENT_SCATTER_CELLS = f"""
WITH cells AS (SELECT unnest({_CELL_STARTS})::DOUBLE AS start)
SELECT segment, segment_color, r.start AS recency_from, f.start AS frequency_from,
    m.start AS monetary_from, count(*) AS customers
FROM ({_ASSIGNED})
ASOF JOIN cells AS r ON recency >= r.start
ASOF JOIN cells AS f ON frequency >= f.start
ASOF JOIN cells AS m ON monetary >= m.start
GROUP BY ALL
"""

SEGMENT_RECOMMENDATIONS = f"""
WITH verdicts AS (
    SELECT segment,
        days * sum(customers) OVER () < 100 * sum(all_days) OVER () AS is_active,
        spent * sum(customers) OVER () > 100 * sum(all_spend) OVER () AS is_vip
    FROM ({_MEANS_IN_CENTS}))
SELECT segment, 'active' AS kind,
    'These are active customers. Consider cross-selling and loyalty programs.' AS advice
FROM verdicts WHERE is_active
UNION ALL
SELECT segment, 'reactivate', 'These customers need reactivation. Consider special promotions.'
FROM verdicts WHERE NOT is_active
UNION ALL
SELECT segment, 'vip', 'High-value customers. Provide VIP treatment and personalized service.'
FROM verdicts WHERE is_vip
"""

SEGMENT_MONTHLY_GROWTH = f"""
SELECT segment, {rules.YEAR_MONTH} AS year_month, count(DISTINCT customer_id) AS customers,
    sum(total)::DOUBLE AS revenue, {rules.growth_sql("segment")} AS growth
{_SEGMENT_LINES}
GROUP BY segment, year_month
"""

SEGMENT_TOP_PRODUCTS = f"""
SELECT segment, {rules.sales_rank_sql("segment")} AS position, description,
    sum(total)::DOUBLE AS revenue, count(DISTINCT customer_id) AS customers
{_SEGMENT_LINES}
GROUP BY segment, description
QUALIFY position <= 10
"""
