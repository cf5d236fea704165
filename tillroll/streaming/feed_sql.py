"""DuckDB reference queries for the expected output of the invoice feed streaming jobs."""

from tillroll.plans.cleaning_sql import DERIVED_COLUMNS, IS_VALID_LINE, WITH_CLEAN
from tillroll.plans.customers_sql import FEATURE_CTES
from tillroll.plans.refresh_sql import WITH_CLEAN_INCLUDING_FEED
from tillroll.plans.scoring_sql import CUSTOMER_VALUES, FOREST_CTES
from tillroll.plans.segments_sql import SEGMENT_TEMPLATE

FEED_SALES = f"""
SELECT DISTINCT * EXCLUDE (arrived_at), {DERIVED_COLUMNS} FROM invoice_feed
WHERE {IS_VALID_LINE} AND country = 'United Kingdom'
"""

CLEAN_FEED_LINES = f"""
{WITH_CLEAN} SELECT * FROM ({FEED_SALES}) WHERE amount <= (SELECT cutoff FROM cutoff)
"""

LIVE_CUSTOMER_TOTALS = f"""
SELECT customer_id, count(*) AS n_lines, count(DISTINCT invoice) AS n_invoices,
    round(fsum(amount), 6) AS total_spend, max(amount) AS max_amount,
    min(invoice_date) AS first_purchase, max(invoice_date) AS last_purchase,
    {SEGMENT_TEMPLATE.format("total_spend")} AS segment
FROM ({FEED_SALES}) GROUP BY customer_id
"""

DAILY_FUNNEL = f"""
SELECT invoice_date::DATE AS invoice_day, count(*) AS n_messages,
    count(customer_id) AS n_with_customer,
    count(customer_id) FILTER (stands) AS n_not_cancelled,
    count(customer_id) FILTER (stands AND quantity > 0) AS n_positive_quantity,
    count(*) FILTER ({IS_VALID_LINE}) AS n_positive_price, count(*) FILTER (kept) AS n_kept,
    coalesce(sum(quantity * price) FILTER (kept), 0) AS revenue,
    count(*) FILTER (arrived_at::DATE > invoice_date::DATE) AS n_late
FROM (
    SELECT DISTINCT *, coalesce(invoice, '') NOT LIKE 'C%' AS stands,
        {IS_VALID_LINE} AND country = 'United Kingdom' AS kept
    FROM invoice_feed
)
GROUP BY invoice_day
"""

SEGMENT_UPGRADES = f"""
WITH running AS (
    SELECT *, round(
        sum(amount) OVER (PARTITION BY customer_id ORDER BY invoice_date, message_id), 6
    ) AS running_spend
    FROM ({FEED_SALES})
),
limits(segment, needed) AS (VALUES ('Medium Value', 500), ('High Value', 2000), ('VIP', 5000))
SELECT customer_id, segment, message_id, invoice_date AS reached_at, running_spend
FROM running JOIN limits ON running_spend >= needed
QUALIFY row_number() OVER (PARTITION BY customer_id, segment ORDER BY invoice_date, message_id) = 1
"""

LIVE_CUSTOMER_SCORES = f"""
WITH RECURSIVE customers AS MATERIALIZED (
    {WITH_CLEAN_INCLUDING_FEED}, {FEATURE_CTES} SELECT * FROM features
),
input_values AS ({CUSTOMER_VALUES}), {FOREST_CTES}
SELECT customer_id, total_spend, days_since_last_purchase, m_score, predicted_spend, segment
FROM customers LEFT JOIN predictions ON id = customer_id
"""
