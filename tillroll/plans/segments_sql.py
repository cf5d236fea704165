"""DuckDB SQL for the segment reports."""

from tillroll.plans.cleaning_sql import WITH_CLEAN
from tillroll.plans.customers_sql import CUSTOMER_RFM_SCORES

# The placeholder in these templates takes a spend expression.
SEGMENT_TEMPLATE = """CASE WHEN {0} >= 5000 THEN 'VIP' WHEN {0} >= 2000 THEN 'High Value'
    WHEN {0} >= 500 THEN 'Medium Value' WHEN {0} < 500 THEN 'Standard' END"""
ACTION_TEMPLATE = """CASE WHEN {0} >= 5000 THEN 'Assign dedicated account manager'
    WHEN {0} >= 2000 THEN 'Send premium offer' WHEN {0} >= 500 THEN 'Send standard offer'
    WHEN {0} < 500 THEN 'Regular communication' END"""

SEGMENT_LIST = "['Standard', 'Medium Value', 'High Value', 'VIP']"

CUSTOMER_SEGMENTS = f"""
{WITH_CLEAN}
SELECT customer_id, round(fsum(amount), 6) AS total_spend,
    {SEGMENT_TEMPLATE.format("total_spend")} AS segment, {ACTION_TEMPLATE.format("total_spend")} AS action
FROM clean GROUP BY customer_id
"""

SEGMENT_REVENUE = f"""
WITH customers AS (SELECT *, {SEGMENT_TEMPLATE.format("monetary")} AS segment FROM ({CUSTOMER_RFM_SCORES}))
SELECT segment, count(customer_id) AS n_customers, coalesce(sum(monetary), 0) AS revenue,
    coalesce(100 * sum(monetary) / sum(sum(monetary)) OVER (), 0) AS revenue_pct,
    median(monetary) AS median_spend, avg(frequency) AS avg_invoices,
    avg(recency_days) AS avg_recency_days
FROM (SELECT unnest({SEGMENT_LIST}) AS segment) LEFT JOIN customers USING (segment)
GROUP BY segment
"""

SEGMENT_MIGRATION = f"""
{WITH_CLEAN},
years AS (
    SELECT round(fsum(amount) FILTER (invoice_date < '2010-11-01'), 6) AS one,
        round(fsum(amount) FILTER (invoice_date >= '2010-11-01'), 6) AS two
    FROM clean GROUP BY customer_id
)
SELECT coalesce({SEGMENT_TEMPLATE.format("one")}, 'None') AS from_segment,
    coalesce({SEGMENT_TEMPLATE.format("two")}, 'None') AS to_segment, count(*) AS n_customers,
    coalesce(sum(one), 0) AS spend_before, coalesce(sum(two), 0) AS spend_after,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY from_segment) AS pct_of_from
FROM years GROUP BY from_segment, to_segment
"""

MONTHLY_CUSTOMER_SNAPSHOTS = f"""
{WITH_CLEAN},
calendar AS (
    SELECT unnest(generate_series(
        date_trunc('month', min(invoice_date)), max(invoice_date), INTERVAL 1 MONTH
    )) AS month_start
    FROM clean
)
SELECT customer_id, month_start::DATE AS snapshot_month,
    date_sub('day', max(invoice_date), month_start + INTERVAL 1 MONTH) AS recency_days,
    count(DISTINCT invoice) AS frequency, round(fsum(amount), 6) AS spend_to_date,
    {SEGMENT_TEMPLATE.format("spend_to_date")} AS segment
FROM clean JOIN calendar ON invoice_date < month_start + INTERVAL 1 MONTH
GROUP BY customer_id, month_start
"""

CANCELLATION_EXPOSURE = f"""
{WITH_CLEAN},
bought AS (SELECT customer_id, fsum(amount) AS gross FROM clean GROUP BY customer_id),
cancelled AS (
    SELECT customer_id, count(*) AS n_cancelled, fsum(-quantity * price) AS refund FROM raw
    WHERE invoice LIKE 'C%' AND quantity < 0 AND price > 0 AND NOT isnan(price)
        AND country = 'United Kingdom'
    GROUP BY customer_id
)
SELECT customer_id, round(gross, 6) AS gross_spend, n_cancelled,
    round(refund, 6) AS cancelled_value, round(gross - refund, 6) AS net_spend,
    {SEGMENT_TEMPLATE.format("gross_spend")} AS gross_segment, {SEGMENT_TEMPLATE.format("net_spend")} AS net_segment
FROM bought JOIN cancelled USING (customer_id)
"""
