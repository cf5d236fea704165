"""DuckDB reference queries for the per-customer jobs."""

from tillroll.plans.cleaning_sql import WITH_CLEAN

# CTEs to append to a WITH clause that already defines "market_lines". They add "rfm" per country.
RFM_CTES = """
measures AS (
    SELECT country, customer_id,
        date_sub('day', max(invoice_date), max(max(invoice_date)) OVER (PARTITION BY country))
            AS recency_days,
        count(DISTINCT invoice) AS frequency, round(fsum(amount), 6) AS monetary
    FROM market_lines GROUP BY country, customer_id
),
cells AS (
    SELECT country, customer_id, unnest(['r', 'f', 'm']) AS measure,
        unnest([recency_days, frequency, monetary]::DOUBLE[]) AS x
    FROM measures
),
edges AS (
    SELECT country, measure, min(x) AS lo, max(x) AS hi,
        quantile_cont(x, [0, 0.2, 0.4, 0.6, 0.8, 1]::DOUBLE[]) AS q
    FROM cells GROUP BY country, measure
),
levels AS (
    SELECT country, customer_id, measure, CASE
        WHEN lo = hi THEN 3
        WHEN list_unique(q) = 6 THEN 1 + len(list_filter(q[2:5], lambda edge: edge < x))
        ELSE 1 + len(list_filter([1, 2, 3, 4], lambda step: lo + step * (hi - lo) / 5 < x))
    END::INT AS score
    FROM cells JOIN edges USING (country, measure)
),
scores AS (
    SELECT country, customer_id, 6 - max(score) FILTER (measure = 'r') AS r_score,
        max(score) FILTER (measure = 'f') AS f_score, max(score) FILTER (measure = 'm') AS m_score,
        r_score + f_score + m_score AS rfm_score
    FROM levels GROUP BY country, customer_id
),
rfm AS (SELECT * FROM measures JOIN scores USING (country, customer_id))
"""

# CTEs to append to a WITH clause that already defines "clean". They add "features".
FEATURE_CTES = f"""
market_lines AS (SELECT * FROM clean), {RFM_CTES},
peaks AS (
    SELECT customer_id, month AS peak_shopping_month FROM clean GROUP BY customer_id, month
    QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY round(fsum(amount), 6) DESC, month
    ) = 1
),
rolled AS (
    SELECT customer_id, fsum(amount) AS total_spend, count(invoice) AS num_transactions,
        count(DISTINCT invoice) AS num_unique_invoices, avg(amount) AS avg_transaction_amount,
        max(amount) AS max_transaction_amount, min(amount) AS min_transaction_amount,
        coalesce(stddev_samp(amount), 0) AS std_transaction_amount,
        median(amount) AS median_transaction, sum(quantity)::BIGINT AS total_quantity,
        avg(quantity) AS avg_quantity, max(quantity) AS max_quantity, avg(price) AS avg_price,
        max(price) AS max_price, avg(month) AS avg_month, avg(day_of_week) AS avg_day_of_week,
        avg(hour) AS avg_hour, sum(is_weekend)::BIGINT AS weekend_purchases,
        count(DISTINCT stock_code) AS num_unique_products,
        count(DISTINCT description) AS num_unique_descriptions,
        date_sub('day', max(invoice_date), max(max(invoice_date)) OVER ())
            AS days_since_last_purchase,
        date_sub('day', min(invoice_date), max(invoice_date)) AS customer_lifetime_days,
        customer_lifetime_days / greatest(num_unique_invoices, 1) AS purchase_frequency_days,
        weekend_purchases / nullif(num_transactions, 0) AS weekend_ratio,
        total_quantity / nullif(num_unique_invoices, 0) AS avg_items_per_invoice,
        total_spend / total_quantity AS amount_per_unit,
        count(invoice) FILTER (high_value) AS high_value_txn_count,
        high_value_txn_count / nullif(num_transactions, 0) AS high_value_ratio,
        coalesce(sum(amount) FILTER (month >= 10), 0) AS q4_spend
    FROM (SELECT *, amount > (SELECT median(amount) FROM clean) AS high_value FROM clean)
    GROUP BY customer_id
),
features AS (
    SELECT rolled.* EXCLUDE (q4_spend), frequency, total_spend AS monetary,
        r_score, f_score, m_score, rfm_score, peak_shopping_month,
        q4_spend, q4_spend / total_spend AS q4_spend_ratio
    FROM rolled JOIN rfm USING (customer_id) JOIN peaks USING (customer_id)
)
"""

CUSTOMER_FEATURES = f"{WITH_CLEAN}, {FEATURE_CTES} SELECT * FROM features"

CUSTOMER_SPEND_PROFILE = f"""
{WITH_CLEAN}
SELECT customer_id, count(*) AS n_lines, count(invoice) AS num_transactions,
    count(DISTINCT invoice) AS num_unique_invoices,
    count(DISTINCT stock_code) AS num_unique_products,
    count(DISTINCT description) AS num_unique_descriptions,
    sum(amount) AS total_spend, avg(amount) AS avg_amount, min(amount) AS min_amount,
    max(amount) AS max_amount, median(amount) AS median_amount,
    coalesce(stddev_samp(amount), 0) AS std_amount, sum(quantity)::BIGINT AS total_quantity,
    min(invoice_date) AS first_purchase, max(invoice_date) AS last_purchase
FROM clean GROUP BY customer_id
"""

CUSTOMER_MONTHLY_SPEND = f"""
{WITH_CLEAN}
SELECT customer_id, month, count(*) AS n_lines, fsum(amount) AS spend,
    spend / sum(spend) OVER (PARTITION BY customer_id) AS share,
    row_number() OVER (PARTITION BY customer_id ORDER BY round(spend, 6) DESC, month) = 1 AS is_peak
FROM clean GROUP BY customer_id, month
"""

HIGH_VALUE_LINES = f"""
{WITH_CLEAN}
SELECT *, median(amount) OVER () AS median_amount FROM clean QUALIFY amount > median_amount
"""

CUSTOMER_RFM_SCORES = f"""
{WITH_CLEAN}, market_lines AS (SELECT * FROM clean), {RFM_CTES}
SELECT * EXCLUDE (country) FROM rfm
"""

RFM_SCORE_SUMMARY = f"""
WITH scored AS (
    UNPIVOT ({CUSTOMER_RFM_SCORES})
    ON r_score, f_score, m_score, rfm_score INTO NAME score_name VALUE score
)
SELECT score_name, count(score) AS n_customers, round(avg(score), 2) AS mean,
    round(stddev_samp(score), 2) AS std, min(score)::DOUBLE AS min,
    quantile_cont(score::DOUBLE, 0.25) AS q1, median(score::DOUBLE) AS median,
    quantile_cont(score::DOUBLE, 0.75) AS q3, max(score)::DOUBLE AS max
FROM (SELECT unnest(['r_score', 'f_score', 'm_score', 'rfm_score']) AS score_name)
LEFT JOIN scored USING (score_name)
GROUP BY score_name
"""

RFM_BY_COUNTRY = f"""
{WITH_CLEAN}, market_lines AS (SELECT * FROM all_markets), {RFM_CTES} SELECT * FROM rfm
"""
