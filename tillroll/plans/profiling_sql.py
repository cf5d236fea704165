"""DuckDB SQL for profiling the raw extracts."""

from tillroll.plans.cleaning_sql import RAW_LINES

RAW_OVERVIEW = f"""
SELECT count(*) AS n_rows, min(invoice_date) AS first_date, max(invoice_date) AS last_date,
    count(DISTINCT customer_id) AS n_customers, count(DISTINCT stock_code) AS n_products,
    count(DISTINCT country) AS n_countries, count(DISTINCT invoice) AS n_invoices,
    count(*) FILTER (quantity > 0) AS n_positive,
    count(*) FILTER (quantity = 0) AS n_zero,
    count(*) FILTER (quantity < 0) AS n_negative,
    100 * n_positive / nullif(n_rows, 0) AS pct_positive,
    100 * n_zero / nullif(n_rows, 0) AS pct_zero,
    100 * n_negative / nullif(n_rows, 0) AS pct_negative,
    count(*) FILTER (invoice LIKE 'C%') AS n_cancelled,
    avg(quantity) FILTER (quantity > 0) AS quantity_mean,
    median(quantity::DOUBLE) FILTER (quantity > 0) AS quantity_median,
    quantile_cont(quantity::DOUBLE, 0.95::DOUBLE) FILTER (quantity > 0) AS quantity_p95,
    max(quantity) FILTER (quantity > 0) AS quantity_max
FROM ({RAW_LINES})
"""

RAW_NULL_PROFILE = f"""
WITH raw AS (
    SELECT * REPLACE (CASE WHEN NOT isnan(price) THEN price END AS price) FROM ({RAW_LINES})
),
gaps AS (
    UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM raw)
    ON COLUMNS(*) INTO NAME column_name VALUE null_count
)
SELECT column_name, null_count,
    round(100 * null_count / (SELECT count(*) FROM raw), 2) AS null_pct,
    CASE column_name WHEN 'customer_id' THEN 'remove' WHEN 'description' THEN 'keep' END AS action
FROM gaps WHERE null_count > 0
"""

# Extends a WITH clause with the "bins" CTE. Requires a preceding "charted" (chart, k, x) CTE.
HISTOGRAM_CTES = """
ranges AS (SELECT chart, k, min(x) AS lo, max(x) AS hi FROM charted GROUP BY chart, k),
filled AS (
    SELECT chart, count(*) AS n,
        CASE WHEN lo = hi THEN k // 2 ELSE least(floor(k * (x - lo) / (hi - lo)), k - 1) END AS bin
    FROM charted JOIN ranges USING (chart, k) GROUP BY ALL
),
grid AS (
    SELECT chart, k, unnest(range(k))::INT AS bin,
        lo - 0.5 * (lo = hi)::INT AS first_edge, hi + 0.5 * (lo = hi)::INT AS last_edge
    FROM ranges
),
bins AS (
    SELECT chart, grid.bin, first_edge + grid.bin * (last_edge - first_edge) / k AS bin_lower,
        first_edge + (grid.bin + 1) * (last_edge - first_edge) / k AS bin_upper, coalesce(n, 0) AS n
    FROM grid LEFT JOIN filled USING (chart, bin)
)
"""

QUANTITY_HISTOGRAM = f"""
WITH charted AS (
    SELECT 'quantity' AS chart, 50 AS k, least(quantity, 100)::DOUBLE AS x
    FROM ({RAW_LINES}) WHERE quantity > 0
), {HISTOGRAM_CTES}
SELECT bin, bin_lower, bin_upper, n AS n_lines FROM bins
"""

QUANTITY_BOXPLOT = f"""
WITH capped AS (SELECT least(quantity, 200)::DOUBLE AS x FROM ({RAW_LINES}) WHERE quantity > 0),
boxed AS (
    SELECT x, quantile_cont(x, 0.25) OVER () AS lo, quantile_cont(x, 0.75) OVER () AS hi,
        x < lo - 1.5 * (hi - lo) AS below, x > hi + 1.5 * (hi - lo) AS above
    FROM capped
)
SELECT count(*) AS n_lines, min(lo) AS q1, median(x) AS median, min(hi) AS q3,
    least(min(x) FILTER (NOT below), q1) AS whisker_low,
    greatest(max(x) FILTER (NOT above), q3) AS whisker_high,
    count(*) FILTER (below) AS n_low_outliers, count(*) FILTER (above) AS n_high_outliers
FROM boxed
"""

EXTRACT_OVERLAP = """
WITH y1 AS (
    SELECT invoice_date::DATE AS invoice_day, * REPLACE (nullif(price, 'NaN'::DOUBLE) AS price)
    FROM invoice_lines_y1
),
y2 AS (
    SELECT invoice_date::DATE AS invoice_day, * REPLACE (nullif(price, 'NaN'::DOUBLE) AS price)
    FROM invoice_lines_y2
),
shared AS (
    SELECT invoice_day, count(*) AS n, sum(quantity) AS units
    FROM (SELECT * FROM y1 INTERSECT ALL SELECT * FROM y2) GROUP BY invoice_day
)
SELECT invoice_day, rows_y1, rows_y2,
    coalesce(n, 0) AS shared_rows, coalesce(units, 0)::BIGINT AS shared_units
FROM (SELECT invoice_day, count(*) AS rows_y1 FROM y1 GROUP BY invoice_day)
JOIN (SELECT invoice_day, count(*) AS rows_y2 FROM y2 GROUP BY invoice_day) USING (invoice_day)
LEFT JOIN shared USING (invoice_day)
"""
