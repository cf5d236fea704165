"""DuckDB reference queries for the cleaning jobs."""

RAW_LINES = """
SELECT * FROM invoice_lines_y1 UNION ALL BY NAME SELECT * FROM invoice_lines_y2
"""

IS_VALID_LINE = """(
    customer_id IS NOT NULL AND coalesce(invoice, '') NOT LIKE 'C%'
    AND quantity > 0 AND price > 0 AND NOT isnan(price)
)"""

DERIVED_COLUMNS = """
    quantity * price AS amount,
    year(invoice_date)::INT AS year, month(invoice_date)::INT AS month,
    (isodow(invoice_date) - 1)::INT AS day_of_week, hour(invoice_date)::INT AS hour,
    (isodow(invoice_date) >= 6)::INT AS is_weekend, quarter(invoice_date)::INT AS quarter
"""

# CTEs to append to a WITH clause that already defines "raw".
CLEANING_CTES = f"""
valid AS (SELECT *, {DERIVED_COLUMNS} FROM raw WHERE {IS_VALID_LINE}),
cutoff AS (SELECT quantile_cont(amount, 0.999::DOUBLE) AS cutoff FROM valid),
all_markets AS (SELECT * FROM valid WHERE amount <= (SELECT cutoff FROM cutoff)),
clean AS (SELECT * FROM all_markets WHERE country = 'United Kingdom')
"""

WITH_CLEAN = f"WITH raw AS ({RAW_LINES}), {CLEANING_CTES}"

CLEAN_INVOICE_LINES = f"{WITH_CLEAN} SELECT * FROM clean"

CLEANING_FUNNEL = f"""
{WITH_CLEAN},
known AS (SELECT * FROM raw WHERE customer_id IS NOT NULL),
standing AS (SELECT * FROM known WHERE coalesce(invoice, '') NOT LIKE 'C%'),
stages(stage_no, stage, rows_after) AS (
    SELECT 0, 'original', count(*) FROM raw
    UNION ALL SELECT 1, 'customer', count(*) FROM known
    UNION ALL SELECT 2, 'cancelled', count(*) FROM standing
    UNION ALL SELECT 3, 'quantity', count(*) FROM standing WHERE quantity > 0
    UNION ALL SELECT 4, 'price', count(*) FROM valid
    UNION ALL SELECT 5, 'outlier', count(*) FROM all_markets
    UNION ALL SELECT 6, 'country', count(*) FROM clean
)
SELECT stage_no, stage,
    coalesce(lag(rows_after) OVER (ORDER BY stage_no), rows_after) AS rows_before,
    rows_before - rows_after AS rows_removed, rows_after
FROM stages
"""

CLEANING_SUMMARY = f"""
{WITH_CLEAN},
kept AS (
    SELECT (SELECT count(*) FROM raw) AS original_rows, count(*) AS final_rows,
        count(DISTINCT customer_id) AS unique_customers,
        min(invoice_date) AS date_range_start, max(invoice_date) AS date_range_end,
        round(coalesce(fsum(amount), 0), 2) AS total_revenue
    FROM clean
)
SELECT original_rows, final_rows, original_rows - final_rows AS removed_total,
    round(100 * removed_total / nullif(original_rows, 0), 1) AS removal_pct,
    unique_customers, date_range_start, date_range_end, total_revenue
FROM kept
"""

REJECTED_LINES = f"""
WITH raw AS (
    SELECT 'y1' AS source, * FROM invoice_lines_y1
    UNION ALL BY NAME SELECT 'y2' AS source, * FROM invoice_lines_y2
), {CLEANING_CTES},
judged AS (
    SELECT *, CASE
        WHEN customer_id IS NULL THEN 'customer'
        WHEN invoice LIKE 'C%' THEN 'cancelled'
        WHEN quantity <= 0 THEN 'quantity'
        WHEN price IS NULL OR isnan(price) OR price <= 0 THEN 'price'
        WHEN quantity * price > (SELECT cutoff FROM cutoff) THEN 'outlier'
        WHEN country <> 'United Kingdom' THEN 'country'
    END AS reason
    FROM raw
)
SELECT source, reason, invoice, stock_code, description, quantity, invoice_date,
    CASE WHEN NOT isnan(price) THEN price END AS price, customer_id, country
FROM judged WHERE reason IS NOT NULL
"""

AMOUNT_OUTLIER_THRESHOLD = f"""
{WITH_CLEAN},
beyond AS (SELECT amount FROM valid WHERE amount > (SELECT cutoff FROM cutoff))
SELECT count(*) AS n_lines, min(amount) AS min_amount, max(amount) AS max_amount,
    avg(amount) AS mean_amount, median(amount) AS median_amount,
    (SELECT cutoff FROM cutoff) AS threshold,
    (SELECT count(*) FROM beyond) AS n_removed,
    (SELECT coalesce(sum(amount), 0) FROM beyond) AS removed_amount
FROM valid
"""

COUNTRY_SHARES = f"""
{WITH_CLEAN}
SELECT country, count(*) AS n_lines, 100 * count(*) / sum(count(*)) OVER () AS share_pct,
    count(DISTINCT customer_id) AS n_customers, sum(amount) AS revenue,
    country = 'United Kingdom' AS kept
FROM all_markets GROUP BY country
"""

CLEAN_COLUMN_REPORT = f"""
{WITH_CLEAN},
typed(data_type, names) AS (VALUES
    ('string', ['invoice', 'stock_code', 'description', 'country']),
    ('bigint', ['quantity', 'customer_id']),
    ('timestamp_ntz', ['invoice_date']),
    ('double', ['price', 'amount']),
    ('int', ['year', 'month', 'day_of_week', 'hour', 'is_weekend', 'quarter'])
),
gaps AS (
    UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM clean)
    ON COLUMNS(*) INTO NAME column_name VALUE null_count
),
negatives AS (
    UNPIVOT (SELECT count(nullif(COLUMNS(['quantity', 'price', 'amount']) < 0, false)) FROM clean)
    ON COLUMNS(*) INTO NAME column_name VALUE negative_count
)
SELECT column_name, data_type, (SELECT count(*) FROM clean) AS n_rows,
    (SELECT count(DISTINCT customer_id) FROM clean) AS n_customers, null_count, negative_count
FROM (SELECT data_type, unnest(names) AS column_name FROM typed)
JOIN gaps USING (column_name) LEFT JOIN negatives USING (column_name)
"""

LINE_CHECKS = f"""
{WITH_CLEAN},
lines AS (
    SELECT 'raw' AS dataset, * REPLACE (CASE WHEN NOT isnan(price) THEN price END AS price) FROM raw
    UNION ALL BY NAME SELECT 'clean' AS dataset, * FROM clean
),
counted AS (
    SELECT dataset,
        8 * count(lines.dataset) - count(invoice) - count(stock_code) - count(description)
            - count(quantity) - count(invoice_date) - count(price) - count(customer_id)
            - count(country) AS no_nulls,
        count(*) FILTER (quantity <= 0) AS positive_quantity,
        count(*) FILTER (price <= 0) AS positive_price,
        count(*) FILTER (quantity * price <= 0) AS positive_amount,
        count(*) FILTER (customer_id <= 0) AS positive_customer,
        count(*) FILTER (invoice LIKE 'C%') AS no_cancelled,
        count(lines.dataset) - count(customer_id) AS customer_present,
        count(*) FILTER (country <> 'United Kingdom') AS single_country,
        count(*) FILTER (invoice_date NOT BETWEEN '2009-01-01' AND '2012-01-01') AS date_range,
        (count(lines.dataset) < 1000)::BIGINT AS minimum_rows
    FROM (VALUES ('raw'), ('clean')) AS datasets(dataset) LEFT JOIN lines USING (dataset)
    GROUP BY dataset
)
SELECT dataset, rule, violations, violations = 0 AS passed
FROM (UNPIVOT counted ON COLUMNS(* EXCLUDE dataset) INTO NAME rule VALUE violations)
"""
