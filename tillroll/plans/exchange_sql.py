"""DuckDB SQL for the CSV import and export results."""

from tillroll.plans.cleaning_sql import WITH_CLEAN

TYPED_INVOICE_RECORDS = r"""
WITH cut AS (
    SELECT *, regexp_extract_all(record_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1) AS pieces
    FROM invoice_csv
),
unquoted AS (
    SELECT *, list_transform(pieces, lambda piece: nullif(
        CASE WHEN piece LIKE '"%' THEN replace(piece[2:-2], '""', '"') ELSE piece END, ''
    )) AS f
    FROM cut
),
judged AS (
    SELECT record_id, f, CASE
        WHEN record_text =
            'invoice,stock_code,description,quantity,invoice_date,price,customer_id,country'
        THEN 'header'
        WHEN len(f) = 8 AND array_to_string(pieces, ',') = record_text
            AND f[4] SIMILAR TO '-?[0-9]+' AND try_cast(f[4] AS BIGINT) IS NOT NULL
            AND strftime(try_strptime(f[5], '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') = f[5]
            AND (f[6] IS NULL OR f[6] SIMILAR TO '-?[0-9]+(\.[0-9]+)?'
                AND isfinite(try_cast(f[6] AS DOUBLE)))
            AND (f[7] IS NULL OR f[7] SIMILAR TO '-?[0-9]+(\.[0-9]+)?'
                AND try_cast(split_part(f[7], '.', 1) AS BIGINT) IS NOT NULL)
            AND f[8] IS NOT NULL
        THEN 'ok'
        ELSE 'bad'
    END AS status
    FROM unquoted
)
SELECT record_id, status, g[1] AS invoice, g[2] AS stock_code, g[3] AS description,
    g[4]::BIGINT AS quantity, g[5]::TIMESTAMP AS invoice_date, g[6]::DOUBLE AS price,
    string_split(g[7], '.')[1]::BIGINT AS customer_id, g[8] AS country
FROM (SELECT *, CASE WHEN status = 'ok' THEN f END AS g FROM judged)
"""

MONTHLY_CONTROL_TOTALS = f"""
{WITH_CLEAN}
SELECT year, month, count(*) AS n_lines, count(*) - count(invoice) AS n_null_invoice,
    count(*) - count(description) AS n_null_description,
    count(DISTINCT description) AS n_descriptions,
    coalesce(sum(length(description)), 0)::BIGINT AS description_chars,
    sum(quantity)::BIGINT AS total_quantity, sum(amount) AS revenue, max(invoice_date) AS last_date
FROM clean GROUP BY year, month
"""
