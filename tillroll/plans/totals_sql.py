"""DuckDB SQL for the merged customer totals, as a full rebuild from both extracts."""

from tillroll.plans.cleaning_sql import IS_VALID_LINE

MERGED_CUSTOMER_TOTALS = f"""
SELECT customer_id, count(*) AS n_lines, sum(quantity * price) AS total_spend,
    count(DISTINCT invoice) AS n_invoices,
    min(invoice_date) AS first_purchase, max(invoice_date) AS last_purchase,
    CASE WHEN min(delivery) = 2 THEN 'inserted' WHEN max(delivery) = 2 THEN 'updated'
        ELSE 'unchanged' END AS change
FROM (
    SELECT 1 AS delivery, * FROM invoice_lines_y1
    UNION ALL BY NAME SELECT 2 AS delivery, * FROM invoice_lines_y2
)
WHERE {IS_VALID_LINE} AND country = 'United Kingdom'
GROUP BY customer_id
"""
