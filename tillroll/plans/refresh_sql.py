"""DuckDB SQL for the monthly refresh report, using a full rebuild from the extracts and feed."""

from tillroll.plans.cleaning_sql import CLEAN_INVOICE_LINES, CLEANING_CTES, RAW_LINES

WITH_CLEAN_INCLUDING_FEED = f"""
WITH raw AS ({RAW_LINES} UNION ALL BY NAME SELECT DISTINCT * FROM invoice_feed), {CLEANING_CTES}
"""

REFRESHED_MONTHS = f"""
SELECT year, month, count(*) FILTER (NOT is_new) AS n_before, count(*) FILTER (is_new) AS n_after,
    count(message_id) AS n_from_feed, coalesce(sum(amount) FILTER (is_new), 0) AS revenue
FROM (
    SELECT false AS is_new, * FROM ({CLEAN_INVOICE_LINES})
    UNION ALL BY NAME ({WITH_CLEAN_INCLUDING_FEED} SELECT true AS is_new, * FROM clean)
)
GROUP BY year, month
"""
