"""DuckDB SQL for validating and profiling a customer feature table."""

from tillroll.plans.profiling_sql import HISTOGRAM_CTES
from tillroll.sources.schemas import CANDIDATE_FEATURES, MODEL_FEATURES

WITH_FEATURE_VALUES = f"""
WITH cells AS (
    SELECT total_spend AS label, unnest({["total_spend", *CANDIDATE_FEATURES]}) AS feature,
        unnest([total_spend, {", ".join(CANDIDATE_FEATURES)}]::DOUBLE[]) AS x
    FROM customer_exports
),
present AS (SELECT * FROM cells WHERE NOT isnan(x)),
finite AS (SELECT * FROM cells WHERE isfinite(x))
"""

FEATURE_CHECKS = f"""
{WITH_FEATURE_VALUES},
counted AS (
    SELECT 16 * (SELECT count(*) FROM customer_exports)
            - count(*) FILTER (feature IN {MODEL_FEATURES}) AS no_null_features,
        count(*) FILTER (feature = 'total_spend' AND x <= 0) AS target_positive,
        count(*) FILTER (feature = 'weekend_ratio' AND no_share) AS weekend_ratio_range,
        count(*) FILTER (feature = 'high_value_ratio' AND no_share) AS high_value_ratio_range,
        count(*) FILTER (feature = 'q4_spend_ratio' AND no_share) AS q4_spend_ratio_range,
        count(*) FILTER (feature = 'days_since_last_purchase' AND x < 0) AS recency_not_negative,
        (SELECT (count(*) < 100)::BIGINT FROM customer_exports) AS minimum_customers
    FROM (SELECT *, x < 0 OR x > 1 AS no_share FROM present)
)
SELECT rule, violations, violations = 0 AS passed
FROM (UNPIVOT counted ON COLUMNS(*) INTO NAME rule VALUE violations)
"""

TARGET_SKEW_PROFILE = """
WITH spends AS (SELECT total_spend AS x FROM customer_exports WHERE isfinite(total_spend)),
scaled AS (
    SELECT 'raw' AS scale, x FROM spends
    UNION ALL SELECT 'log1p', ln(1 + x) FROM spends WHERE x > -1
)
SELECT scale, count(x) AS n_customers, min(x) AS min, max(x) AS max, avg(x) AS mean,
    median(x) AS median,
    CASE WHEN count(x) < 3 THEN NULL WHEN min(x) = max(x) THEN 0 ELSE skewness(x) END AS skew,
    coalesce(skew > 1, false) AS right_skewed
FROM (SELECT unnest(['raw', 'log1p']) AS scale) LEFT JOIN scaled USING (scale)
GROUP BY scale
"""

FEATURE_NULL_COUNTS = f"""
{WITH_FEATURE_VALUES}
SELECT feature, count(*) AS null_count, feature IN {MODEL_FEATURES} AS is_model_feature
FROM cells WHERE x IS NULL OR isnan(x) GROUP BY feature
"""

FEATURE_CORRELATIONS = f"""
{WITH_FEATURE_VALUES},
correlated AS (
    SELECT feature, count(x) AS n_pairs,
        CASE WHEN min(x) < max(x) AND min(label) < max(label) THEN corr(x, label) END AS correlation
    FROM (SELECT unnest({list(CANDIDATE_FEATURES)}) AS feature)
    LEFT JOIN (SELECT * FROM finite WHERE isfinite(label)) USING (feature)
    GROUP BY feature
)
SELECT *,
    row_number() OVER (ORDER BY round(abs(correlation), 9) DESC NULLS LAST, feature)::INT
        AS strength_rank,
    CASE WHEN strength_rank <= 15 THEN 'strongest' WHEN strength_rank >= 26 THEN 'weakest' END
        AS listing
FROM correlated
"""

FEATURE_HISTOGRAMS = f"""
{WITH_FEATURE_VALUES},
charted(chart, k, x) AS (
    SELECT feature, 40, least(x, quantile_cont(x, 0.95::DOUBLE) OVER (PARTITION BY feature))
    FROM finite WHERE feature IN ('total_spend', 'num_transactions', 'avg_transaction_amount')
    UNION ALL
    SELECT 'log_total_spend', 40, ln(1 + x) FROM finite WHERE feature = 'total_spend' AND x > -1
    UNION ALL SELECT feature, 40, x FROM finite WHERE feature = 'days_since_last_purchase'
    UNION ALL SELECT feature, 12, x FROM finite WHERE feature = 'rfm_score'
), {HISTOGRAM_CTES}
SELECT chart, bin, bin_lower, bin_upper, n AS n_customers FROM bins
"""

TRAINING_PROFILE = f"""
{WITH_FEATURE_VALUES}
SELECT feature, count(x) AS n_values, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min,
    max(x) AS max, median(x) AS median
FROM (SELECT unnest({list(MODEL_FEATURES)}) AS feature) LEFT JOIN finite USING (feature)
GROUP BY feature
"""
