"""DuckDB SQL for evaluating logged predictions."""

from tillroll.plans.profiling_sql import HISTOGRAM_CTES
from tillroll.plans.segments_sql import SEGMENT_TEMPLATE, SEGMENT_LIST

WITH_PREDICTIONS = """
WITH predictions AS (
    SELECT run_id, candidate, customer_id, predicted_log, actual_spend AS actual,
        exp(predicted_log) - 1 AS predicted, actual - predicted AS residual
    FROM holdout_scores
    WHERE actual_spend >= 0 AND NOT isnan(actual_spend) AND NOT isnan(predicted_log)
)
"""

HOLDOUT_METRICS = f"""
{WITH_PREDICTIONS}
SELECT run_id, candidate, count(*) AS n_rows, avg(abs(residual)) AS mae,
    sqrt(avg(residual ** 2)) AS rmse,
    CASE WHEN min(actual) < max(actual) THEN 1 - avg(residual ** 2) / var_pop(actual) END AS r2,
    100 * avg(abs(residual) / actual) FILTER (actual > 0) AS mape,
    CASE WHEN min(actual) < max(actual)
        THEN 1 - avg((ln(1 + actual) - predicted_log) ** 2) / var_pop(ln(1 + actual))
    END AS r2_log
FROM predictions GROUP BY run_id, candidate
"""

GATED_BEST_CANDIDATES = f"""
WITH winners AS (
    SELECT * FROM ({HOLDOUT_METRICS}) WHERE round(r2, 9) > 0
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY round(r2, 9) DESC, candidate) = 1
),
recorded AS (
    SELECT run_id, candidate AS best_candidate, round(mae, 2) AS mae, round(rmse, 2) AS rmse,
        round(r2, 4) AS r2, round(mape, 2) AS mape
    FROM (SELECT DISTINCT run_id FROM holdout_scores) LEFT JOIN winners USING (run_id)
)
SELECT *, coalesce(mae < 600 AND rmse < 4000 AND r2 > 0.75 AND mape < 15, false) AS approved
FROM recorded
"""

SEGMENT_ERRORS = f"""
{WITH_PREDICTIONS},
grid AS (
    SELECT *, unnest({SEGMENT_LIST}) AS segment, unnest([1, 2, 3, 4]) AS segment_no
    FROM (SELECT DISTINCT run_id, candidate FROM predictions)
)
SELECT run_id, candidate, segment, segment_no, count(actual) AS n_rows,
    coalesce(avg(abs(residual)), 0) AS mae,
    100 * avg(abs(residual) / actual) FILTER (actual > 0) AS mape, 100 - mape AS accuracy
FROM grid LEFT JOIN (SELECT *, {SEGMENT_TEMPLATE.format("actual")} AS segment FROM predictions)
    USING (run_id, candidate, segment)
GROUP BY run_id, candidate, segment, segment_no
"""

HOLDOUT_RESIDUALS = f"""
{WITH_PREDICTIONS}
SELECT run_id, candidate, customer_id, actual, predicted, residual,
    least(
        greatest(residual, quantile_cont(residual, 0.05::DOUBLE) OVER model),
        quantile_cont(residual, 0.95::DOUBLE) OVER model
    ) AS clipped_residual
FROM predictions WINDOW model AS (PARTITION BY run_id, candidate)
"""

RESIDUAL_HISTOGRAM = f"""
WITH charted AS (
    SELECT struct_pack(run_id, candidate) AS chart, 40 AS k, clipped_residual AS x
    FROM ({HOLDOUT_RESIDUALS})
), {HISTOGRAM_CTES}
SELECT chart.run_id, chart.candidate, bin, bin_lower, bin_upper, n AS n_rows FROM bins
"""

SEGMENT_CONFUSION = f"""
{WITH_PREDICTIONS}
SELECT candidate, {SEGMENT_TEMPLATE.format("actual")} AS actual_segment,
    {SEGMENT_TEMPLATE.format("predicted")} AS predicted_segment, count(*) AS n_rows,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY candidate, actual_segment) AS pct_of_actual,
    sum(actual) AS spend
FROM predictions GROUP BY candidate, actual_segment, predicted_segment
"""
