"""DuckDB reference queries for the expected output of the scoring request streaming jobs."""

from tillroll.plans.scoring_sql import (
    SCORED_REQUESTS,
    VALIDATED_REQUESTS,
    REQUEST_VALUES,
)

STREAM_RESPONSES = f"""
SELECT request_id, received_at, status, predicted_spend, segment, action FROM ({SCORED_REQUESTS})
"""

HOURLY_REQUEST_HEALTH = f"""
SELECT date_trunc('hour', received_at) AS hour_start, count(*) AS n_requests,
    count(*) FILTER (status = 'ok') AS n_ok,
    count(*) FILTER (status = 'unsupported_type') AS n_unsupported,
    count(*) FILTER (status = 'bad_body') AS n_bad_body,
    100 * (n_requests - n_ok) / n_requests AS reject_pct
FROM ({VALIDATED_REQUESTS}) GROUP BY hour_start
"""

DAILY_REQUEST_DRIFT = f"""
SELECT received_at::DATE AS request_day, feature, count(*) AS n_requests, avg(x) AS mean,
    min(x) AS min, max(x) AS max, (avg(x) - center) / spread AS mean_shift,
    count(*) FILTER (x < seen_min OR x > seen_max) AS n_outside
FROM ({REQUEST_VALUES}) GROUP BY request_day, feature, center, spread
"""

DAILY_LIVE_ACCURACY = f"""
WITH actuals AS (
    SELECT request_id, arg_max(actual_spend, outcome_id) AS actual FROM request_outcomes
    WHERE isfinite(actual_spend) AND actual_spend > 0 GROUP BY request_id
)
SELECT received_at::DATE AS request_day, count(*) AS n_requests, count(actual) AS n_labelled,
    avg(e) AS bias, avg(abs(e)) AS mae, sqrt(avg(e * e)) AS rmse,
    100 * avg(abs(e) / actual) AS mape,
    CASE WHEN min(actual) < max(actual) THEN 1 - avg(e * e) / var_pop(actual) END AS r2,
    coalesce(mae < 600 AND rmse < 4000 AND r2 > 0.75 AND mape < 15, false) AS within_limits
FROM (
    SELECT received_at, actual, actual - predicted AS e
    FROM ({SCORED_REQUESTS}) LEFT JOIN actuals USING (request_id) WHERE status = 'ok'
)
GROUP BY request_day
"""
