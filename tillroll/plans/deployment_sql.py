"""DuckDB SQL for the deployment history."""

from tillroll.plans.run_records_sql import (
    METRICS_CHECKS,
    METRICS_RECORDS,
    PROFILE_CHECKS,
    RELEASE_VERDICTS,
)

DEPLOYMENT_HISTORY = f"""
WITH offers AS MATERIALIZED (
    SELECT run_id, mae, r2,
        CASE
            WHEN NOT approved THEN 'refused'
            WHEN NOT (record.passed AND profile.passed) THEN 'failed_checks'
            ELSE 'deployed'
        END AS decision
    FROM ({METRICS_RECORDS}) JOIN ({RELEASE_VERDICTS}) USING (run_id)
    JOIN ({METRICS_CHECKS}) AS record USING (run_id)
    JOIN ({PROFILE_CHECKS}) AS profile USING (run_id)
),
served AS (
    SELECT run_id, decision,
        max(if(decision = 'deployed', run_id, NULL)) OVER (ORDER BY run_id) AS serving_run_id
    FROM offers
)
SELECT served.*, mae AS serving_mae, r2 AS serving_r2,
    if(served.decision = 'deployed', lag(serving_run_id) OVER (ORDER BY served.run_id), NULL)
        AS replaced_run_id
FROM served LEFT JOIN offers ON offers.run_id = serving_run_id
"""
