"""DuckDB SQL for parsing and validating training run records."""

# These templates take a JSON expression and a field name.
JSON_NUMBER_TEMPLATE = """CASE WHEN json_type({0}, '$.{1}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
    THEN ({0} ->> '$.{1}')::DOUBLE END AS {1}"""
JSON_INTEGER_TEMPLATE = """CASE WHEN json_type({0}, '$.{1}') IN ('BIGINT', 'UBIGINT')
    THEN try_cast({0} ->> '$.{1}' AS BIGINT) END AS {1}"""

# These templates take a string expression to parse as JSON.
JSON_OBJECT_TEMPLATE = (
    "CASE WHEN json_type(try_cast({0} AS JSON)) = 'OBJECT' THEN {0}::JSON END"
)
JSON_STRING_ARRAY_TEMPLATE = """CASE WHEN json_type(try_cast({0} AS JSON)) = 'ARRAY'
    AND list_has_all(['VARCHAR'], json_type(try_cast({0} AS JSON), '$[*]'))
    THEN json_extract_string({0}, '$[*]') END"""

WITH_METRICS = f"""
WITH records AS (SELECT run_id, {JSON_OBJECT_TEMPLATE.format("metrics_json")} AS record FROM model_runs),
metrics AS (
    SELECT run_id, record IS NOT NULL AS readable,
        CASE WHEN json_type(record, '$.model_name') = 'VARCHAR' THEN record ->> '$.model_name' END
            AS model_name,
        {JSON_NUMBER_TEMPLATE.format("record", "mae")}, {JSON_NUMBER_TEMPLATE.format("record", "rmse")},
        {JSON_NUMBER_TEMPLATE.format("record", "r2")}, {JSON_NUMBER_TEMPLATE.format("record", "mape")},
        {JSON_INTEGER_TEMPLATE.format("record", "n_features")}, {JSON_INTEGER_TEMPLATE.format("record", "n_customers")},
        CASE WHEN json_type(record, '$.log_transform') = 'BOOLEAN'
            THEN (record ->> '$.log_transform')::BOOLEAN END AS log_transform,
        record -> '$.features_used' AS listed,
        coalesce(contains(model_name, 'CI/CD'), false) AS is_sample
    FROM records
)
"""

METRICS_RECORDS = f"""
{WITH_METRICS}
SELECT * EXCLUDE (listed, is_sample, names),
    CASE WHEN names = [] THEN '' ELSE array_to_string(names, ',') END AS features_used
FROM (SELECT *, {JSON_STRING_ARRAY_TEMPLATE.format("listed")} AS names FROM metrics)
"""

RELEASE_VERDICTS = f"""
{WITH_METRICS}
SELECT run_id, if(is_sample, 'sample', 'production') AS model_kind,
    coalesce(mae < if(is_sample, 5000, 600), false) AS mae_ok,
    coalesce(rmse < if(is_sample, 10000, 4000), false) AS rmse_ok,
    coalesce(r2 > if(is_sample, -1, 0.75), false) AS r2_ok,
    coalesce(mape < if(is_sample, 100, 15), false) AS mape_ok,
    mae_ok AND rmse_ok AND r2_ok AND mape_ok AS approved,
    concat_ws(',', if(mae_ok, NULL, 'mae'), if(rmse_ok, NULL, 'rmse'), if(r2_ok, NULL, 'r2'),
        if(mape_ok, NULL, 'mape')) AS failed_checks
FROM metrics
"""

METRICS_CHECKS = f"""
{WITH_METRICS}
SELECT run_id, mae + rmse + r2 + mape IS NOT NULL AS complete,
    coalesce(log_transform, false) AS log_flag_ok,
    coalesce(json_array_length(listed) >= 10, false) AS features_ok,
    coalesce(mae < 5000, false) AS mae_ok, coalesce(rmse < 10000, false) AS rmse_ok,
    if(is_sample, NULL, coalesce(r2 > 0.75, false)) AS r2_ok,
    if(is_sample, NULL, coalesce(mape < 20, false)) AS mape_ok,
    complete AND log_flag_ok AND features_ok AND mae_ok AND rmse_ok
        AND (is_sample OR r2_ok AND mape_ok) AS passed
FROM metrics
"""

WITH_PROFILES = f"""
WITH runs AS (
    SELECT run_id, {JSON_STRING_ARRAY_TEMPLATE.format("feature_list_json")} AS listed,
        {JSON_OBJECT_TEMPLATE.format("profile_json")} AS profile
    FROM model_runs
),
entries AS (
    SELECT run_id, feature, (list_position(listed, feature) - 1)::INT AS slot,
        {JSON_NUMBER_TEMPLATE.format("entry", "mean")}, {JSON_NUMBER_TEMPLATE.format("entry", "std")},
        {JSON_NUMBER_TEMPLATE.format("entry", "min")}, {JSON_NUMBER_TEMPLATE.format("entry", "max")},
        {JSON_NUMBER_TEMPLATE.format("entry", "median")}
    FROM (
        SELECT *, unnest(json_keys(profile)) AS feature, unnest(profile -> '$.*') AS entry FROM runs
    )
)
"""

PROFILE_ENTRIES = f"{WITH_PROFILES} SELECT * FROM entries"

PROFILE_CHECKS = f"""
{WITH_PROFILES},
covered AS (
    SELECT run_id, count(slot) AS n_profiled,
        count(*) - count(mean + std + min + max + median) AS n_gaps
    FROM entries GROUP BY run_id
)
SELECT run_id, listed IS NOT NULL AS list_readable, profile IS NOT NULL AS profile_readable,
    coalesce(list_unique(listed), 0)::BIGINT AS n_features,
    n_features - coalesce(n_profiled, 0) AS n_unprofiled, coalesce(n_gaps, 0) AS n_incomplete,
    list_readable AND profile_readable AND n_unprofiled = 0 AND n_incomplete = 0 AS passed
FROM runs LEFT JOIN covered USING (run_id)
"""
