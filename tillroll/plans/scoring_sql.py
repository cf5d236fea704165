"""DuckDB SQL for scoring with and validating the deployed forest model."""

from tillroll.plans.customers_sql import CUSTOMER_FEATURES
from tillroll.plans.run_records_sql import JSON_OBJECT_TEMPLATE
from tillroll.plans.segments_sql import ACTION_TEMPLATE, SEGMENT_TEMPLATE
from tillroll.sources.schemas import MODEL_FEATURES

VALIDATED_REQUESTS = f"""
WITH bodies AS (
    SELECT *, {JSON_OBJECT_TEMPLATE.format("request_body")} AS body FROM (SELECT DISTINCT * FROM score_requests)
),
judged AS (
    SELECT *, json_type(body, '$.features[*]') AS kinds,
        try_cast(json_extract_string(body, '$.features[*]') AS DOUBLE[]) AS numbers,
        CASE
            WHEN content_type IS DISTINCT FROM 'application/json' THEN 'unsupported_type'
            WHEN body IS NULL THEN 'bad_json'
            WHEN json_type(body, '$.features') IS DISTINCT FROM 'ARRAY' THEN 'no_features'
            WHEN len(kinds) <> 16 THEN 'wrong_length'
            WHEN list_has_all(['BIGINT', 'UBIGINT', 'DOUBLE'], kinds)
                AND len(list_filter(numbers, lambda x: isfinite(x))) = 16 THEN 'ok'
            ELSE 'bad_value'
        END AS finding
    FROM bodies
)
SELECT request_id, received_at, accept_type, finding,
    if(finding IN ('ok', 'unsupported_type'), finding, 'bad_body') AS status,
    CASE WHEN finding = 'ok' THEN numbers END AS numbers
FROM judged
"""

REQUEST_VALUES = f"""
SELECT * FROM (
    SELECT request_id AS id, received_at, unnest(range(16)) AS slot, unnest(numbers) AS x
    FROM ({VALIDATED_REQUESTS}) WHERE status = 'ok'
) JOIN model_inputs USING (slot)
"""

# Requires a table or CTE named "customers".
CUSTOMER_VALUES = f"""
SELECT * FROM (
    SELECT customer_id AS id, unnest({list(MODEL_FEATURES)}) AS feature,
        unnest([{", ".join(MODEL_FEATURES)}]::DOUBLE[]) AS x
    FROM customers
) JOIN model_inputs USING (feature)
"""

# Defines the "predictions" CTE. Must follow an "input_values" CTE in a WITH RECURSIVE clause.
FOREST_CTES = f"""
vectors AS MATERIALIZED (
    SELECT id, list((x - center) / spread ORDER BY slot) AS scaled FROM input_values
    WHERE isfinite(x) GROUP BY id HAVING count(*) = 16
),
nodes AS MATERIALIZED (
    SELECT tree_id, unnest(range(len(left_child))) AS node, unnest(left_child) AS to_left,
        unnest(right_child) AS to_right, unnest(split_slot) AS slot, unnest(threshold) AS bound,
        unnest(node_value) AS estimate
    FROM forest_trees
),
walk(id, tree_id, node) AS (
    SELECT id, unnest((SELECT list(tree_id) FROM forest_trees)), 0 FROM vectors
    UNION ALL
    SELECT id, tree_id, if(scaled[slot + 1] <= bound, to_left, to_right)
    FROM walk JOIN nodes USING (tree_id, node) JOIN vectors USING (id) WHERE to_left >= 0
),
predictions AS (
    SELECT id, avg(estimate) AS predicted_log, exp(predicted_log) - 1 AS predicted,
        round(predicted, 2) AS predicted_spend, {SEGMENT_TEMPLATE.format("predicted")} AS segment,
        {ACTION_TEMPLATE.format("predicted")} AS action
    FROM walk JOIN nodes USING (tree_id, node) WHERE to_left < 0 GROUP BY id
)
"""

SCORED_REQUESTS = f"""
WITH RECURSIVE input_values AS ({REQUEST_VALUES}), {FOREST_CTES}
SELECT * FROM ({VALIDATED_REQUESTS}) LEFT JOIN predictions ON id = request_id
"""

BATCH_RESPONSES = f"""
SELECT request_id, status, predicted_spend, segment, action,
    CASE WHEN status = 'ok' THEN to_json(struct_pack(predicted_spend, segment, action))::VARCHAR END
        AS response,
    accept_type
FROM ({SCORED_REQUESTS})
"""

PARSED_REQUESTS = f"""
SELECT request_id, finding AS status,
    {", ".join(f"numbers[{position}] AS {name}" for position, name in enumerate(MODEL_FEATURES, 1))}
FROM ({VALIDATED_REQUESTS})
"""

SCORED_EXPORTS = f"""
WITH RECURSIVE customers AS (SELECT * FROM customer_exports),
input_values AS ({CUSTOMER_VALUES}), {FOREST_CTES}
SELECT * FROM customers LEFT JOIN predictions ON id = customer_id
"""

CUSTOMER_SCORES = f"""
SELECT customer_id, predicted IS NOT NULL AS scored, predicted_spend, segment, action
FROM ({SCORED_EXPORTS})
"""

SCORE_REASONS = f"""
WITH RECURSIVE customers AS (SELECT * FROM customer_exports),
input_values AS ({CUSTOMER_VALUES}), {FOREST_CTES},
moves AS (
    SELECT tree_id, node, parent.slot, nodes.estimate - parent.estimate AS credit
    FROM (
        SELECT tree_id, slot, estimate, unnest([to_left, to_right]) AS node FROM nodes
    ) AS parent JOIN nodes USING (tree_id, node)
),
credits AS (
    SELECT id, slot, sum(credit) / (SELECT count(*) FROM forest_trees) AS credit
    FROM walk JOIN moves USING (tree_id, node) GROUP BY id, slot
)
SELECT id AS customer_id, feature, x AS raw_value, round(coalesce(credit, 0), 9) AS contribution,
    (SELECT avg(node_value[1]) FROM forest_trees) AS base_log, predicted_log,
    row_number() OVER (PARTITION BY id ORDER BY abs(contribution) DESC, slot)::INT AS reason_rank
FROM input_values JOIN predictions USING (id) LEFT JOIN credits USING (id, slot)
"""

CAMPAIGN_LISTS = f"""
WITH RECURSIVE customers AS MATERIALIZED ({CUSTOMER_FEATURES}),
input_values AS ({CUSTOMER_VALUES}), {FOREST_CTES}
SELECT customer_id, total_spend, predicted_spend, segment, action,
    {SEGMENT_TEMPLATE.format("round(total_spend, 6)")} AS actual_segment
FROM customers LEFT JOIN predictions ON id = customer_id
"""

MODEL_CHECKS = f"""
SELECT count(predicted) AS n_scored, count(*) - count(predicted) AS n_skipped,
    min(predicted) AS min_predicted, max(predicted) AS max_predicted,
    count(*) FILTER (predicted < 1 OR predicted > 500000) AS n_out_of_range, count(y) AS n_labelled,
    CASE WHEN min(y) < max(y) THEN 1 - avg((y - predicted_log) ** 2) / var_pop(y) END AS r2_log,
    n_out_of_range = 0 AND coalesce(r2_log > 0.70, false) AS passed
FROM (
    SELECT *, CASE WHEN predicted IS NOT NULL AND isfinite(total_spend) AND total_spend > 0
        THEN ln(1 + total_spend) END AS y
    FROM ({SCORED_EXPORTS})
)
"""

SMOKE_SAMPLE = f"""
SELECT customer_id, row_number() OVER (ORDER BY customer_id)::INT AS sample_no, predicted, segment,
    predicted BETWEEN 1 AND 500000 AS plausible
FROM ({SCORED_EXPORTS}) WHERE predicted IS NOT NULL QUALIFY sample_no <= 100
"""

DEPLOYED_FEATURE_IMPORTANCE = """
WITH nodes AS (
    SELECT tree_id, unnest(range(len(left_child))) AS node, unnest(left_child) AS to_left,
        unnest(right_child) AS to_right, unnest(split_slot) AS slot,
        unnest(node_rows) * unnest(impurity) AS weight
    FROM forest_trees
),
splits AS (
    SELECT parent.tree_id, parent.slot, parent.weight - a.weight - b.weight AS gain,
        sum(gain) OVER (PARTITION BY parent.tree_id) AS tree_gain
    FROM nodes AS parent
    JOIN nodes AS a ON a.tree_id = parent.tree_id AND a.node = parent.to_left
    JOIN nodes AS b ON b.tree_id = parent.tree_id AND b.node = parent.to_right
),
weighed AS (
    SELECT feature, slot, count(gain) AS n_splits,
        coalesce(
            sum(gain / tree_gain) FILTER (tree_gain > 0)
                / (SELECT count(DISTINCT tree_id) FROM splits WHERE tree_gain > 0),
            0
        ) AS importance
    FROM model_inputs LEFT JOIN splits USING (slot) GROUP BY feature, slot
)
SELECT feature, importance, n_splits,
    row_number() OVER (ORDER BY round(importance, 9) DESC, slot)::INT AS importance_rank,
    importance_rank <= 10 AS in_top_ten
FROM weighed
"""

REQUEST_DRIFT = f"""
SELECT feature, count(x) AS n_requests, avg(x) AS mean, stddev_samp(x) AS std, median(x) AS median,
    (avg(x) - center) / spread AS mean_shift, stddev_samp(x) / spread AS std_ratio,
    count(*) FILTER (x < seen_min) AS n_below, count(*) FILTER (x > seen_max) AS n_above
FROM model_inputs LEFT JOIN (SELECT slot, x FROM ({REQUEST_VALUES})) USING (slot)
GROUP BY feature, center, spread
"""
