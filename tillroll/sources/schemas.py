"""Schemas of the input and intermediate tables, and the feature lists."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()


def schema_of(*fields: StructField, **types: DataType) -> StructType:
    """Build a schema from ``fields`` followed by one nullable field per keyword argument."""
    return StructType(
        [*fields, *(StructField(name, dtype) for name, dtype in types.items())]
    )


INVOICE_LINES_SCHEMA = schema_of(
    invoice=STRING,
    stock_code=STRING,
    description=STRING,
    quantity=BIGINT,
    invoice_date=TIMESTAMP_NTZ,
    price=DOUBLE,
    customer_id=BIGINT,
    country=STRING,
)

CLEAN_LINES_SCHEMA = schema_of(
    *INVOICE_LINES_SCHEMA,
    amount=DOUBLE,
    year=INT,
    month=INT,
    day_of_week=INT,
    hour=INT,
    is_weekend=INT,
    quarter=INT,
)

LABEL = "total_spend"

_CUSTOMER_AGGREGATES_SCHEMA = schema_of(
    customer_id=BIGINT,
    total_spend=DOUBLE,
    num_transactions=BIGINT,
    num_unique_invoices=BIGINT,
    avg_transaction_amount=DOUBLE,
    max_transaction_amount=DOUBLE,
    min_transaction_amount=DOUBLE,
    std_transaction_amount=DOUBLE,
    median_transaction=DOUBLE,
    total_quantity=BIGINT,
    avg_quantity=DOUBLE,
    max_quantity=BIGINT,
    avg_price=DOUBLE,
    max_price=DOUBLE,
    avg_month=DOUBLE,
    avg_day_of_week=DOUBLE,
    avg_hour=DOUBLE,
    weekend_purchases=BIGINT,
    num_unique_products=BIGINT,
    num_unique_descriptions=BIGINT,
)

PURCHASE_HISTORY_SCHEMA = schema_of(
    *_CUSTOMER_AGGREGATES_SCHEMA,
    n_lines=BIGINT,
    first_purchase=TIMESTAMP_NTZ,
    last_purchase=TIMESTAMP_NTZ,
    high_value_txn_count=BIGINT,
    q4_spend=DOUBLE,
    monthly_spend=ArrayType(DOUBLE),
)

CUSTOMER_FEATURES_SCHEMA = schema_of(
    *_CUSTOMER_AGGREGATES_SCHEMA,
    days_since_last_purchase=BIGINT,
    customer_lifetime_days=BIGINT,
    purchase_frequency_days=DOUBLE,
    weekend_ratio=DOUBLE,
    avg_items_per_invoice=DOUBLE,
    amount_per_unit=DOUBLE,
    high_value_txn_count=BIGINT,
    high_value_ratio=DOUBLE,
    frequency=BIGINT,
    monetary=DOUBLE,
    r_score=INT,
    f_score=INT,
    m_score=INT,
    rfm_score=INT,
    peak_shopping_month=INT,
    q4_spend=DOUBLE,
    q4_spend_ratio=DOUBLE,
)

# The 30 customer features available for feature selection.
CANDIDATE_FEATURES = (
    "num_transactions",
    "num_unique_invoices",
    "avg_transaction_amount",
    "max_transaction_amount",
    "min_transaction_amount",
    "std_transaction_amount",
    "median_transaction",
    "total_quantity",
    "avg_quantity",
    "max_quantity",
    "avg_price",
    "max_price",
    "days_since_last_purchase",
    "customer_lifetime_days",
    "purchase_frequency_days",
    "weekend_ratio",
    "avg_month",
    "avg_day_of_week",
    "avg_hour",
    "num_unique_products",
    "num_unique_descriptions",
    "avg_items_per_invoice",
    "amount_per_unit",
    "high_value_ratio",
    "r_score",
    "f_score",
    "m_score",
    "rfm_score",
    "peak_shopping_month",
    "q4_spend_ratio",
)

# The spend model's 16 features, in the order they appear in a scoring request's array.
MODEL_FEATURES = (
    "num_transactions",
    "num_unique_invoices",
    "avg_transaction_amount",
    "max_transaction_amount",
    "min_transaction_amount",
    "std_transaction_amount",
    "median_transaction",
    "max_price",
    "days_since_last_purchase",
    "customer_lifetime_days",
    "purchase_frequency_days",
    "num_unique_products",
    "num_unique_descriptions",
    "avg_items_per_invoice",
    "high_value_ratio",
    "m_score",
)

# Evaluation metrics and per-feature statistics recorded by each training run.
METRICS = ("mae", "rmse", "r2", "mape")
PROFILE_STATISTICS = ("mean", "std", "min", "max", "median")

MODEL_RUNS_SCHEMA = schema_of(
    run_id=BIGINT, metrics_json=STRING, feature_list_json=STRING, profile_json=STRING
)

MODEL_INPUTS_SCHEMA = schema_of(
    feature=STRING,
    slot=INT,
    center=DOUBLE,
    spread=DOUBLE,
    seen_min=DOUBLE,
    seen_max=DOUBLE,
)

FOREST_TREES_SCHEMA = schema_of(
    tree_id=BIGINT,
    left_child=ArrayType(INT),
    right_child=ArrayType(INT),
    split_slot=ArrayType(INT),
    threshold=ArrayType(DOUBLE),
    node_value=ArrayType(DOUBLE),
    node_rows=ArrayType(INT),
    impurity=ArrayType(DOUBLE),
)

TABLE_SCHEMAS = {
    "invoice_lines_y1": INVOICE_LINES_SCHEMA,
    "invoice_lines_y2": INVOICE_LINES_SCHEMA,
    "invoice_feed": schema_of(
        *schema_of(message_id=BIGINT, arrived_at=TIMESTAMP_NTZ), *INVOICE_LINES_SCHEMA
    ),
    "invoice_csv": schema_of(record_id=BIGINT, file_name=STRING, record_text=STRING),
    "clean_lines": CLEAN_LINES_SCHEMA,
    "customer_features": CUSTOMER_FEATURES_SCHEMA,
    "customer_exports": schema_of(
        *(
            CUSTOMER_FEATURES_SCHEMA[name]
            for name in ("customer_id", LABEL, *CANDIDATE_FEATURES)
        )
    ),
    "split_customers": schema_of(
        *(
            CUSTOMER_FEATURES_SCHEMA[name]
            for name in ("customer_id", LABEL, *MODEL_FEATURES)
        ),
        stratum=INT,
        split=STRING,
        fold=INT,
    ),
    "score_requests": schema_of(
        request_id=BIGINT,
        received_at=TIMESTAMP_NTZ,
        content_type=STRING,
        accept_type=STRING,
        request_body=STRING,
    ),
    "request_outcomes": schema_of(
        outcome_id=BIGINT,
        request_id=BIGINT,
        reported_at=TIMESTAMP_NTZ,
        actual_spend=DOUBLE,
    ),
    "holdout_scores": schema_of(
        run_id=BIGINT,
        candidate=INT,
        customer_id=BIGINT,
        actual_spend=DOUBLE,
        predicted_log=DOUBLE,
    ),
    "model_runs": MODEL_RUNS_SCHEMA,
    "model_inputs": MODEL_INPUTS_SCHEMA,
    "forest_trees": FOREST_TREES_SCHEMA,
}
