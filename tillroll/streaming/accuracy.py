"""Evaluate live predictions against the actual spend reported later."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_set,
    count,
    expm1,
    isnotnull,
    max_by,
    to_date,
)

from tillroll.functions.numeric import is_finite
from tillroll.ml.serving import SpendModel
from tillroll.operators.evaluation import regression_metrics
from tillroll.operators.gates import PRODUCTION_LIMITS
from tillroll.sources import requests
from tillroll.sources.batches import KeyedTable, SortedLog
from tillroll.sources.schemas import BIGINT, BOOLEAN, DATE, DOUBLE, schema_of
from tillroll.sources.workspace import materialize, resolve_output_folder
from tillroll.streaming.runner import AVAILABLE_NOW, Pace, for_each_batch, read_stream

_MATCHES_SCHEMA = schema_of(
    request_day=DATE,
    request_id=BIGINT,
    predicted_log=DOUBLE,
    outcome_id=BIGINT,
    actual=DOUBLE,
)
_DAILY_ACCURACY_SCHEMA = schema_of(
    request_day=DATE,
    n_requests=BIGINT,
    n_labelled=BIGINT,
    **dict.fromkeys(("bias", "mae", "rmse", "mape", "r2"), DOUBLE),
    within_limits=BOOLEAN,
)


def match_outcomes(events_df: DataFrame) -> DataFrame:
    """Return one row per request with its prediction and latest outcome, where available.

    Using only max aggregates makes the result independent of duplicates and arrival order, and
    lets a skewed request ID be partially aggregated before the shuffle. A stream-stream join
    would offer neither.
    """
    latest_actual = max_by("actual", "outcome_id").alias("actual")
    max_aggs = (
        F.max(name).alias(name)
        for name in ("request_day", "predicted_log", "outcome_id")
    )
    return events_df.groupBy("request_id").agg(*max_aggs, latest_actual)


def compute_daily_accuracy(matches_df: DataFrame) -> DataFrame:
    """Compute error metrics per request day over labelled requests and check production limits."""
    metrics_df = regression_metrics(
        matches_df.withColumn("predicted", expm1("predicted_log")),
        ["request_day"],
        count("*").alias("n_requests"),
        avg(col("actual") - col("predicted")).alias("bias"),
    )
    extra_columns = {
        "n_labelled": col("n_rows"),
        "within_limits": PRODUCTION_LIMITS.all_met(),
    }
    return metrics_df.withColumns(extra_columns).select(*_DAILY_ACCURACY_SCHEMA.names)


def stream_live_accuracy(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Track whether the model's live predictions meet the production limits each day.

    A request's actual spend comes from its latest outcome with a finite, positive spend. Requests
    and outcomes may arrive in either order and arbitrarily late. Upserts into and returns
    ``live_accuracy``; each micro-batch reads and rewrites only the affected days.
    """
    output_dir = resolve_output_folder(spark, out_dir)
    model = SpendModel.load(spark, model_dir or data_dir)
    match_log = SortedLog(
        spark,
        f"{output_dir}/matched_requests",
        _MATCHES_SCHEMA,
        ["request_day", "request_id"],
    )
    accuracy_table = KeyedTable(
        spark, f"{output_dir}/live_accuracy", _DAILY_ACCURACY_SCHEMA, ["request_day"]
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        updates_df = materialize(batch_df.filter(isnotnull("request_day")))
        match_log.write(updates_df, batch_id)
        affected_days = updates_df.agg(collect_set("request_day")).first()[0]
        stored_df = match_log.read(before=batch_id + 1).filter(
            col("request_day").isin(affected_days)
        )
        accuracy_table.write(
            compute_daily_accuracy(match_outcomes(stored_df)), batch_id
        )

    feature_names = model.scaling.features
    requests_df = read_stream(spark, data_dir, "score_requests", pace)
    accepted_df = requests.with_named_features(
        requests.get_accepted_requests(requests_df, len(feature_names)), feature_names
    )
    predictions_df = model.predict(accepted_df).select(
        "request_id", to_date("received_at").alias("request_day"), "predicted_log"
    )
    outcomes_df = (
        read_stream(spark, data_dir, "request_outcomes", pace)
        .select("request_id", "outcome_id", col("actual_spend").alias("actual"))
        .filter(isnotnull("request_id") & is_finite("actual") & (col("actual") > 0))
    )
    events_df = predictions_df.unionByName(outcomes_df, allowMissingColumns=True)
    for_each_batch(
        match_outcomes(events_df), process_batch, output_dir, "live_accuracy", pace
    )
    return accuracy_table.read()
