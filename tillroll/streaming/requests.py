"""Streaming jobs that score requests and monitor request health and feature drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from tillroll.functions.numeric import percent
from tillroll.functions.shop_time import hour_start
from tillroll.ml.scaling import FeatureScaler
from tillroll.ml.serving import SpendModel
from tillroll.operators.copies import deduplicate_by_key
from tillroll.operators.drift import compute_daily_drift
from tillroll.plans.scoring import score_requests
from tillroll.sources import requests
from tillroll.sources.workspace import resolve_output_folder
from tillroll.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    append_to_table,
    upsert_to_table,
    read_stream,
)


def score_requests_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Score each incoming request exactly once with the deployed model, even across restarts.

    Appends to and returns ``responses``, which includes rejected requests with their status. A
    newly deployed model is loaded the next time the job starts.
    """
    model = SpendModel.load(spark, model_dir or data_dir)
    requests_df = read_stream(spark, data_dir, "score_requests", pace)
    responses_df = score_requests(requests_df, model, "received_at")
    return append_to_table(
        responses_df, resolve_output_folder(spark, out_dir), "responses", pace
    )


def compute_hourly_health(requests_df: DataFrame) -> DataFrame:
    """Compute request counts by status and the rejection rate for each clock hour."""
    status = col("status")
    hour = hour_start(col("received_at")).alias("hour_start")
    validated_df = requests.validate_requests(requests_df).select(
        "request_id", hour, status
    )
    return (
        deduplicate_by_key(validated_df, "request_id")
        .groupBy("hour_start")
        .agg(
            count("*").alias("n_requests"),
            count_if(status == requests.OK).alias("n_ok"),
            count_if(status == requests.UNSUPPORTED_TYPE).alias("n_unsupported"),
            count_if(status == requests.BAD_BODY).alias("n_bad_body"),
            percent(count_if(status != requests.OK), count("*")).alias("reject_pct"),
        )
    )


def stream_request_health(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Count scoring requests and rejections per hour, including late-arriving requests.

    Upserts into and returns ``request_health``.
    """
    health_df = compute_hourly_health(
        read_stream(spark, data_dir, "score_requests", pace)
    )
    output_dir = resolve_output_folder(spark, out_dir)
    return upsert_to_table(
        health_df, ["hour_start"], output_dir, "request_health", pace
    )


def stream_request_drift(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Track daily drift of request features from the model's training baseline.

    Upserts into and returns ``daily_drift``. Use a separate output folder for each model.
    """
    scaler = FeatureScaler.load(spark, model_dir or data_dir)
    requests_df = read_stream(spark, data_dir, "score_requests", pace)
    accepted_df = deduplicate_by_key(
        requests.get_accepted_requests(requests_df, len(scaler.inputs)), "request_id"
    )
    drift_df = compute_daily_drift(accepted_df, scaler.table(spark))
    output_dir = resolve_output_folder(spark, out_dir)
    return upsert_to_table(
        drift_df, ["request_day", "feature"], output_dir, "daily_drift", pace
    )
