"""Measure feature drift between scoring requests and a model's training data.

The operators take deduplicated accepted requests and a ``baseline`` table with one row per model
input, as returned by :meth:`tillroll.ml.scaling.FeatureScaler.table`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_if,
    posexplode,
    to_date,
)

from tillroll.operators.distributions import describe_features


def explode_request_features(requests: DataFrame, *id_cols: Column | str) -> DataFrame:
    """Explode ``features`` into one row per request and ``slot``, with its ``value``."""
    return requests.select(*id_cols, posexplode("features").alias("slot", "value"))


def mean_shift(mean: Column) -> Column:
    """Return the difference from the training mean, in training standard deviations."""
    return (mean - col("center")) / col("spread")


def compute_overall_drift(requests: DataFrame, baseline: DataFrame) -> DataFrame:
    """Compute drift statistics per feature, with counts of values outside the training range."""
    long_df = explode_request_features(requests).join(broadcast(baseline), "slot")
    summary = describe_features(
        long_df,
        {"median": 0.5},
        count_if(col("value") < col("seen_min")).alias("n_below"),
        count_if(col("value") > col("seen_max")).alias("n_above"),
    )
    report = baseline.join(summary, "feature", "left").select(
        "feature",
        col("n_values").alias("n_requests"),
        "mean",
        "std",
        "median",
        mean_shift(col("mean")).alias("mean_shift"),
        (col("std") / col("spread")).alias("std_ratio"),
        "n_below",
        "n_above",
    )
    return report.fillna(0, ["n_requests", "n_below", "n_above"])


def compute_daily_drift(requests: DataFrame, baseline: DataFrame) -> DataFrame:
    """Compute drift per feature and calendar day, using only streaming-compatible aggregates."""
    long_df = explode_request_features(
        requests, to_date("received_at").alias("request_day")
    )
    in_range = col("value").between(col("seen_min"), col("seen_max"))
    return (
        long_df.join(broadcast(baseline), "slot")
        .groupBy("request_day", "feature", "center", "spread")
        .agg(
            count("*").alias("n_requests"),
            avg("value").alias("mean"),
            F.min("value").alias("min"),
            F.max("value").alias("max"),
            mean_shift(avg("value")).alias("mean_shift"),
            count_if(~in_range).alias("n_outside"),
        )
        .drop("center", "spread")
    )
