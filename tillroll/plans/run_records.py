"""Read and validate the JSON artifacts of training runs, and apply release gates.

The input directory contains the ``model_runs`` table, the outputs of multiple training jobs in
``run_id=<number>`` subdirectories, or the files of a single training job, which are read as run 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join

from tillroll.operators import gates
from tillroll.sources.run_records import (
    parse_metrics,
    parse_profiles,
    explode_profiles,
    read_runs,
)
from tillroll.sources.tables import write_table
from tillroll.sources.workspace import resolve_output_folder


def gate_model_metrics(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Approve or reject each run's model using the metric thresholds for its model kind.

    Writes and returns ``release_verdicts``.
    """
    results_df = gates.release_verdicts(parse_metrics(read_runs(spark, data_dir)))
    return write_table(
        results_df, resolve_output_folder(spark, out_dir), "release_verdicts"
    )


def check_metrics_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each run's metrics record is complete and within the looser acceptance limits."""
    return gates.metrics_acceptance(parse_metrics(read_runs(spark, data_dir)))


def check_training_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each run's profile has all five statistics for all of its model's features."""
    return gates.profile_coverage(parse_profiles(read_runs(spark, data_dir)))


def read_metrics_records(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse the metrics records of all runs into one typed table.

    Writes and returns ``run_metrics``.
    """
    parsed_df = parse_metrics(read_runs(spark, data_dir)).drop("n_listed")
    flattened_df = parsed_df.withColumn(
        "features_used", array_join("features_used", ",")
    )
    return write_table(
        flattened_df, resolve_output_folder(spark, out_dir), "run_metrics"
    )


def read_training_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the nested profiles of all runs into one row per run and feature."""
    return explode_profiles(read_runs(spark, data_dir))
