"""Evaluate the holdout predictions logged by training runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from tillroll.operators import evaluation
from tillroll.operators.gates import PRODUCTION_LIMITS
from tillroll.sources.tables import read_table
from tillroll.sources.workspace import materialize, resolve_output_folder

MODEL_KEY = ("run_id", "candidate")


def _read_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.usable_predictions(read_table(spark, data_dir, "holdout_scores"))


def holdout_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MAE, RMSE, R2, MAPE and log-scale R2 for each run's candidates."""
    return evaluation.regression_metrics(_read_predictions(spark, data_dir), MODEL_KEY)


def select_and_gate_best(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Select each run's best candidate and check its recorded metrics against production limits.

    Writes the directory ``best_metrics.json``, with one line per run that has a best candidate.
    """
    predictions_df = evaluation.blank_unusable(
        read_table(spark, data_dir, "holdout_scores")
    )
    best_df = evaluation.best_candidates(
        evaluation.regression_metrics(predictions_df, MODEL_KEY), ["run_id"]
    )
    results_df = materialize(
        best_df.withColumn("approved", PRODUCTION_LIMITS.all_met())
    )
    writer = results_df.filter(isnotnull("best_candidate")).write.mode("overwrite")
    writer.json(
        f"{resolve_output_folder(spark, out_dir)}/best_metrics.json",
        ignoreNullFields=False,
    )
    return results_df


def segment_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's error metrics by actual spend segment."""
    return evaluation.errors_by_segment(_read_predictions(spark, data_dir), MODEL_KEY)


def holdout_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each residual, both raw and clipped to its model's 5th and 95th percentiles."""
    residuals_df = evaluation.clipped_residuals(
        _read_predictions(spark, data_dir), MODEL_KEY
    )
    value_columns = ("actual", "predicted", "residual", "clipped_residual")
    return residuals_df.select(*MODEL_KEY, "customer_id", *value_columns)


def residual_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each model's residuals in 40 bins between their 5th and 95th percentiles."""
    return evaluation.residual_bins(_read_predictions(spark, data_dir), MODEL_KEY)


def segment_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each candidate's confusion matrix of spend segments across all runs."""
    return evaluation.confusion(_read_predictions(spark, data_dir), ["candidate"])
