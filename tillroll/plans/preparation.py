"""Validate and profile a customer feature table, then split and scale it for training."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillroll.ml import artifacts, splits
from tillroll.ml.scaling import FeatureScaler
from tillroll.operators import feature_stats, quality
from tillroll.sources.schemas import LABEL, MODEL_FEATURES
from tillroll.sources.tables import read_customers, require_columns, write_table
from tillroll.sources.workspace import materialize, resolve_output_folder


def check_feature_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    features: Sequence[str] = MODEL_FEATURES,
) -> DataFrame:
    """Count data quality rule violations in a feature table.

    Writes and returns ``feature_checks``. Fails if any of ``features`` is missing from the table,
    or if too few features are given.
    """
    customers_df = read_customers(spark, data_dir)
    require_columns(customers_df, features, "the feature table")
    report_df = quality.check_features(customers_df, features)
    return write_table(
        report_df, resolve_output_folder(spark, out_dir), "feature_checks"
    )


def target_skew_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile spend before and after the log transform to assess whether it is needed."""
    return feature_stats.label_skew(read_customers(spark, data_dir))


def feature_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return null counts for the feature and label columns that have missing values."""
    return feature_stats.null_counts(read_customers(spark, data_dir))


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the candidate features by their correlation with spend."""
    return feature_stats.label_correlations(read_customers(spark, data_dir))


def feature_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute six histograms of spend and key features, clipping long tails into the last bin."""
    return feature_stats.chart_bins(read_customers(spark, data_dir))


def training_profile(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Record the statistics of the model features as the baseline for later drift checks.

    Writes ``training_profile.json``.
    """
    profile_df = materialize(
        feature_stats.feature_profile(read_customers(spark, data_dir))
    )
    artifacts.write_profile(profile_df, resolve_output_folder(spark, out_dir))
    return profile_df


def stratified_split(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Split customers 80/20, stratified by spend.

    Writes ``split_customers``, partitioned by ``split``.
    """
    split_df = splits.with_stratified_split(
        splits.select_valid_customers(read_customers(spark, data_dir))
    )
    stored_df = write_table(
        split_df, resolve_output_folder(spark, out_dir), "split_customers", ["split"]
    )
    return stored_df.select("customer_id", "stratum", "split")


def random_split_and_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly split customers 80/20 and assign training rows to five cross-validation folds."""
    split_df = splits.with_random_split(
        splits.select_valid_customers(read_customers(spark, data_dir))
    )
    return split_df.select("customer_id", LABEL, "split", "fold")


def standardize_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Standardize all customers' features using only training set means and standard deviations.

    Writes the fitted parameters to ``model_inputs``, the table that scoring reads.
    """
    valid_df = splits.select_valid_customers(read_customers(spark, data_dir))
    split_df = materialize(splits.with_random_split(valid_df))
    scaler = FeatureScaler.fit(split_df.filter(splits.is_train()), MODEL_FEATURES)
    scaler.save(spark, resolve_output_folder(spark, out_dir))
    scaled_df = scaler.scaled_cells(split_df, ["customer_id", "split"])
    return scaled_df.select(
        "customer_id", "feature", "split", "raw_value", "scaled_value"
    )
