"""Cheaper, approximate versions of the most expensive exact reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillroll.operators import cleaning, rfm, sketches
from tillroll.plans.cleaning import read_clean_extracts
from tillroll.sources.schemas import CANDIDATE_FEATURES
from tillroll.sources.tables import read_customers, read_extracts, write_table
from tillroll.sources.workspace import resolve_output_folder

AMOUNT_QUANTILES = {"p50": 0.5, "p95": 0.95, "p999": cleaning.OUTLIER_QUANTILE}
PROFILE_QUANTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75, "p95": 0.95}


def approx_raw_overview(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate the distinct customers, products, invoices and countries per month and overall.

    Writes ``monthly_sketches``, which :func:`tillroll.operators.sketches.estimate_distinct_counts`
    can merge for any range of months without rescanning the invoice lines.
    """
    monthly_sketches = sketches.build_monthly_sketches(read_extracts(spark, data_dir))
    stored_sketches = write_table(
        monthly_sketches, resolve_output_folder(spark, out_dir), "monthly_sketches"
    )
    overall_counts = sketches.estimate_distinct_counts(stored_sketches).withColumn(
        "period", lit("all")
    )
    report = sketches.estimate_distinct_counts(stored_sketches, "period").unionByName(
        overall_counts
    )
    return report.select(
        "period", "n_rows", "n_customers", "n_products", "n_invoices", "n_countries"
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, the 95th percentile and the outlier cutoff of the line amounts."""
    valid_lines = cleaning.get_valid_lines(read_extracts(spark, data_dir))
    return sketches.estimate_amount_quantiles(valid_lines, AMOUNT_QUANTILES)


def approx_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RFM scores from approximate quintiles, for very large customer bases."""
    return sketches.with_approx_rfm_scores(
        rfm.rfm_measures(read_clean_extracts(spark, data_dir))
    )


def approx_training_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile all candidate features in one pass: exact moments and approximate quantiles."""
    customers = read_customers(spark, data_dir)
    return sketches.compute_approx_profile(
        customers, CANDIDATE_FEATURES, PROFILE_QUANTILES
    )


def approx_customer_variety(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each customer's distinct counts and median amount in bounded memory per customer."""
    return sketches.compute_approx_customer_stats(read_clean_extracts(spark, data_dir))
