"""Profile the raw extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.concurrency import run_concurrently
from tillroll.operators import profiling
from tillroll.sources.tables import (
    EXTRACTS,
    read_extracts,
    read_extracts_with_source,
    write_table,
)
from tillroll.sources.workspace import materialize, resolve_output_folder


def profile_raw_extracts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Profile the extracts before cleaning: row count, date range, distinct counts and quantities.

    Writes and returns ``raw_overview``. Also writes the null profile and the quantity histogram and
    box plot statistics. Scans the extracts twice in total.
    """
    output_dir = resolve_output_folder(spark, out_dir)
    raw_df = read_extracts(spark, data_dir)
    line_counts_df, distinct_counts = run_concurrently(
        spark,
        lambda: materialize(profiling.line_tally(raw_df)),
        lambda: profiling.distinct_counts(raw_df),
    )
    overview_df, *_ = run_concurrently(
        spark,
        lambda: write_table(
            profiling.overview(line_counts_df, distinct_counts),
            output_dir,
            "raw_overview",
        ),
        lambda: write_table(
            profiling.null_profile(line_counts_df), output_dir, "raw_null_profile"
        ),
        lambda: write_table(
            profiling.quantity_bins(line_counts_df), output_dir, "quantity_histogram"
        ),
        lambda: write_table(
            profiling.quantity_box(line_counts_df), output_dir, "quantity_boxplot"
        ),
    )
    return overview_df


def raw_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the columns with missing values and the cleaning action for each."""
    return profiling.null_profile(profiling.line_tally(read_extracts(spark, data_dir)))


def _load_quantity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(profiling.quantity_tally(read_extracts(spark, data_dir)))


def quantity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count positive quantities, capped at 100, in 50 equal-width bins."""
    return profiling.quantity_bins(_load_quantity_counts(spark, data_dir))


def quantity_boxplot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for positive quantities, capped at 200."""
    return profiling.quantity_box(_load_quantity_counts(spark, data_dir))


def extract_overlap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines per day that appear in both extracts and are duplicated by their union."""
    return profiling.overlap_by_day(
        read_extracts_with_source(spark, data_dir), *EXTRACTS
    )
