"""Customer segments and marketing actions based on actual spend."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillroll.operators import cleaning, rfm, segmentation
from tillroll.plans.cleaning import read_clean_extracts
from tillroll.sources.tables import read_extracts, overwrite_partitions, write_table
from tillroll.sources.workspace import resolve_output_folder

SECOND_YEAR_START = datetime(2010, 11, 1)


def customer_segments(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Assign each customer a segment and a marketing action.

    Writes and returns ``customer_segments``.
    """
    segments_df = segmentation.assign_segments(read_clean_extracts(spark, data_dir))
    return write_table(
        segments_df, resolve_output_folder(spark, out_dir), "customer_segments"
    )


def segment_revenue_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the customer count, revenue share and purchase metrics for each segment."""
    return segmentation.compute_segment_revenue(
        rfm.rfm_measures(read_clean_extracts(spark, data_dir))
    )


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customer transitions between segments from the first trading year to the second."""
    return segmentation.compute_segment_migration(
        read_clean_extracts(spark, data_dir), SECOND_YEAR_START
    )


def monthly_customer_snapshots(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    since: date | None = None,
) -> DataFrame:
    """Backfill month-end snapshots of each customer's recency, frequency, spend and segment.

    Writes and returns ``customer_snapshots``, partitioned by month. If ``since`` is given, only
    partitions from that month onward are overwritten; earlier partitions are unchanged.
    """
    output_dir = resolve_output_folder(spark, out_dir)
    table_name = "customer_snapshots"
    partition_cols = ["snapshot_month"]
    snapshots_df = segmentation.build_month_end_snapshots(
        read_clean_extracts(spark, data_dir)
    )
    if since is None:
        return write_table(snapshots_df, output_dir, table_name, partition_cols)
    recent_df = snapshots_df.filter(col("snapshot_month") >= since.replace(day=1))
    return overwrite_partitions(recent_df, output_dir, table_name, partition_cols)


def cancellation_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much spend and segments are overstated by orders that were later cancelled."""
    raw_df = read_extracts(spark, data_dir)
    return segmentation.compute_spend_net_of_cancellations(
        cleaning.get_clean_lines(raw_df), raw_df
    )
