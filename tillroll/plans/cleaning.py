"""Jobs that build the clean table from the raw extracts and report on the cleaning results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillroll.concurrency import run_concurrently
from tillroll.operators import cleaning, quality
from tillroll.sources.schemas import CLEAN_LINES_SCHEMA, INVOICE_LINES_SCHEMA
from tillroll.sources.tables import (
    read_extracts,
    read_extracts_with_source,
    union_by_name,
    write_table,
    write_tables,
)
from tillroll.sources.workspace import materialize, resolve_output_folder

MONTH_KEY = ("year", "month")


def read_clean_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the extracts and filter them to clean lines, for reports that need only a few columns."""
    return cleaning.get_clean_lines(read_extracts(spark, data_dir))


def with_null_message_id(lines: DataFrame) -> DataFrame:
    """Add a null ``message_id``, which distinguishes extract lines from feed lines."""
    return lines.withColumn("message_id", lit(None).cast("bigint"))


def write_clean_table(clean_lines: DataFrame, output_folder: str) -> DataFrame:
    """Overwrite the ``clean_lines`` table with extract lines, in the layout a refresh maintains."""
    stored_lines = write_table(
        with_null_message_id(clean_lines), output_folder, "clean_lines", MONTH_KEY
    )
    return stored_lines.select(*CLEAN_LINES_SCHEMA.names)


def clean_invoice_lines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Filter to priced home-market sales with a customer ID, excluding outliers.

    Writes and returns ``clean_lines``, partitioned by month. Also writes the stage counts, the
    summary, and a validation report on the written table.
    """
    output_folder = resolve_output_folder(spark, out_dir)
    raw_lines = read_extracts(spark, data_dir)
    rules = cleaning.fit_cleaning_rules(raw_lines)
    clean_lines, funnel_rows = run_concurrently(
        spark,
        lambda: write_clean_table(
            cleaning.get_clean_lines(raw_lines, rules), output_folder
        ),
        lambda: write_table(
            cleaning.build_funnel_report(raw_lines, rules),
            output_folder,
            "cleaning_funnel",
        ).collect(),
    )
    totals = materialize(cleaning.compute_clean_totals(clean_lines))
    reports = {
        "clean_column_report": cleaning.build_column_report(totals),
        "cleaning_summary": cleaning.build_summary(
            totals, min(funnel_rows).rows_before
        ),
    }
    write_tables(spark, reports, output_folder)
    return clean_lines


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the input, removed and remaining rows at each cleaning stage."""
    raw_lines = read_extracts(spark, data_dir)
    return cleaning.build_funnel_report(
        raw_lines, cleaning.fit_cleaning_rules(raw_lines)
    )


def cleaning_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize a cleaning run in one row: rows kept and removed, customers, dates and revenue."""
    raw_lines = read_extracts(spark, data_dir)
    return cleaning.build_summary(
        cleaning.compute_clean_totals(cleaning.get_clean_lines(raw_lines)),
        raw_lines.count(),
    )


def quarantine_rejected_lines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine every rejected line with its source extract and the first rule it failed.

    Writes and returns ``rejected_lines``, partitioned by reason.
    """
    raw_lines = read_extracts_with_source(spark, data_dir)
    rejected_lines = cleaning.get_rejected_lines(
        raw_lines, cleaning.fit_cleaning_rules(raw_lines)
    )
    output_df = rejected_lines.select("source", "reason", *INVOICE_LINES_SCHEMA.names)
    return write_table(
        output_df, resolve_output_folder(spark, out_dir), "rejected_lines", ["reason"]
    )


def amount_outlier_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report line amount statistics before outlier removal, the cutoff, and the totals removed."""
    return cleaning.build_outlier_report(read_extracts(spark, data_dir))


def country_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report lines, customers and revenue per country to show what the market filter excludes."""
    return cleaning.compute_market_shares(
        cleaning.get_all_market_lines(read_extracts(spark, data_dir))
    )


def clean_column_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the clean lines column by column: type, nulls and negative values."""
    return cleaning.build_column_report(
        cleaning.compute_clean_totals(read_clean_extracts(spark, data_dir))
    )


def check_clean_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count data quality rule violations in the invoice lines, before and after cleaning.

    Writes and returns ``line_checks``. Fails if an extract is missing a column.
    """
    raw_lines = read_extracts(spark, data_dir)
    datasets = {
        "raw": cleaning.with_derived_columns(raw_lines),
        "clean": cleaning.get_clean_lines(raw_lines),
    }
    report = union_by_name(
        quality.check_lines(lines).select(lit(name).alias("dataset"), "*")
        for name, lines in datasets.items()
    )
    return write_table(report, resolve_output_folder(spark, out_dir), "line_checks")
