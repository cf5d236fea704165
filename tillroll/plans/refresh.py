"""Incrementally refresh the clean table from the live feed.

New lines shift the outlier cutoff, so past months can change too. Extract line counts by month and
amount are cached and recomputed only when the extracts change. These counts and the feed determine
the new cutoff and each month's expected fingerprint. The extracts are read only for months whose
stored fingerprint differs.
"""

from __future__ import annotations

from calendar import monthrange
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, count, isnotnull, when, xxhash64

from tillroll.concurrency import run_concurrently
from tillroll.functions.numeric import double_lit
from tillroll.functions.shop_time import build_pruning_filter
from tillroll.operators import cleaning
from tillroll.operators.copies import deduplicate_by_key
from tillroll.operators.quantiles import collect_quantile
from tillroll.plans.cleaning import MONTH_KEY, with_null_message_id, write_clean_table
from tillroll.sources import files, tables
from tillroll.sources.schemas import (
    BIGINT,
    BOOLEAN,
    CLEAN_LINES_SCHEMA,
    DOUBLE,
    INT,
    schema_of,
)
from tillroll.sources.workspace import materialize, resolve_output_folder

Month = tuple[int, int]

CLEAN_TABLE = "clean_lines"
AMOUNT_COUNTS_TABLE = "extract_tally"
# Signatures of the counted extracts. Stored inside the clean table so an overwrite invalidates it.
AMOUNT_COUNTS_MARKER_FILE = "_tallied.json"

_STORED_LINES_SCHEMA = schema_of(*CLEAN_LINES_SCHEMA, message_id=BIGINT)
_AMOUNT_COUNTS_SCHEMA = schema_of(
    year=INT,
    month=INT,
    amount=DOUBLE,
    at_home=BOOLEAN,
    n_lines=BIGINT,
    n_from_feed=BIGINT,
    feed_checksum=BIGINT,
)


def refresh_clean_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the feed into the clean table, overwriting only the month partitions that change.

    ``clean_lines`` is initialized from the extracts on the first run, and again if the extracts
    change or another job overwrites the table. Every run reconciles the stored state with the
    expected state, so it also recovers from an interrupted run. Returns monthly line counts before
    and after the merge.
    """
    output_dir = resolve_output_folder(spark, out_dir)
    extracts_df = tables.read_extracts(spark, data_dir)
    messages_df = tables.read_table(spark, data_dir, "invoice_feed").drop("arrived_at")
    extract_counts_df, feed_df = run_concurrently(
        spark,
        lambda: _initialize_tables(
            extracts_df, tables.get_extract_signatures(spark, data_dir), output_dir
        ),
        lambda: materialize(
            deduplicate_by_key(
                cleaning.get_valid_lines(messages_df).drop("amount"), "message_id"
            )
        ),
    )

    counts_df = extract_counts_df.unionByName(_count_by_amount(feed_df))
    cutoff = _compute_cutoff(counts_df)
    stored_fingerprints, expected_fingerprints = run_concurrently(
        spark,
        lambda: _collect_by_month(
            _read_clean_table(spark, output_dir)
            .groupBy(*MONTH_KEY)
            .agg(*_fingerprint_aggregates())
        ),
        lambda: _collect_by_month(_compute_monthly_fingerprints(counts_df, cutoff)),
    )
    changed_months = [
        month
        for month in expected_fingerprints
        if expected_fingerprints[month] != stored_fingerprints.get(month)
    ]
    if changed_months:
        lines_df = (
            with_null_message_id(extracts_df)
            .unionByName(feed_df)
            .filter(_is_in_months(changed_months))
        )
        clean_df = cleaning.get_clean_lines(
            lines_df, cleaning.build_cleaning_rules(cutoff)
        )
        tables.overwrite_partitions(clean_df, output_dir, CLEAN_TABLE, MONTH_KEY)
    for month in stored_fingerprints.keys() - expected_fingerprints.keys():
        _truncate_month_partition(spark, output_dir, month)
    return _build_refresh_report(spark, output_dir, stored_fingerprints)


def _read_clean_table(spark: SparkSession, output_dir: str) -> DataFrame:
    return tables.read_parquet(
        spark, tables.table_path(output_dir, CLEAN_TABLE), _STORED_LINES_SCHEMA
    )


def _initialize_tables(
    extracts_df: DataFrame, signatures: list[str], output_dir: str
) -> DataFrame:
    """Return extract amount counts, rebuilding them and the clean table if missing or stale."""
    spark = extracts_df.sparkSession
    marker_path = (
        f"{tables.table_path(output_dir, CLEAN_TABLE)}/{AMOUNT_COUNTS_MARKER_FILE}"
    )
    if files.read_json(spark, marker_path) != signatures:
        counts_df = materialize(_count_by_amount(with_null_message_id(extracts_df)))
        rules = cleaning.build_cleaning_rules(_compute_cutoff(counts_df))
        write_clean_table(cleaning.get_clean_lines(extracts_df, rules), output_dir)
        tables.write_table(counts_df, output_dir, AMOUNT_COUNTS_TABLE)
        files.write_json(spark, signatures, marker_path)
    return tables.read_parquet(
        spark, tables.table_path(output_dir, AMOUNT_COUNTS_TABLE), _AMOUNT_COUNTS_SCHEMA
    )


def _fingerprint_aggregates() -> list[Column]:
    """Return change detection aggregates, comparable only for data built on the same extracts."""
    checksum = bit_xor(when(isnotnull("message_id"), xxhash64("message_id")))
    return [
        count("*").alias("n_lines"),
        count("message_id").alias("n_from_feed"),
        checksum.alias("feed_checksum"),
    ]


def _count_by_amount(lines_df: DataFrame) -> DataFrame:
    valid_df = cleaning.with_derived_columns(cleaning.get_valid_lines(lines_df))
    return valid_df.groupBy(
        *MONTH_KEY, "amount", cleaning.is_in_market().alias("at_home")
    ).agg(*_fingerprint_aggregates())


def _compute_cutoff(counts_df: DataFrame) -> float | None:
    return collect_quantile(
        counts_df, col("amount"), cleaning.OUTLIER_QUANTILE, weight=col("n_lines")
    )


def _compute_monthly_fingerprints(
    counts_df: DataFrame, cutoff: float | None
) -> DataFrame:
    by_month = counts_df.filter(
        col("at_home") & (col("amount") <= double_lit(cutoff))
    ).groupBy(*MONTH_KEY)
    return by_month.agg(
        F.sum("n_lines"), F.sum("n_from_feed"), bit_xor("feed_checksum")
    )


def _collect_by_month(fingerprints_df: DataFrame) -> dict[Month, list[int]]:
    return {
        (year, month): fingerprint
        for year, month, *fingerprint in fingerprints_df.collect()
    }


def _is_in_months(months: list[Month]) -> Column:
    invoice_date = col("invoice_date")
    date_ranges = [
        (date(*month, 1), date(*month, monthrange(*month)[1])) for month in months
    ]
    month_indices = [12 * year + month for year, month in months]
    return build_pruning_filter(invoice_date, date_ranges) & (
        12 * F.year(invoice_date) + F.month(invoice_date)
    ).isin(month_indices)


def _truncate_month_partition(
    spark: SparkSession, output_dir: str, month: Month
) -> None:
    partition = "/".join(f"{name}={value}" for name, value in zip(MONTH_KEY, month))
    empty_df = tables.create_literal_df(spark, [], _STORED_LINES_SCHEMA).drop(
        *MONTH_KEY
    )
    tables.write_parquet(
        empty_df, f"{tables.table_path(output_dir, CLEAN_TABLE)}/{partition}"
    )


def _build_refresh_report(
    spark: SparkSession, output_dir: str, previous_fingerprints: dict[Month, list[int]]
) -> DataFrame:
    line_counts = [
        (*month, n_lines) for month, (n_lines, *_) in previous_fingerprints.items()
    ]
    before_df = tables.create_literal_df(
        spark, line_counts, schema_of(year=INT, month=INT, n_before=BIGINT)
    )
    by_month = _read_clean_table(spark, output_dir).groupBy(*MONTH_KEY)
    after_df = by_month.agg(
        count("*").alias("n_after"),
        count("message_id").alias("n_from_feed"),
        F.sum("amount").alias("revenue"),
    )
    return before_df.join(after_df, list(MONTH_KEY), "full").fillna(0)
