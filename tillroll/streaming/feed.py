"""Clean, aggregate and monitor the live feed of point-of-sale invoice lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnull,
    lit,
    stack,
    to_date,
    when,
)

from tillroll.functions.numeric import round_money, sum_or_zero
from tillroll.functions.segments import get_segment_name
from tillroll.operators import cleaning
from tillroll.operators.copies import deduplicate_by_key
from tillroll.sources.schemas import CLEAN_LINES_SCHEMA
from tillroll.sources.tables import read_extracts
from tillroll.sources.workspace import resolve_output_folder
from tillroll.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    append_to_table,
    upsert_to_table,
    read_stream,
)

CLEAN = "clean"

# Maps each rule to the output column that counts the lines remaining after it.
PASS_COUNT_COLUMNS = {
    "customer": "n_with_customer",
    "cancelled": "n_not_cancelled",
    "quantity": "n_positive_quantity",
    "price": "n_positive_price",
    "country": "n_kept",
}


def stream_clean_feed(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Clean incoming invoice lines using the outlier cutoff fitted on the extracts.

    Appends to ``feed_lines``, partitioned by outcome ('clean' or 'quarantined'), and returns the
    clean rows. Each quarantined message records the first rule it failed.
    """
    rules = cleaning.fit_cleaning_rules(read_extracts(spark, data_dir))
    messages_df = deduplicate_by_key(
        read_stream(spark, data_dir, "invoice_feed", pace), "message_id"
    )
    validated_df = (
        cleaning.with_derived_columns(messages_df)
        .withColumn("reason", cleaning.first_failed_rule(rules))
        .withColumn("outcome", when(isnull("reason"), CLEAN).otherwise("quarantined"))
    )
    stored_df = append_to_table(
        validated_df,
        resolve_output_folder(spark, out_dir),
        "feed_lines",
        pace,
        ["outcome"],
    )
    return stored_df.filter(col("outcome") == CLEAN).select(
        "message_id", *CLEAN_LINES_SCHEMA.names
    )


def compute_running_totals(messages_df: DataFrame) -> DataFrame:
    """Aggregate valid home-market lines per customer, counting each message once.

    Streaming aggregations do not support distinct counts, and keeping a set of invoices in state
    would grow without bound for a large account. Instead, each line is expanded into a sale row
    and an invoice row, so plain counts give the distinct totals after deduplication.
    """
    null = lit(None)
    sale_columns = ("message_id", "amount", "invoice_date", null)
    invoice_columns = (null, null, null, "invoice")
    stacked = stack(lit(2), *sale_columns, *invoice_columns).alias(
        "message_id", "amount", "sold_at", "invoice"
    )
    events_df = cleaning.get_market_sales(messages_df).select("customer_id", stacked)
    total_spend = round_money(F.sum("amount"))
    return (
        deduplicate_by_key(events_df, "message_id", "customer_id", "invoice")
        .groupBy("customer_id")
        .agg(
            count("message_id").alias("n_lines"),
            count("invoice").alias("n_invoices"),
            total_spend.alias("total_spend"),
            F.max("amount").alias("max_amount"),
            F.min("sold_at").alias("first_purchase"),
            F.max("sold_at").alias("last_purchase"),
            get_segment_name(total_spend).alias("segment"),
        )
    )


def stream_customer_totals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain each customer's running spend, counts and segment from the live feed.

    Upserts into and returns ``live_customer_totals``.
    """
    totals_df = compute_running_totals(
        read_stream(spark, data_dir, "invoice_feed", pace)
    )
    output_dir = resolve_output_folder(spark, out_dir)
    return upsert_to_table(
        totals_df, ["customer_id"], output_dir, "live_customer_totals", pace
    )


def compute_daily_funnel(messages_df: DataFrame) -> DataFrame:
    """Compute per-rule pass counts, revenue of passing lines and late arrivals per invoice day."""
    cumulative_rules = cleaning.build_cumulative_rules(
        {**cleaning.build_validity_rules(), "country": cleaning.is_in_market()}
    )
    invoice_day = to_date("invoice_date")
    flagged_df = messages_df.select(
        "message_id",
        invoice_day.alias("invoice_day"),
        *(
            cumulative_rules[rule].alias(column)
            for rule, column in PASS_COUNT_COLUMNS.items()
        ),
        when(cumulative_rules["country"], cleaning.amount()).alias("amount"),
        (to_date("arrived_at") > invoice_day).alias("late"),
    )
    return (
        deduplicate_by_key(flagged_df, "message_id")
        .groupBy("invoice_day")
        .agg(
            count("*").alias("n_messages"),
            *(count_if(column).alias(column) for column in PASS_COUNT_COLUMNS.values()),
            sum_or_zero("amount").alias("revenue"),
            count_if("late").alias("n_late"),
        )
    )


def stream_daily_funnel(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Monitor the live feed's daily data quality; late lines update their original invoice day.

    Upserts into and returns ``daily_funnel``.
    """
    funnel_df = compute_daily_funnel(read_stream(spark, data_dir, "invoice_feed", pace))
    return upsert_to_table(
        funnel_df,
        ["invoice_day"],
        resolve_output_folder(spark, out_dir),
        "daily_funnel",
        pace,
    )
