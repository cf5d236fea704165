"""Find the invoice line at which a customer's running spend first reaches each higher segment.

Spend accumulates in invoice date order, so a late-arriving line can change when an upgrade occurs.
Amounts are positive, so upgrades can only move earlier, and lines after the top threshold is
reached can be discarded. This keeps the retained state small even for the largest accounts.
Retained lines are sorted by customer bucket, and each batch reads only the buckets it affects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    explode,
    lit,
    struct,
    when,
)

from tillroll.concurrency import run_concurrently
from tillroll.functions.numeric import round_money
from tillroll.functions.segments import SEGMENTS
from tillroll.operators.cleaning import get_market_sales
from tillroll.operators.copies import deduplicate_by_key
from tillroll.operators.skew import join_group_values, with_running_sum
from tillroll.sources.batches import (
    KeyedTable,
    SortedLog,
    customer_bucket,
    is_in_customer_buckets,
)
from tillroll.sources.schemas import (
    BIGINT,
    DOUBLE,
    INT,
    TIMESTAMP_NTZ,
    STRING,
    schema_of,
)
from tillroll.sources.workspace import materialize, resolve_output_folder
from tillroll.streaming.runner import AVAILABLE_NOW, Pace, for_each_batch, read_stream

TOP_SEGMENT_THRESHOLD = SEGMENTS[-1].floor
LINE_ORDER = ("invoice_date", "message_id")

# Allow a small tolerance above the top threshold so that rounding errors never drop a required line.
_SAFETY_FACTOR = 1 + 1e-9

_LINES_SCHEMA = schema_of(
    customer_id=BIGINT, invoice_date=TIMESTAMP_NTZ, message_id=BIGINT, amount=DOUBLE
)
_UPGRADES_SCHEMA = schema_of(
    customer_id=BIGINT,
    segment=STRING,
    message_id=BIGINT,
    reached_at=TIMESTAMP_NTZ,
    running_spend=DOUBLE,
)


def compute_running_spend(lines_df: DataFrame) -> DataFrame:
    """Add ``running`` spend per customer, dropping lines after the one that reaches the top threshold."""
    amount = col("amount")
    within_threshold = col("carry") <= TOP_SEGMENT_THRESHOLD * _SAFETY_FACTOR
    running_spend_df = with_running_sum(
        lines_df, amount, LINE_ORDER, ["customer_id"], needed=within_threshold
    )
    return running_spend_df.filter(
        col("running") <= (TOP_SEGMENT_THRESHOLD + amount) * _SAFETY_FACTOR
    )


def find_segment_upgrades(running_spend_df: DataFrame) -> DataFrame:
    """Return the first line at which a customer's running spend reaches each segment above the lowest."""
    spend = round_money("running")
    reached_segments = array(
        *(when(spend >= segment.floor, segment.name) for segment in SEGMENTS[1:])
    )
    line = struct(
        col("invoice_date").alias("reached_at"),
        "message_id",
        spend.alias("running_spend"),
    )
    return (
        running_spend_df.withColumn("segment", explode(array_compact(reached_segments)))
        .groupBy("customer_id", "segment")
        .agg(F.min(line).alias("line"))
        .select("customer_id", "segment", "line.*")
    )


def stream_segment_upgrades(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Record the invoice line that triggers each customer upgrade, so the segment's action can start.

    Upserts into and returns ``segment_upgrades``, correcting existing rows when late lines arrive.
    """
    output_dir = resolve_output_folder(spark, out_dir)
    lines_log = SortedLog(
        spark,
        f"{output_dir}/upgrade_lines",
        schema_of(*_LINES_SCHEMA, bucket=INT),
        ["bucket", "message_id"],
    )
    upgrades_table = KeyedTable(
        spark,
        f"{output_dir}/segment_upgrades",
        _UPGRADES_SCHEMA,
        ["customer_id", "segment"],
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_lines_df = materialize(
            batch_df.select("*", customer_bucket(), lit(True).alias("is_new"))
        )
        customer_counts_df = new_lines_df.groupBy("customer_id").agg(
            count("*").alias("n")
        )
        history_df = lines_log.read(before=batch_id).filter(
            is_in_customer_buckets(new_lines_df)
        )
        matched_history_df = join_group_values(
            history_df, customer_counts_df, ["customer_id"]
        ).drop("n")
        lines_df = new_lines_df.unionByName(
            matched_history_df, allowMissingColumns=True
        )
        running_spend_df = materialize(compute_running_spend(lines_df))
        run_concurrently(
            spark,
            lambda: lines_log.write(running_spend_df.filter("is_new"), batch_id),
            lambda: upgrades_table.write(
                find_segment_upgrades(running_spend_df), batch_id
            ),
        )

    sales_df = get_market_sales(
        read_stream(spark, data_dir, "invoice_feed", pace)
    ).select(*_LINES_SCHEMA.names)
    for_each_batch(
        deduplicate_by_key(sales_df, "message_id"),
        process_batch,
        output_dir,
        "segment_upgrades",
        pace,
    )
    return upgrades_table.read()
