"""Customer segmentation by spend: current, over time, and net of cancellations."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    coalesce,
    col,
    count,
    explode,
    lead,
    lit,
    months_between,
    row_number,
    sequence,
    try_divide,
    when,
)

from tillroll.functions.numeric import round_money, percent, sum_or_zero
from tillroll.functions.segments import (
    SEGMENT_NAMES,
    get_marketing_action,
    get_segment_name,
)
from tillroll.functions.shop_time import (
    timestamp_ntz_lit,
    month_start,
    full_days_between,
)
from tillroll.operators.cleaning import (
    HOME_MARKET,
    amount,
    is_in_market,
    is_cancellation,
    is_priced,
)
from tillroll.operators.quantiles import compute_group_quantiles
from tillroll.sources.schemas import STRING, schema_of
from tillroll.sources.tables import create_literal_df
from tillroll.sources.workspace import materialize

NO_SEGMENT_LABEL = "None"


def assign_segments(clean_lines: DataFrame) -> DataFrame:
    """Assign each customer a segment and a marketing action based on their total spend."""
    spend = col("total_spend")
    totals = clean_lines.groupBy("customer_id").agg(
        round_money(F.sum("amount")).alias("total_spend")
    )
    return totals.withColumns(
        {"segment": get_segment_name(spend), "action": get_marketing_action(spend)}
    )


def compute_segment_revenue(rfm_measures: DataFrame) -> DataFrame:
    """Compute size, revenue and purchase metrics for all four segments from RFM measures."""
    customers = rfm_measures.withColumn("segment", get_segment_name(col("monetary")))
    agg_exprs = [
        F.sum("monetary").alias("revenue"),
        avg("frequency").alias("avg_invoices"),
        avg("recency_days").alias("avg_recency_days"),
    ]
    segment_stats = compute_group_quantiles(
        customers, col("monetary"), [0.5], ["segment"], *agg_exprs
    )
    segments = create_literal_df(
        rfm_measures.sparkSession, zip(SEGMENT_NAMES), schema_of(segment=STRING)
    )
    all_segment_stats = segments.join(segment_stats, "segment", "left")
    revenue_pct = percent(col("revenue"), F.sum("revenue").over(Window.partitionBy()))
    report = all_segment_stats.select(
        "segment",
        col("n").alias("n_customers"),
        "revenue",
        revenue_pct.alias("revenue_pct"),
        col("quantiles")[0].alias("median_spend"),
        "avg_invoices",
        "avg_recency_days",
    )
    return report.fillna(0, ["n_customers", "revenue", "revenue_pct"])


def compute_segment_migration(
    clean_lines: DataFrame, split_date: datetime
) -> DataFrame:
    """Count customers per segment transition between the periods before and after ``split_date``."""
    is_before_split = col("invoice_date") < timestamp_ntz_lit(split_date)
    customers = clean_lines.groupBy("customer_id").agg(
        round_money(F.sum(when(is_before_split, col("amount")))).alias("before"),
        round_money(F.sum(when(~is_before_split, col("amount")))).alias("after"),
    )
    transitions = customers.groupBy(
        coalesce(get_segment_name(col("before")), lit(NO_SEGMENT_LABEL)).alias(
            "from_segment"
        ),
        coalesce(get_segment_name(col("after")), lit(NO_SEGMENT_LABEL)).alias(
            "to_segment"
        ),
    ).agg(
        count("*").alias("n_customers"),
        sum_or_zero("before").alias("spend_before"),
        sum_or_zero("after").alias("spend_after"),
    )
    from_segment_total = F.sum("n_customers").over(Window.partitionBy("from_segment"))
    return transitions.withColumn(
        "pct_of_from", percent(col("n_customers"), from_segment_total)
    )


def compute_monthly_spend(clean_lines: DataFrame) -> DataFrame:
    """Compute each customer's spend and spend share by month of year, and flag the peak month."""
    monthly_spend = clean_lines.groupBy("customer_id", "month").agg(
        count("*").alias("n_lines"), F.sum("amount").alias("spend")
    )
    customer_window = Window.partitionBy("customer_id")
    spend_rank = row_number().over(
        customer_window.orderBy(round_money("spend").desc(), "month")
    )
    share = try_divide("spend", F.sum("spend").over(customer_window))
    return monthly_spend.withColumns({"share": share, "is_peak": spend_rank == 1})


def _aggregate_active_months(clean_lines: DataFrame) -> DataFrame:
    """Aggregate spend, last purchase time and new invoice count per customer and active month."""
    month = month_start(col("invoice_date")).alias("active_month")
    invoices = clean_lines.groupBy("customer_id", "invoice", month).agg(
        F.sum("amount").alias("spend"), F.max("invoice_date").alias("last_purchase")
    )
    first_seen_month = F.min("active_month").over(
        Window.partitionBy("customer_id", "invoice")
    )
    return (
        invoices.withColumn(
            "new", when(col("active_month") == first_seen_month, col("invoice"))
        )
        .groupBy("customer_id", "active_month")
        .agg(
            F.sum("spend").alias("spend"),
            F.max("last_purchase").alias("last_purchase"),
            count("new").alias("new_invoices"),
        )
    )


def build_month_end_snapshots(clean_lines: DataFrame) -> DataFrame:
    """Build a month-end snapshot of each customer for every month since their first purchase.

    Windows run over monthly aggregates, never over lines. Inactive months are forward-filled by
    exploding the preceding active month, which avoids a join to a calendar table.
    """
    active_months = materialize(_aggregate_active_months(clean_lines))
    final_month = lit(active_months.agg(F.max("active_month")).first()[0]).cast("date")
    customer_window = Window.partitionBy("customer_id").orderBy("active_month")
    month_before_next_active = add_months(
        lead("active_month").over(customer_window), -1
    )
    running_totals = active_months.withColumns(
        {
            "frequency": F.sum("new_invoices").over(customer_window),
            "spend_to_date": round_money(F.sum("spend").over(customer_window)),
            "stands_until": coalesce(month_before_next_active, final_month),
        }
    )
    n_inactive_months = F.round(months_between("stands_until", "active_month")).cast(
        "int"
    )
    snapshot_month = add_months("active_month", col("months_on"))
    month_end = add_months(snapshot_month, 1).cast("timestamp_ntz")
    return running_totals.withColumn(
        "months_on", explode(sequence(lit(0), n_inactive_months))
    ).select(
        "customer_id",
        snapshot_month.alias("snapshot_month"),
        full_days_between(col("last_purchase"), month_end).alias("recency_days"),
        "frequency",
        "spend_to_date",
        get_segment_name(col("spend_to_date")).alias("segment"),
    )


def compute_spend_net_of_cancellations(
    clean_lines: DataFrame, raw_lines: DataFrame, market: str = HOME_MARKET
) -> DataFrame:
    """Compute gross and net spend, and the segment for each, for customers with cancellations."""
    gross_spend = clean_lines.groupBy("customer_id").agg(F.sum("amount").alias("gross"))
    is_refund = (
        is_cancellation() & (col("quantity") < 0) & is_priced() & is_in_market(market)
    )
    cancellations = (
        raw_lines.filter(is_refund)
        .groupBy("customer_id")
        .agg(count("*").alias("n_cancelled"), F.sum(-amount()).alias("cancelled"))
    )
    customer_spend = gross_spend.join(cancellations, "customer_id").select(
        "customer_id",
        round_money("gross").alias("gross_spend"),
        "n_cancelled",
        round_money("cancelled").alias("cancelled_value"),
        round_money(col("gross") - col("cancelled")).alias("net_spend"),
    )
    return customer_spend.withColumns(
        {
            f"{basis}_segment": get_segment_name(col(f"{basis}_spend"))
            for basis in ("gross", "net")
        }
    )
