"""Additive purchase aggregates per customer that merge across batches, independent of thresholds.

The outlier cutoff and the median depend only on a line's amount, so lines are grouped by amount.
An invoice, product or description is counted if its minimum line amount is within the cutoff, so
its count is stored under that amount and reassigned when a line with a lower amount arrives.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    isnotnull,
    percentile,
    posexplode,
    sqrt,
    try_divide,
    when,
)

from tillroll.functions.numeric import (
    double_lit,
    sum_of,
    sum_or_zero,
    has_multiple_values,
)
from tillroll.functions.shop_time import calendar_columns
from tillroll.operators.features import MONTHS, VARIETY_COLUMNS, short_form
from tillroll.operators.quantiles import compute_large_group_quantiles
from tillroll.operators.skew import Transform, transform_by_group_size
from tillroll.sources.batches import customer_bucket
from tillroll.sources.schemas import (
    BIGINT,
    DOUBLE,
    INT,
    TIMESTAMP_NTZ,
    STRING,
    schema_of,
)

# Target number of rows per task, small enough to aggregate and sort in memory.
ROWS_PER_TASK = 500_000

ITEM_KEY = ("customer_id", "kind", "item")
ITEM_MINIMUMS_SCHEMA = schema_of(
    customer_id=BIGINT, kind=INT, item=STRING, amount=DOUBLE
)

_SUM_COLUMNS = ("quantity", "day_of_week", "hour", "is_weekend")
_COUNT_COLUMNS = (
    "n_lines",
    "n_invoiced",
    *(f"n_in_month_{month}" for month in MONTHS),
    *VARIETY_COLUMNS,
)
PURCHASE_AGGREGATES_SCHEMA = schema_of(
    customer_id=BIGINT,
    amount=DOUBLE,
    **dict.fromkeys((*_COUNT_COLUMNS, *_SUM_COLUMNS), BIGINT),
    price=DOUBLE,
    max_quantity=BIGINT,
    max_price=DOUBLE,
    first_purchase=TIMESTAMP_NTZ,
    last_purchase=TIMESTAMP_NTZ,
)


def find_new_item_minimums(lines: DataFrame, stored_minimums: DataFrame) -> DataFrame:
    """Return the items in ``lines`` that are new or have an ``amount`` below their stored minimum.

    ``was`` holds the previous minimum, if any. Each partition is sorted by ``bucket`` and item.
    """
    incoming = lines.select(
        "customer_id",
        "amount",
        array(*map(short_form, VARIETY_COLUMNS.values())).alias("items"),
    )
    items_by_kind = (
        when(col("kind") == kind, col("item")) for kind in range(len(VARIETY_COLUMNS))
    )
    existing = stored_minimums.select(
        "customer_id", col("amount").alias("was"), array(*items_by_kind).alias("items")
    )

    def find_changed_minimums(rows: DataFrame) -> DataFrame:
        items = rows.select("*", posexplode("items").alias("kind", "item"))
        by_item = items.filter(isnotnull("item")).groupBy("bucket", *ITEM_KEY)
        minimums = by_item.agg(
            F.min("amount").alias("amount"), F.min("was").alias("was")
        )
        return minimums.filter("was IS NULL OR amount < was")

    combined = incoming.unionByName(existing, allowMissingColumns=True)
    return _aggregate_by_bucket(combined, find_changed_minimums, ["bucket", "item"])


def aggregate_purchases(lines: DataFrame, new_minimums: DataFrame) -> DataFrame:
    """Compute the aggregate deltas for ``lines`` and their :func:`find_new_item_minimums` result.

    Each partition is sorted by ``bucket`` and amount.
    """
    has_invoice = isnotnull("invoice").alias("invoiced")
    sales = lines.select(
        "customer_id", "amount", "quantity", "price", "invoice_date", has_invoice
    )
    count_deltas = new_minimums.selectExpr(
        "customer_id", "kind", "stack(2, amount, 1, was, -1) AS (amount, n)"
    )
    combined = sales.unionByName(
        count_deltas.filter(isnotnull("amount")), allowMissingColumns=True
    )
    return _aggregate_by_bucket(combined, _sum_by_amount, ["bucket", "amount"])


def _aggregate_by_bucket(
    rows: DataFrame, aggregate: Transform, sort_cols: Sequence[str]
) -> DataFrame:
    """Aggregate each customer's rows and sort the result within partitions.

    These aggregations widen or explode rows more than they reduce them, so small accounts are
    shuffled once, up front. Only large accounts are shuffled by group key and again for the sort.
    """
    n_partitions = max(
        rows.count() // ROWS_PER_TASK, rows.sparkSession.sparkContext.defaultParallelism
    )

    def aggregate_small_accounts(df: DataFrame) -> DataFrame:
        return aggregate(df.repartition(n_partitions, "bucket")).sortWithinPartitions(
            *sort_cols
        )

    def aggregate_large_accounts(df: DataFrame) -> DataFrame:
        return (
            aggregate(df)
            .repartitionByRange(*sort_cols)
            .sortWithinPartitions(*sort_cols)
        )

    bucketed = rows.select("*", customer_bucket())
    return transform_by_group_size(
        bucketed, ["customer_id"], aggregate_small_accounts, aggregate_large_accounts
    )


def _sum_by_amount(rows: DataFrame) -> DataFrame:
    with_calendar = rows.withColumns(calendar_columns(col("invoice_date")))
    return with_calendar.groupBy("bucket", "customer_id", "amount").agg(
        F.count("month").alias("n_lines"),
        count_if("invoiced").alias("n_invoiced"),
        *(
            count_if(col("month") == month).alias(f"n_in_month_{month}")
            for month in MONTHS
        ),
        *(
            sum_or_zero(when(col("kind") == kind, col("n"))).alias(name)
            for kind, name in enumerate(VARIETY_COLUMNS)
        ),
        *(F.sum(name).alias(name) for name in (*_SUM_COLUMNS, "price")),
        F.max("quantity").alias("max_quantity"),
        F.max("price").alias("max_price"),
        F.min("invoice_date").alias("first_purchase"),
        F.max("invoice_date").alias("last_purchase"),
    )


def build_history_from_aggregates(
    rows: DataFrame, cutoff: float | None, median: float | None
) -> DataFrame:
    """Build the equivalent of ``features.purchase_history`` from aggregates within the cutoff."""
    amount = col("amount")
    weight = col("n_lines")
    n_lines = F.sum("n_lines")
    sale_amount = when(weight > 0, amount)
    spend = F.sum(amount * weight)
    variance = try_divide(
        F.sum(amount * amount * weight) - try_divide(spend * spend, n_lines),
        n_lines - 1,
    )
    monthly_counts = {month: col(f"n_in_month_{month}") for month in MONTHS}
    monthly_spend = [
        F.sum(when(count > 0, amount * count)) for count in monthly_counts.values()
    ]

    def mean_per_line(sum_col: Column | str) -> Column:
        return try_divide(F.sum(sum_col), n_lines)

    measures = {
        "n_lines": n_lines,
        "num_transactions": F.sum("n_invoiced"),
        "total_spend": spend,
        "avg_transaction_amount": mean_per_line(amount * weight),
        "min_transaction_amount": F.min(sale_amount),
        "max_transaction_amount": F.max(sale_amount),
        "std_transaction_amount": when(
            has_multiple_values(sale_amount), sqrt(F.abs(variance))
        ).otherwise(0.0),
        "total_quantity": F.sum("quantity"),
        "first_purchase": F.min("first_purchase"),
        **{
            name: F.max(name) for name in ("last_purchase", "max_quantity", "max_price")
        },
        **{
            f"avg_{name}": mean_per_line(name)
            for name in ("quantity", "price", "day_of_week", "hour")
        },
        **{name: F.sum(name) for name in VARIETY_COLUMNS},
        "avg_month": mean_per_line(
            sum_of(month * count for month, count in monthly_counts.items())
        ),
        "weekend_purchases": F.sum("is_weekend"),
        "high_value_txn_count": sum_or_zero(
            when(amount > double_lit(median), col("n_invoiced"))
        ),
        "q4_spend": sum_or_zero(
            amount * (monthly_counts[10] + monthly_counts[11] + monthly_counts[12])
        ),
        "monthly_spend": array(*monthly_spend),
    }
    agg_exprs = [measure.alias(name) for name, measure in measures.items()]

    def aggregate_small_accounts(df: DataFrame) -> DataFrame:
        median_expr = percentile(sale_amount, 0.5, weight).alias("median_transaction")
        # A percentile makes Spark sort its input, so compute it separately from the wide aggregation.
        by_customer = df.groupBy("customer_id")
        return by_customer.agg(*agg_exprs).join(
            by_customer.agg(median_expr), "customer_id"
        )

    def aggregate_large_accounts(df: DataFrame) -> DataFrame:
        medians = compute_large_group_quantiles(
            df, sale_amount, [0.5], ["customer_id"], weight
        ).select("customer_id", col("quantiles")[0].alias("median_transaction"))
        return df.groupBy("customer_id").agg(*agg_exprs).join(medians, "customer_id")

    within_cutoff = rows.filter(amount <= double_lit(cutoff))
    return transform_by_group_size(
        within_cutoff,
        ["customer_id"],
        aggregate_small_accounts,
        aggregate_large_accounts,
    )
