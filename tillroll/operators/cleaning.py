"""Ordered cleaning rules for raw invoice lines, and reports on their effect.

A line is *valid* if it is a priced sale to a known customer. It is *clean* if it is also within
the outlier cutoff and from the home market. The cutoff is computed from the valid lines of all
markets, so the order of the rules matters.
"""

from __future__ import annotations

import operator
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    inline,
    isnan,
    isnotnull,
    lit,
    posexplode,
    struct,
    when,
)

from tillroll.functions.numeric import (
    all_of,
    double_lit,
    is_missing,
    round_money,
    nan_to_null,
    percent,
    sum_or_zero,
)
from tillroll.functions.shop_time import calendar_columns
from tillroll.operators.quantiles import collect_quantiles, collect_quantile
from tillroll.sources.workspace import materialize

# The market to keep, the prefix of cancelled invoices and the quantile used as the amount cutoff.
HOME_MARKET = "United Kingdom"
CANCELLATION_PREFIX = "C"
OUTLIER_QUANTILE = 0.999

SIGNED_COLUMNS = ("quantity", "price", "amount")


def amount() -> Column:
    """Return the line amount: quantity times price."""
    return col("quantity") * col("price")


def is_cancellation() -> Column:
    """Return whether a line is a cancellation; false if the invoice is null."""
    return isnotnull("invoice") & col("invoice").startswith(CANCELLATION_PREFIX)


def is_priced() -> Column:
    """Return whether a line has a positive price."""
    return isnotnull("price") & ~isnan("price") & (col("price") > 0)


def is_in_market(market: str = HOME_MARKET) -> Column:
    """Return whether a line's country exactly matches ``market``."""
    return col("country").eqNullSafe(market)


def build_validity_rules() -> dict[str, Column]:
    """Build the row-level validation rules, in order. They never evaluate to null."""
    return {
        "customer": isnotnull("customer_id"),
        "cancelled": ~is_cancellation(),
        "quantity": isnotnull("quantity") & (col("quantity") > 0),
        "price": is_priced(),
    }


def build_cleaning_rules(
    cutoff: float | None, market: str = HOME_MARKET
) -> dict[str, Column]:
    """Build all rules in order, keyed by name. ``cutoff`` is None if there were no valid lines."""
    within_cutoff = lit(False) if cutoff is None else amount() <= cutoff
    return {
        **build_validity_rules(),
        "outlier": within_cutoff,
        "country": is_in_market(market),
    }


def first_failed_rule(rules: dict[str, Column]) -> Column:
    """Return the name of the first rule that a line fails, or null if it passes all."""
    return coalesce(*(when(~condition, name) for name, condition in rules.items()))


def get_valid_lines(raw: DataFrame) -> DataFrame:
    """Return the valid lines of all markets, with their ``amount``."""
    return raw.filter(all_of(build_validity_rules().values())).withColumn(
        "amount", amount()
    )


def get_market_sales(raw: DataFrame, market: str = HOME_MARKET) -> DataFrame:
    """Return one market's valid lines, keeping outliers so each row is filtered independently."""
    return get_valid_lines(raw).filter(is_in_market(market))


def compute_outlier_cutoff(
    raw: DataFrame, probability: float = OUTLIER_QUANTILE
) -> float | None:
    """Compute the maximum amount allowed for a clean line."""
    return collect_quantile(get_valid_lines(raw), col("amount"), probability)


def fit_cleaning_rules(raw: DataFrame, market: str = HOME_MARKET) -> dict[str, Column]:
    """Build the cleaning rules with the outlier cutoff computed from ``raw``."""
    return build_cleaning_rules(compute_outlier_cutoff(raw), market)


def get_all_market_lines(raw: DataFrame) -> DataFrame:
    """Return the lines that pass every rule before the country filter, with their ``amount``."""
    return get_valid_lines(raw).filter(
        col("amount") <= double_lit(compute_outlier_cutoff(raw))
    )


def with_derived_columns(lines: DataFrame) -> DataFrame:
    """Add the amount and the calendar columns of the clean table."""
    return lines.withColumns(
        {"amount": amount(), **calendar_columns(col("invoice_date"))}
    )


def get_clean_lines(
    raw: DataFrame, rules: dict[str, Column] | None = None
) -> DataFrame:
    """Return the lines that pass all rules. By default, the rules are fitted on ``raw``."""
    return with_derived_columns(
        raw.filter(all_of((rules or fit_cleaning_rules(raw)).values()))
    )


def get_rejected_lines(raw: DataFrame, rules: dict[str, Column]) -> DataFrame:
    """Return the rejected lines, with the first failed rule as ``reason``."""
    rejected = raw.withColumn("reason", first_failed_rule(rules)).filter(
        isnotnull("reason")
    )
    return rejected.withColumn("price", nan_to_null("price"))


def build_cumulative_rules(rules: dict[str, Column]) -> dict[str, Column]:
    """Combine each rule with all preceding rules using AND."""
    return dict(zip(rules, accumulate(rules.values(), operator.and_)))


def build_funnel_report(raw: DataFrame, rules: dict[str, Column]) -> DataFrame:
    """Count the input, removed and output rows of each stage in a single scan."""
    stages = {"original": lit(True), **build_cumulative_rules(rules)}
    remaining = array(*map(count_if, stages.values())).alias("left")
    counts = raw.agg(remaining).select(
        "left", posexplode("left").alias("stage_no", "rows_after")
    )
    rows_before = col("left")[greatest(col("stage_no") - 1, lit(0))]
    return counts.select(
        "stage_no",
        lit(list(stages))[col("stage_no")].alias("stage"),
        rows_before.alias("rows_before"),
        (rows_before - col("rows_after")).alias("rows_removed"),
        "rows_after",
    )


def build_outlier_report(
    raw: DataFrame, probability: float = OUTLIER_QUANTILE
) -> DataFrame:
    """Build a one-row report of valid amounts: summary statistics, cutoff and outlier totals."""
    valid = get_valid_lines(raw)
    value = col("amount")
    median, cutoff = collect_quantiles(valid, {"amount": value}, [0.5, probability])[
        "amount"
    ]
    is_outlier = value > double_lit(cutoff)
    return valid.agg(
        count("*").alias("n_lines"),
        F.min(value).alias("min_amount"),
        F.max(value).alias("max_amount"),
        avg(value).alias("mean_amount"),
        double_lit(median).alias("median_amount"),
        double_lit(cutoff).alias("threshold"),
        count_if(is_outlier).alias("n_removed"),
        sum_or_zero(when(is_outlier, value)).alias("removed_amount"),
    )


def compute_market_shares(lines: DataFrame, market: str = HOME_MARKET) -> DataFrame:
    """Aggregate lines, customers and revenue by raw country value, flagging the kept market."""
    markets = materialize(
        lines.groupBy("country").agg(
            count("*").alias("n_lines"),
            count_distinct("customer_id").alias("n_customers"),
            F.sum("amount").alias("revenue"),
        )
    )
    n_lines = markets.agg(sum_or_zero("n_lines")).first()[0]
    share = percent(col("n_lines"), lit(n_lines)).alias("share_pct")
    in_market = is_in_market(market).alias("kept")
    return markets.select(
        "country", "n_lines", share, "n_customers", "revenue", in_market
    )


def compute_clean_totals(clean: DataFrame) -> DataFrame:
    """Compute the one-row aggregate for :func:`build_summary` and :func:`build_column_report`."""

    def profile_column(name: str, data_type: str) -> Column:
        negative_count = (
            count_if(col(name) < 0) if name in SIGNED_COLUMNS else lit(None)
        )
        return struct(
            lit(name).alias("column_name"),
            lit(data_type).alias("data_type"),
            count_if(is_missing(name, data_type)).alias("null_count"),
            negative_count.cast("bigint").alias("negative_count"),
        )

    totals = clean.agg(
        count("*").alias("n_rows"),
        F.min("invoice_date").alias("date_range_start"),
        F.max("invoice_date").alias("date_range_end"),
        F.round(round_money(sum_or_zero("amount")), 2).alias("total_revenue"),
        array(*(profile_column(*column) for column in clean.dtypes)).alias("findings"),
    )
    # Run the distinct count separately to avoid shuffling the other aggregates for every customer.
    return totals.withColumn(
        "n_customers", clean.agg(count_distinct("customer_id")).scalar()
    )


def build_summary(totals: DataFrame, n_raw_rows: int) -> DataFrame:
    """Summarize a cleaning run in one row: rows kept and removed, customers, dates and revenue."""
    n_original = lit(n_raw_rows).cast("bigint")
    n_removed = n_original - col("n_rows")
    return totals.select(
        n_original.alias("original_rows"),
        col("n_rows").alias("final_rows"),
        n_removed.alias("removed_total"),
        F.round(percent(n_removed, n_original), 1).alias("removal_pct"),
        col("n_customers").alias("unique_customers"),
        "date_range_start",
        "date_range_end",
        "total_revenue",
    )


def build_column_report(totals: DataFrame) -> DataFrame:
    """Report each column's data type, null count and, for signed columns, negative count."""
    return totals.select("n_rows", "n_customers", inline("findings")).select(
        "column_name",
        "data_type",
        "n_rows",
        "n_customers",
        "null_count",
        "negative_count",
    )
