"""Sketch-based approximations of expensive exact statistics, using bounded memory per group."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    format_string,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    least,
    lit,
    month,
    percentile_approx,
    struct,
    when,
    xxhash64,
    year,
)

from tillroll.functions.numeric import double_lit, sum_or_zero
from tillroll.operators.distributions import (
    QUINTILE_EDGES,
    count_edges_below,
    unpivot_features,
    moment_aggregates,
)
from tillroll.operators.profiling import COUNTED_COLUMNS
from tillroll.operators.rfm import MEASURES, with_scores_from

# 2**14 HyperLogLog registers give a standard error of 0.8%; low cardinalities are nearly exact.
SKETCH_BITS = 14

# Quantile summaries are merged by one task per group, so their number must not grow with the
# input: at most this many tasks read it, each building one summary.
MAX_SUMMARIES = 4096


def _distinct_sketch(col_name: str) -> Column:
    # Hash first because the sketch ignores empty strings, which must count as a distinct value.
    return hll_sketch_agg(when(isnotnull(col_name), xxhash64(col_name)), SKETCH_BITS)


def _approx_quantiles(
    col_name: str, probabilities: Sequence[float], rank_error: float
) -> Column:
    # Reserve most of the error budget for merging summaries and rounding to a rank.
    return percentile_approx(col_name, list(probabilities), round(3 / rank_error))


def build_monthly_sketches(raw_lines: DataFrame) -> DataFrame:
    """Build a row count and a mergeable sketch of each counted column per ``period`` (yyyy-MM)."""
    invoice_date = col("invoice_date")
    sketches = raw_lines.groupBy(
        year(invoice_date).alias("year"), month(invoice_date).alias("month")
    ).agg(
        count("*").alias("n_rows"),
        *(
            _distinct_sketch(col_name).alias(col_name)
            for col_name in COUNTED_COLUMNS.values()
        ),
    )
    period = format_string("%04d-%02d", "year", "month").alias("period")
    return sketches.select(period, "n_rows", *COUNTED_COLUMNS.values())


def estimate_distinct_counts(
    sketches: DataFrame, *group_cols: Column | str
) -> DataFrame:
    """Merge monthly sketches into row counts and estimated distinct counts, per group or overall."""
    return sketches.groupBy(*group_cols).agg(
        sum_or_zero("n_rows").alias("n_rows"),
        *(
            hll_sketch_estimate(hll_union_agg(col_name)).alias(count_name)
            for count_name, col_name in COUNTED_COLUMNS.items()
        ),
    )


def estimate_amount_quantiles(
    lines: DataFrame, levels: Mapping[str, float], rank_error: float = 0.0001
) -> DataFrame:
    """Estimate each named quantile of ``amount``, with an exact count of the lines above it."""
    quantiles_expr = _approx_quantiles("amount", list(levels.values()), rank_error)
    estimates = lines.coalesce(MAX_SUMMARIES).agg(quantiles_expr).first()[0] or [
        None
    ] * len(levels)
    level_structs = (
        struct(
            lit(level).alias("level"),
            count("*").alias("n_lines"),
            double_lit(estimate).alias("estimate"),
            count_if(col("amount") > double_lit(estimate)).alias("n_above"),
        )
        for level, estimate in zip(levels, estimates)
    )
    return lines.agg(array(*level_structs).alias("levels")).select(inline("levels"))


def with_approx_rfm_scores(
    customers: DataFrame, rank_error: float = 0.005
) -> DataFrame:
    """Add RFM scores from approximate quintiles computed in one pass. Bin edges may be duplicated."""
    quintile_exprs = (
        _approx_quantiles(name, QUINTILE_EDGES[1:-1], rank_error) for name in MEASURES
    )
    edges_by_measure = customers.coalesce(MAX_SUMMARIES).agg(*quintile_exprs).first()
    quintiles = {
        name: 1 + count_edges_below(col(name), edges or [])
        for name, edges in zip(MEASURES, edges_by_measure)
    }
    return with_scores_from(customers, quintiles)


def compute_approx_profile(
    customers: DataFrame,
    features: Sequence[str],
    levels: Mapping[str, float],
    rank_error: float = 0.001,
) -> DataFrame:
    """Compute exact moments and the named approximate quantiles of each feature in one pass."""
    quantiles_expr = _approx_quantiles("value", list(levels.values()), rank_error)
    unpivoted = unpivot_features(customers.coalesce(MAX_SUMMARIES), features)
    return unpivoted.groupBy("feature").agg(
        *moment_aggregates(),
        *(quantiles_expr[i].alias(level) for i, level in enumerate(levels)),
    )


def compute_approx_customer_stats(
    clean_lines: DataFrame, rank_error: float = 0.01
) -> DataFrame:
    """Compute per-customer statistics in one shuffle.

    Line count and spend are exact; distinct counts and the median are estimates.
    """
    counted_columns = {
        "n_invoices": "invoice",
        "n_products": "stock_code",
        "n_descriptions": "description",
    }
    return clean_lines.groupBy("customer_id").agg(
        count("*").alias("n_lines"),
        F.sum("amount").alias("total_spend"),
        *(
            least(hll_sketch_estimate(_distinct_sketch(col_name)), count("*")).alias(
                count_name
            )
            for count_name, col_name in counted_columns.items()
        ),
        _approx_quantiles("amount", [0.5], rank_error)[0].alias("median_amount"),
    )
