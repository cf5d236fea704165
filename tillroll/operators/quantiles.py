"""Exact, linearly interpolated quantiles for datasets of any size.

Spark's ``percentile`` holds a group's values in one task, so it is used only for groups that a count
shows to be small. Otherwise the rows are reduced to one count per distinct value, the counts are
range-partitioned, and only the partitions that contain a target rank are sorted.

Nulls are ignored. Callers must convert NaN to null.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    floor,
    isnotnull,
    lit,
    percentile,
    posexplode,
    when,
)

from tillroll.functions.numeric import any_of
from tillroll.operators import skew
from tillroll.sources.workspace import materialize


def compute_group_quantiles(
    df: DataFrame,
    value: Column,
    probabilities: Sequence[float],
    group_cols: Sequence[str],
    *extra_aggs: Column,
) -> DataFrame:
    """Compute the non-null count ``n``, the ``quantiles`` array and ``extra_aggs`` per group."""
    double_value = value.cast("double")
    agg_exprs = [count(double_value).alias("n"), *extra_aggs]

    def aggregate_small_groups(small_df: DataFrame) -> DataFrame:
        quantiles = percentile(double_value, list(probabilities)).alias("quantiles")
        return small_df.groupBy(*group_cols).agg(*agg_exprs, quantiles)

    def aggregate_large_groups(large_df: DataFrame) -> DataFrame:
        quantiles = compute_large_group_quantiles(
            large_df, double_value, probabilities, group_cols
        )
        return (
            large_df.groupBy(*group_cols)
            .agg(*agg_exprs)
            .join(quantiles, list(group_cols), "left")
        )

    return skew.transform_by_group_size(
        df, group_cols, aggregate_small_groups, aggregate_large_groups
    )


def compute_large_group_quantiles(
    df: DataFrame,
    value: Column,
    probabilities: Sequence[float],
    group_cols: Sequence[str],
    weight: Column | int = 1,
) -> DataFrame:
    """Compute ``quantiles`` per group with non-null values, counting each row ``weight`` times."""
    values = df.select(*group_cols, value.alias("value"), lit(weight).alias("n"))
    return _interpolate(_count_values(values, group_cols), probabilities, group_cols)


def collect_quantiles(
    df: DataFrame,
    measures: Mapping[str, Column],
    probabilities: Sequence[float],
    weight: Column | None = None,
) -> dict[str, list[float | None]]:
    """Collect the global quantiles of a few measures to the driver, as constants for later steps.

    Each row counts ``weight`` times. A measure with no non-null values has None for every quantile.
    The input is scanned and aggregated once, regardless of its cardinality.
    """
    measure_array = array(*(measure.cast("double") for measure in measures.values()))
    row_weight = lit(1) if weight is None else weight
    values = df.select(
        posexplode(measure_array).alias("measure", "value"), row_weight.alias("n")
    )
    counts = materialize(_count_values(values, ["measure"]))

    # One query checks the size and tries the fast path. Its result is valid only if the limit
    # dropped no rows.
    quantiles_expr = percentile("value", list(probabilities), col("n")).alias(
        "quantiles"
    )
    limited_groups = counts.limit(skew.TASK_VALUES + 1).groupBy("measure")
    results = limited_groups.agg(
        count("*").alias("n_distinct"), quantiles_expr
    ).collect()
    if sum(row.n_distinct for row in results) > skew.TASK_VALUES:
        results = _interpolate(counts, probabilities, ["measure"]).collect()

    quantiles_by_index = {row.measure: row.quantiles for row in results}
    return {
        name: quantiles_by_index.get(i, [None] * len(probabilities))
        for i, name in enumerate(measures)
    }


def collect_quantile(
    df: DataFrame, value: Column, probability: float, weight: Column | None = None
) -> float | None:
    """Collect a single global quantile of ``value`` to the driver."""
    return collect_quantiles(df, {"value": value}, [probability], weight)["value"][0]


def _count_values(values: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    return (
        values.filter(isnotnull("value"))
        .groupBy(*group_cols, "value")
        .agg(F.sum("n").alias("n"))
    )


def _interpolate(
    counts: DataFrame, probabilities: Sequence[float], group_cols: Sequence[str]
) -> DataFrame:
    ranks = [(col("group_total") - 1) * probability for probability in probabilities]
    slice_start = col("carry")
    slice_end = col("carry") + col("subtotal")
    has_target_rank = any_of(
        (ceil(rank) >= slice_start) & (rank < slice_end) for rank in ranks
    )
    ranked = skew.with_running_sum(
        counts, col("n"), ["value"], group_cols, needed=has_target_rank
    )

    def get_value_at_rank(integer_rank: Column) -> Column:
        return F.min(when(col("running") > integer_rank, col("value")))

    def interpolate_at_rank(rank: Column) -> Column:
        low = get_value_at_rank(floor(rank))
        high = get_value_at_rank(ceil(rank))
        fraction = F.max(rank - floor(rank))
        return when(low == high, low).otherwise((1 - fraction) * low + fraction * high)

    return ranked.groupBy(*group_cols).agg(
        array(*map(interpolate_at_rank, ranks)).alias("quantiles")
    )
