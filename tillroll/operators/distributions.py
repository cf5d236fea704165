"""Summary statistics, quantile scores and histograms of numeric columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    map_from_entries,
    sequence,
    size,
    stddev_samp,
    struct,
    try_element_at,
    when,
)

from tillroll.functions.numeric import finite_or_null, sum_of
from tillroll.operators.quantiles import compute_group_quantiles

QUINTILE_EDGES = (0.0, 0.2, 0.4, 0.6, 0.8, 1.0)
TOP_SCORE = len(QUINTILE_EDGES) - 1
MIDDLE_SCORE = 3


def unpivot_features(
    df: DataFrame, features: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot features to (``feature``, ``value``) rows, replacing non-finite values with null.

    Grouping by feature keeps query plans small regardless of the number of features. An all-null
    row is appended so that every feature has a group even if the input is empty.
    """
    null_row = df.sparkSession.range(0, 1, 1, 1).select()
    padded = df.select(*id_cols, *features).unionByName(
        null_row, allowMissingColumns=True
    )
    long_df = padded.unpivot(list(id_cols), list(features), "feature", "value")
    return long_df.withColumn("value", finite_or_null(col("value")))


def moment_aggregates() -> list[Column]:
    """Return aggregates of ``value`` that can be merged across tasks in constant space."""
    return [
        count("value").alias("n_values"),
        avg("value").alias("mean"),
        stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    ]


def describe_features(
    long_df: DataFrame, quantiles: Mapping[str, float], *extra_aggs: Column
) -> DataFrame:
    """Compute summary statistics, the named exact quantiles and ``extra_aggs`` per feature."""
    probabilities = list(quantiles.values())
    summary = compute_group_quantiles(
        long_df,
        col("value"),
        probabilities,
        ["feature"],
        *moment_aggregates(),
        *extra_aggs,
    )
    quantile_cols = {name: col("quantiles")[i] for i, name in enumerate(quantiles)}
    return summary.withColumns(quantile_cols).drop("n", "quantiles")


def count_edges_below(value: Column, edges: Sequence[Column | float | None]) -> Column:
    """Count the bin edges strictly below ``value``."""
    return sum_of([lit(0), *((value > edge).cast("int") for edge in edges)])


def quintile_score(value: Column, edges: Column) -> Column:
    """Score a value from 1 to 5, given an array of six quintile edges.

    Equal values always get the same score. If ties produce duplicate edges, five equal-width
    bins are used instead. If all values are equal, they get the middle score.
    """
    low, high = edges[0], edges[TOP_SCORE]
    inner_indices = range(1, TOP_SCORE)
    rank_bin = count_edges_below(value, [edges[i] for i in inner_indices])
    width_bin = count_edges_below(
        value, [low + i * (high - low) / TOP_SCORE for i in inner_indices]
    )
    all_distinct = size(array_distinct(edges)) == len(QUINTILE_EDGES)
    return (
        when(low == high, MIDDLE_SCORE)
        .when(all_distinct, 1 + rank_bin)
        .otherwise(1 + width_bin)
    )


def compute_histogram(
    df: DataFrame, group_cols: Sequence[str], count_col: str, weight: Column | int = 1
) -> DataFrame:
    """Count each group's ``value`` in ``n_bins`` equal-width bins from ``low`` to ``high``.

    ``n_bins``, ``low`` and ``high`` must be constant within a group. Out-of-range values are
    clipped to the outer bins, empty bins are included, and a zero-width range is padded by 0.5 on
    each side. Each row is weighted by ``weight``.
    """
    value, low, high, n_bins = map(col, ("value", "low", "high", "n_bins"))
    clipped = least(greatest(value, low), high)
    bin_index = least(floor(n_bins * (clipped - low) / (high - low)), n_bins - 1)
    binned = df.withColumn(
        "bin", when(low == high, n_bins / 2).otherwise(bin_index).cast("int")
    )

    histogram_keys = [*group_cols, "low", "high", "n_bins"]
    count_map = map_from_entries(collect_list(struct("bin", "count"))).alias("filled")
    bin_counts = binned.groupBy(*histogram_keys, "bin").agg(
        F.sum(lit(weight)).alias("count")
    )
    histograms = bin_counts.groupBy(*histogram_keys).agg(count_map)

    margin = when(low == high, 0.5).otherwise(0.0)
    start, end = low - margin, high + margin
    return histograms.withColumn("bin", explode(sequence(lit(0), n_bins - 1))).select(
        *group_cols,
        "bin",
        (start + col("bin") * (end - start) / n_bins).alias("bin_lower"),
        (start + (col("bin") + 1) * (end - start) / n_bins).alias("bin_upper"),
        coalesce(try_element_at("filled", "bin"), lit(0)).alias(count_col),
    )
