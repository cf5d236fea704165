"""Aggregations, running sums and joins that stay parallel when group sizes are heavily skewed.

Group keys must not be null.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    spark_partition_id,
)

from tillroll.sources.tables import create_literal_df
from tillroll.sources.workspace import materialize

# Maximum number of values per group in a single task, and maximum number of rows to broadcast.
TASK_VALUES = 200_000
BROADCAST_ROWS = 100_000

Transform = Callable[[DataFrame], DataFrame]


def transform_by_group_size(
    rows: DataFrame, group_cols: Sequence[str], small: Transform, large: Transform
) -> DataFrame:
    """Apply ``small`` to groups that fit in a task and ``large`` to the rest, and union the results.

    This lets an operator use a cheap in-memory algorithm by default and fall back to a
    distributed one for the few groups whose row count requires it.
    """
    keys = list(group_cols)
    skewed_keys = (
        rows.groupBy(*keys).count().filter(col("count") > TASK_VALUES).select(*keys)
    )
    collected_keys = skewed_keys.take(BROADCAST_ROWS + 1)
    if not collected_keys:
        return small(rows)
    if len(collected_keys) > BROADCAST_ROWS:
        return large(rows)
    broadcast_keys = broadcast(
        create_literal_df(rows.sparkSession, collected_keys, skewed_keys.schema)
    )
    return small(rows.join(broadcast_keys, keys, "anti")).unionByName(
        large(rows.join(broadcast_keys, keys, "semi"))
    )


def with_running_sum(
    rows: DataFrame,
    value: Column,
    sort_cols: Sequence[str],
    group_cols: Sequence[str] = (),
    slice_of: Column | None = None,
    needed: Column | None = None,
) -> DataFrame:
    """Add ``running``, the cumulative sum of ``value`` within each group, and ``group_total``.

    A plain window would sort a whole group in one task. Instead, each group is split into
    contiguous slices that are summed independently, and only their subtotals are combined.

    By default, slices are range partitions of roughly equal size. To avoid sampling and
    materializing them, pass as ``slice_of`` an evenly distributed expression that increases
    monotonically with ``sort_cols``.

    To look up specific running sums, pass as ``needed`` a predicate selecting the slices that may
    contain them. It can reference ``carry`` (the sum of all preceding slices), ``subtotal`` and
    ``group_total``. Only matching slices are then sorted and returned.
    """
    if slice_of is None:
        range_partitioned = rows.repartitionByRange(*group_cols, *sort_cols)
        sliced = materialize(
            range_partitioned.withColumn("slice", spark_partition_id())
        )
    else:
        sliced = rows.withColumn("slice", slice_of)

    slice_keys = [*group_cols, "slice"]
    group_window = Window.partitionBy(*group_cols)
    preceding_window = group_window.orderBy("slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    subtotals = sliced.groupBy(*slice_keys).agg(F.sum(value).alias("subtotal"))
    slice_offsets = subtotals.select(
        "*",
        coalesce(F.sum("subtotal").over(preceding_window), lit(0)).alias("carry"),
        F.sum("subtotal").over(group_window).alias("group_total"),
    )

    # A sort-merge join shares its shuffle with the window. A broadcast join also drops
    # unneeded slices before that shuffle.
    join_hint = "merge"
    if needed is not None:
        slice_offsets = materialize(slice_offsets.filter(needed))
        join_hint = "broadcast" if slice_offsets.count() <= BROADCAST_ROWS else "merge"

    slice_window = Window.partitionBy(*slice_keys).orderBy(*sort_cols)
    running_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        sliced.join(slice_offsets.hint(join_hint), slice_keys)
        .withColumn("running", col("carry") + F.sum(value).over(running_window))
        .drop("slice", "subtotal", "carry")
    )


def join_group_values(
    rows: DataFrame, group_values: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Inner join ``rows`` to ``group_values``, which has one row per group.

    ``group_values`` must hold each group's size in ``n``. It is broadcast if it is small enough.
    Otherwise only the skewed groups, those with more than ``1 / BROADCAST_ROWS`` of all rows, are
    broadcast, and the remaining groups use a shuffle join without skew.
    """
    keys = list(group_cols)
    group_values = materialize(group_values)
    n_groups, n_rows = group_values.agg(count("*"), F.sum("n")).first()
    if n_groups <= BROADCAST_ROWS:
        return rows.join(broadcast(group_values), keys)

    skewed_groups = group_values.filter(col("n") > n_rows / BROADCAST_ROWS)
    non_skewed_rows = rows.join(broadcast(skewed_groups.select(*keys)), keys, "anti")
    return rows.join(broadcast(skewed_groups), keys).unionByName(
        non_skewed_rows.join(group_values, keys)
    )
