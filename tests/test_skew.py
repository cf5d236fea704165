"""Tests that the skew helpers match the naive operations and spread hot keys across partitions."""

from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, spark_partition_id, when

from tests.comparing import assert_tables_equal
from tillroll.operators.skew import join_group_values, with_running_sum

pytestmark = pytest.mark.usefixtures("shrink_limits")


@pytest.fixture
def rows(spark):
    key = when(col("id") % 2 == 0, 0).otherwise(col("id") % 101)
    return spark.range(0, 4000, 1, 8).withColumn("key", key)


def max_partition_share(df):
    sizes = [row[1] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("own_slices", [False, True])
def test_running_sum_matches_itertools_accumulate(rows, own_slices):
    slice_expr = floor(col("id") / 300) if own_slices else None
    result_rows = (
        with_running_sum(rows, col("id"), ["id"], ["key"], slice_expr)
        .orderBy("id")
        .collect()
    )
    assert len(result_rows) == 4000
    for key in range(101):
        group = [row for row in result_rows if row.key == key]
        assert [row.running for row in group] == list(
            accumulate(row.id for row in group)
        )
        assert {row.group_total for row in group} == {group[-1].running}


def test_running_sum_spreads_hot_key_across_partitions(rows):
    summed_df = with_running_sum(rows, col("id"), ["id"], ["key"])
    result_rows = summed_df.withColumn("task", spark_partition_id()).collect()
    assert len({row.task for row in result_rows if row.key == 0}) > 1


@pytest.mark.parametrize("broadcast_rows", [1000, 10])
def test_join_group_values_matches_inner_join_without_skew(
    rows, shrink_limits, broadcast_rows
):
    shrink_limits(broadcast_rows=broadcast_rows)
    group_stats_df = rows.groupBy("key").agg(
        count("*").alias("n"), F.max("id").alias("last")
    )
    joined_df = join_group_values(rows, group_stats_df, ["key"])
    assert_tables_equal(joined_df, rows.join(group_stats_df, "key"))
    assert max_partition_share(joined_df) < 0.25
