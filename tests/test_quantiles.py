"""Tests that exact quantiles match NumPy for both single-task and distributed ranking."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillroll.operators import quantiles
from tillroll.sources.schemas import BIGINT, DOUBLE, STRING, schema_of
from tillroll.sources.tables import create_literal_df

PROBABILITIES = [0.0, 0.05, 0.2, 0.5, 0.6, 0.999, 1.0]


def expected_quantiles(values):
    return pytest.approx(np.quantile(values, PROBABILITIES).tolist(), rel=1e-12)


@pytest.fixture(scope="module")
def groups():
    rng = random.Random(3)
    return {
        "large": [rng.lognormvariate(0, 3) - 5 for _ in range(2000)],
        "tied": [float(rng.randrange(4)) for _ in range(500)],
        "mostly one value": [7.0] * 300 + [rng.random() for _ in range(150)],
        "zeros": [0.0, -0.0, 0.0],
        "pair": [2.0, 1.0],
        "single": [3.5],
    }


@pytest.fixture(scope="module")
def rows(spark, groups):
    value_rows = [(name, value) for name, values in groups.items() for value in values]
    null_rows = [("large", None), ("only nulls", None)]
    return create_literal_df(
        spark, value_rows + null_rows, schema_of(name=STRING, x=DOUBLE)
    )


@pytest.mark.parametrize(
    ("task_values", "broadcast_rows"), [(10_000, 100), (40, 100), (40, 1), (0, 100)]
)
def test_quantiles_per_group(rows, groups, shrink_limits, task_values, broadcast_rows):
    shrink_limits(task_values, broadcast_rows)
    max_agg = F.max("x").alias("greatest")
    actual_df = quantiles.compute_group_quantiles(
        rows, col("x"), PROBABILITIES, ["name"], max_agg
    )
    assert {
        row.name: (row.n, row.greatest, row.quantiles) for row in actual_df.collect()
    } == {
        name: (len(values), max(values), expected_quantiles(values))
        for name, values in groups.items()
    } | {
        "only nulls": (0, None, None)
    }


@pytest.mark.parametrize("task_values", [10_000, 40])
def test_quantiles_of_multiple_measures(rows, groups, shrink_limits, task_values):
    shrink_limits(task_values)
    measures = {"x": col("x"), "negated": -col("x"), "absent": lit(None)}
    values = np.concatenate(list(groups.values()))
    assert quantiles.collect_quantiles(rows, measures, PROBABILITIES) == {
        "x": expected_quantiles(values),
        "negated": expected_quantiles(-values),
        "absent": [None] * len(PROBABILITIES),
    }


def test_ranks_at_partition_boundaries(spark, shrink_limits):
    shrink_limits(task_values=1)
    for rank in (2, 2.5, 3, 4.5, 7.5, 9.5):
        actual = quantiles.collect_quantile(spark.range(17), col("id"), rank / 16)
        assert actual == pytest.approx(rank)


def test_weighted_quantile_matches_repeated_rows(spark):
    counts_df = create_literal_df(
        spark, [(1.0, 5), (2.0, 1), (9.0, 4)], schema_of(x=DOUBLE, times=BIGINT)
    )
    actual = quantiles.collect_quantile(counts_df, col("x"), 0.6, weight=col("times"))
    assert actual == pytest.approx(np.quantile([1] * 5 + [2] + [9] * 4, 0.6))
