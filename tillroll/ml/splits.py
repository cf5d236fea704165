"""Deterministic train/test splits and cross-validation folds for customers.

Customers are ordered by a seeded hash of their id and assigned round-robin. Unlike
``randomSplit``, this gives exact sizes and is independent of row order and partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    lit,
    log1p,
    shiftright,
    struct,
    when,
    xxhash64,
)

from tillroll.functions.numeric import all_finite
from tillroll.operators.distributions import QUINTILE_EDGES, count_edges_below
from tillroll.operators.quantiles import collect_quantiles
from tillroll.operators.skew import with_running_sum
from tillroll.sources.schemas import LABEL, MODEL_FEATURES

SEED = 42
TEST_EVERY = 5
N_FOLDS = 5
TRAIN = "train"
TEST = "test"

# Number of leading hash bits used to range-partition customers into evenly sized buckets.
_SLICE_BITS = 12


def is_train() -> Column:
    """Return whether a row is in the training set."""
    return col("split") == TRAIN


def is_test() -> Column:
    """Return whether a row is in the test set."""
    return col("split") == TEST


def is_valid_customer(features: Sequence[str] = MODEL_FEATURES) -> Column:
    """Return whether a customer has positive spend and finite label and feature values."""
    return all_finite([LABEL, *features]) & (col(LABEL) > 0)


def select_valid_customers(
    customers: DataFrame, features: Sequence[str] = MODEL_FEATURES
) -> DataFrame:
    """Select the id, label and ``features`` of customers that are valid for training."""
    return customers.filter(is_valid_customer(features)).select(
        "customer_id", LABEL, *features
    )


def with_strata(customers: DataFrame) -> DataFrame:
    """Add ``stratum``, the zero-based log spend quintile, merging bins with duplicate edges."""
    log_spend = log1p(LABEL)
    edges = collect_quantiles(customers, {LABEL: log_spend}, QUINTILE_EDGES)[LABEL]
    return customers.withColumn(
        "stratum", count_edges_below(log_spend, sorted(set(edges))[1:])
    )


def with_stratified_split(customers: DataFrame, seed: int = SEED) -> DataFrame:
    """Add ``stratum``, ``split`` and ``fold``, holding out 20% of each spend stratum."""
    return _assign_splits_and_folds(with_strata(customers), ["stratum"], seed)


def with_random_split(customers: DataFrame, seed: int = SEED) -> DataFrame:
    """Add ``split`` and, for training rows, ``fold``, holding out 20% (rounded up)."""
    return _assign_splits_and_folds(customers, [], seed)


def with_folds(customers: DataFrame, seed: int = SEED) -> DataFrame:
    """Assign every customer a ``fold``, without holding out a test set."""
    fold = (col("place") % N_FOLDS).cast("int").alias("fold")
    return _with_random_rank(customers, [], seed).select(*customers.columns, fold)


def _with_random_rank(
    customers: DataFrame, strata: Sequence[str], seed: int
) -> DataFrame:
    """Add ``place``, a zero-based global rank ordered by stratum, then by seeded hash."""
    hashed = customers.withColumn("draw", xxhash64(lit(seed), "customer_id"))
    bucket_key = struct(*strata, shiftright("draw", 64 - _SLICE_BITS))
    ranked = with_running_sum(
        hashed, lit(1), ["draw", "customer_id"], slice_of=bucket_key
    )
    return ranked.withColumn("place", col("running") - 1)


def _assign_splits_and_folds(
    customers: DataFrame, strata: Sequence[str], seed: int
) -> DataFrame:
    rank = col("place")
    is_holdout = rank % TEST_EVERY == 0
    train_rank = rank - ceil(rank / TEST_EVERY)
    return _with_random_rank(customers, strata, seed).select(
        *customers.columns,
        when(is_holdout, TEST).otherwise(TRAIN).alias("split"),
        when(~is_holdout, train_rank % N_FOLDS).cast("int").alias("fold"),
    )
