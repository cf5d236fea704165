"""Load a saved model and score data with it.

A model directory contains two tables, ``model_inputs`` and ``forest_trees``. The training jobs
write this layout, so the same code serves both their models and externally trained ones.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    count,
    expm1,
    get,
    inline,
    lit,
    row_number,
    sequence,
    size,
    struct,
    transform,
    try_divide,
    when,
    zip_with,
)

from tillroll.functions.numeric import RANKING_DECIMALS, all_finite
from tillroll.ml.scaling import FeatureScaler
from tillroll.ml.versions import get_deployed_dir
from tillroll.sources.tables import InputError, read_table
from tillroll.sources.workspace import materialize

# Maximum number of tree nodes per broadcast, at 28 bytes each.
MAX_NODES = 10_000_000
N_TOP_FEATURES = 10

_ROUTING_COLUMNS = (
    "left_child",
    "right_child",
    "split_slot",
    "threshold",
    "node_value",
)


class SpendModel:
    """A saved forest and its feature scaler, for batch and streaming scoring without a shuffle.

    A forest larger than ``max_nodes`` is broadcast in groups of trees. Batch scoring applies one
    group at a time and materializes the partial sums. Streaming must hold all groups at once.
    """

    def __init__(
        self, scaler: FeatureScaler, trees: DataFrame, max_nodes: int = MAX_NODES
    ) -> None:
        self.scaling, self._trees = scaler, trees
        tree_stats = trees.select(
            "tree_id", size("node_value"), get("node_value", 0)
        ).collect()
        if not tree_stats:
            raise InputError("the forest has 0 nodes")
        self._n_trees = len(tree_stats)
        self._base_log = sum(root_value for *_, root_value in sorted(tree_stats)) / len(
            tree_stats
        )

        self._groups: list[list[int]] = []
        remaining_capacity = 0
        for tree_id, n_nodes, _ in sorted(tree_stats):
            if n_nodes > remaining_capacity:
                self._groups.append([])
                remaining_capacity = max_nodes
            self._groups[-1].append(tree_id)
            remaining_capacity -= n_nodes
        self._last_group = self._broadcast(self._groups.pop())

    @classmethod
    def load(
        cls, spark: SparkSession, model_dir: str, max_nodes: int = MAX_NODES
    ) -> SpendModel:
        """Load the deployed model from a model directory."""
        model_dir = get_deployed_dir(spark, model_dir)
        trees = read_table(spark, model_dir, "forest_trees")
        return cls(FeatureScaler.load(spark, model_dir), trees, max_nodes)

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``predicted_log`` and ``predicted`` (GBP); both null if any feature isn't finite."""
        return self._with_means(df, explained=False).drop("tree_means")

    def explain(self, df: DataFrame) -> DataFrame:
        """Add predictions, ``base_log`` (the mean root value) and ``contributions`` by slot.

        Each change in node value along the decision path is attributed to the split feature, so
        the base value and contributions sum to ``predicted_log``.
        """
        contributions = F.slice("tree_means", 2, len(self.scaling.inputs))
        explanation_cols = {
            "base_log": lit(self._base_log),
            "contributions": contributions,
        }
        return (
            self._with_means(df, explained=True)
            .withColumns(explanation_cols)
            .drop("tree_means")
        )

    def _with_means(self, df: DataFrame, explained: bool) -> DataFrame:
        scaled = when(all_finite(self.scaling.features), self.scaling.scaled())

        def add_group_scores(acc_df: DataFrame, group: Broadcast) -> DataFrame:
            scores = _make_scoring_udf(
                group, self._n_trees, len(self.scaling.inputs), explained
            )(scaled)
            if acc_df is not df:
                scores = zip_with("tree_means", scores, lambda x, y: x + y)
            return acc_df.withColumn("tree_means", scores)

        scored = df
        for group in map(self._broadcast, self._groups):
            scored = add_group_scores(scored, group)
            if not df.isStreaming:
                scored = materialize(scored)
                group.destroy()
        predicted_log = col("tree_means")[0]
        predictions = {
            "predicted_log": predicted_log,
            "predicted": expm1(predicted_log),
        }
        return add_group_scores(scored, self._last_group).withColumns(predictions)

    def _broadcast(self, tree_ids: list[int]) -> Broadcast:
        group = self._trees.filter(col("tree_id").between(tree_ids[0], tree_ids[-1]))
        routing = (
            group.select("tree_id", *_ROUTING_COLUMNS).toArrow().sort_by("tree_id")
        )
        return group.sparkSession.sparkContext.broadcast(_flatten_trees(routing))


def _flatten_trees(trees: pa.Table) -> tuple[np.ndarray, ...]:
    """Flatten trees into arrays. Node n's child ids are at 2n and 2n + 1; leaves self-loop."""
    columns = [trees[name].combine_chunks() for name in _ROUTING_COLUMNS]
    left, right, slots, thresholds, values = (
        column.flatten().to_numpy() for column in columns
    )
    sizes = columns[0].value_lengths().to_numpy()
    roots = np.cumsum(sizes) - sizes
    is_split = left >= 0
    children = np.stack([left, right]) + np.repeat(roots, sizes)
    child_ids = (
        np.where(is_split, children, np.arange(len(left))).T.ravel().astype(np.int32)
    )
    return roots, child_ids, np.where(is_split, slots, 0), thresholds, values


def _make_scoring_udf(
    group: Broadcast, n_trees: int, n_features: int, explained: bool
) -> Callable[[Column], Column]:
    """Build a UDF that computes a tree group's partial prediction and feature contributions.

    Spark ML can't load trees from a table, and a forest written as nested CASE expressions far
    exceeds codegen limits. Instead, each Arrow batch traverses the trees level by level.
    """

    @arrow_udf("array<double>")
    def score_batch(scaled: pa.Array) -> pa.Array:
        roots, child_ids, slots, thresholds, values = group.value
        features = scaled.drop_null().flatten().to_numpy()
        row_offsets = np.arange(0, len(features), n_features)
        sums = np.zeros(len(row_offsets))
        contribs = np.zeros(len(features))
        for root in roots:
            nodes = np.full(len(row_offsets), root)
            prev_nodes = None
            while not np.array_equal(nodes, prev_nodes):
                feature_indices = row_offsets + slots.take(nodes)
                goes_right = features.take(feature_indices) > thresholds.take(nodes)
                prev_nodes = nodes
                nodes = child_ids.take(2 * nodes + goes_right)
                if explained:
                    contribs[feature_indices] += values.take(nodes) - values.take(
                        prev_nodes
                    )
            sums += values.take(nodes)

        scores = np.column_stack(
            [sums, contribs.reshape(-1, n_features)] if explained else [sums]
        )
        null_mask = scaled.is_null()
        end_offsets = (
            np.cumsum(~null_mask.to_numpy(zero_copy_only=False)) * scores.shape[1]
        )
        offsets = np.append(0, end_offsets).astype(np.int32)
        return pa.ListArray.from_arrays(
            offsets, scores.ravel() / n_trees, mask=null_mask
        )

    return score_batch


def impurity_importance(trees: DataFrame, scaler: FeatureScaler) -> DataFrame:
    """Compute each feature's share of a tree's squared error reduction, averaged over trees."""
    nodes = sequence(lit(0), size("left_child") - 1)
    left = col("left_child")
    right = col("right_child")

    def weighted_impurity(node: Column) -> Column:
        return col("node_rows")[node] * col("impurity")[node]

    def build_split(node: Column) -> Column:
        gain = (
            weighted_impurity(node)
            - weighted_impurity(left[node])
            - weighted_impurity(right[node])
        )
        return struct(col("split_slot")[node].alias("slot"), gain.alias("gain"))

    splits = transform(
        F.filter(nodes, lambda node: left[node] >= 0), build_split
    ).alias("splits")
    tree_gain = aggregate("splits.gain", lit(0.0), lambda acc, gain: acc + gain)
    normalized_gain = when(col("tree_gain") > 0, try_divide("gain", "tree_gain"))
    slot_gains = (
        trees.select(splits)
        .withColumn("tree_gain", tree_gain)
        .select("tree_gain", inline("splits"))
        .groupBy("slot")
        .agg(F.sum(normalized_gain).alias("shares"), count("*").alias("n_splits"))
    )

    # Shares sum to 1 for each tree with positive gain, so their total is the number of such trees.
    importance = try_divide("shares", F.sum("shares").over(Window.partitionBy()))
    importances = (
        scaler.table(trees.sparkSession)
        .join(slot_gains, "slot", "left")
        .select("feature", "slot", importance.alias("importance"), "n_splits")
        .fillna(0)
    )
    ranked = with_importance_rank(
        importances, F.round("importance", RANKING_DECIMALS), "slot"
    )
    return ranked.drop("slot")


def with_importance_rank(
    features: DataFrame, importance: Column, tiebreaker: str
) -> DataFrame:
    """Add ``importance_rank`` and ``in_top_ten`` to a DataFrame with one row per feature."""
    rank = row_number().over(Window.orderBy(importance.desc(), tiebreaker))
    in_top_ten = col("importance_rank") <= N_TOP_FEATURES
    return features.withColumn("importance_rank", rank).withColumn(
        "in_top_ten", in_top_ten
    )
