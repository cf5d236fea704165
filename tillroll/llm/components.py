"""Distributed connected components, using union-find implemented with joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, greatest, least

from tillroll.llm.staging import stage_sparse


def union_find(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest member of its component.

    ``edges`` has columns ``a`` and ``b`` of the same orderable type. Each iteration attaches every
    set to its smallest neighbour if that is smaller, compresses the paths, and contracts the edges,
    so the number of active sets at least halves every two iterations. A high-degree node costs only
    a partial min aggregation and a skewed join that Spark can split.
    """
    edges, roots = _normalize_edges(edges), None
    while True:
        new_roots = _compress_paths(
            edges.groupBy(col("b").alias("node")).agg(F.min("a").alias("root"))
        )
        roots = new_roots if roots is None else merge_roots(roots, new_roots)
        edges = _normalize_edges(
            map_to_roots(map_to_roots(edges, "a", new_roots), "b", new_roots)
        )
        if edges.isEmpty():
            return roots


def map_to_roots(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """Replace the nodes in ``column`` with their roots, leaving unmatched nodes unchanged."""
    lookup = roots.select(col("node").alias(column), col("root").alias("found_root"))
    joined = df.join(lookup, column, "left")
    return joined.withColumn(column, coalesce("found_root", column)).select(*df.columns)


def merge_roots(roots: DataFrame, new_roots: DataFrame) -> DataFrame:
    """Update the ``roots`` mapping with the subsequent component merges in ``new_roots``."""
    return map_to_roots(roots, "root", new_roots).unionByName(new_roots)


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
    return stage_sparse(ordered.filter(col("a") != col("b")).distinct())


def _compress_paths(parents: DataFrame) -> DataFrame:
    while True:
        grandparents = map_to_roots(
            parents.withColumn("parent", col("root")), "root", parents
        )
        staged = stage_sparse(
            grandparents.select("node", "root", expr("root != parent AS moved"))
        )
        parents = staged.drop("moved")
        if staged.filter("moved").isEmpty():
            return parents
