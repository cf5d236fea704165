"""Exact top-k search by inner product, with pivot tables (Micó, Oncina and Vidal, 1994).

Candidates and queries are hash-partitioned into blocks of bounded size, and each task searches one
candidate block with one query block. The triangle inequality over the pivots gives a lower bound on
a candidate's distance, and hence an upper bound on its inner product. Candidates are scored in
descending order of that bound until none of the rest can enter the top k. Pruning depends on the
data: the search stops almost immediately on clustered or low-dimensional vectors, but rarely stops
early on uniformly distributed high-dimensional ones.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    desc,
    explode,
    floor,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    transform,
    when,
)

from tillroll.llm.staging import stage

BLOCK_ROWS = 1 << 14
BLOCK_COMPONENTS = 1 << 21
# Inner products of integer vectors below this squared norm cannot overflow a long.
MAX_SQUARED_NORM = 9e18
INITIAL_BATCH_SIZE = 64


def quantize(vector: Column, scale: int = 1024) -> Column:
    """Quantize each component x to floor(scale * x).

    Return null if the vector is null, contains a null or non-finite component, or has a norm so
    large that a score could overflow a long.
    """
    scaled = transform(vector, lambda x: x.cast("double") * scale)
    squared_norm = aggregate(scaled, lit(0.0), lambda acc, x: acc + x * x)
    return when(squared_norm < MAX_SQUARED_NORM, transform(scaled, lambda x: floor(x)))


def top_k_search(
    candidates: DataFrame, queries: DataFrame, k: int = 10, n_pivots: int = 32
) -> DataFrame:
    """Return the top ``k`` per query as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs need a ``vec_id`` and an integer ``vector`` as produced by ``quantize``. Ties are
    broken by ascending id, and candidates with the query's own id are excluded.

    Rows with a null id or vector are dropped. Shorter and empty vectors are zero-padded. Duplicate
    candidates are ranked separately. Identical queries are deduplicated, and different queries with
    the same id share one ranking. If either input is empty, so is the output. Other columns are
    ignored.
    """
    if k < 1 or n_pivots < 1:
        raise ValueError("k and n_pivots must be positive")
    candidates, queries = _dedup_vectors(candidates), _dedup_vectors(queries)
    (n_candidates, candidate_dim), (n_queries, query_dim) = (
        rows.agg(count("*"), F.max(size("vector"))).first()
        for rows in (candidates, queries)
    )
    dim = max(candidate_dim or 1, query_dim or 1)
    block_rows = max(min(BLOCK_ROWS, BLOCK_COMPONENTS // dim), 1)
    parallelism = candidates.sparkSession.sparkContext.defaultParallelism
    n_blocks = {
        "candidate_block": max(n_candidates // block_rows + 1, parallelism),
        "query_block": n_queries // block_rows + 1,
    }

    def assign_blocks(rows: DataFrame, block_col: str, replica_col: str) -> DataFrame:
        block_id = pmod(F.hash("vec_id", "vector"), lit(n_blocks[block_col]))
        replica_id = explode(sequence(lit(0), lit(n_blocks[replica_col] - 1)))
        return rows.withColumn(block_col, block_id).withColumn(replica_col, replica_id)

    candidate_blocks = assign_blocks(
        candidates, "candidate_block", "query_block"
    ).groupBy(*n_blocks)
    query_blocks = assign_blocks(queries, "query_block", "candidate_block").groupBy(
        *n_blocks
    )
    local_top_k = candidate_blocks.cogroup(query_blocks).applyInArrow(
        lambda left, right: _search_block(left, right, dim, k, n_pivots),
        "query_id long, vec_id long, score long",
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    ranked = local_top_k.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.filter(col("rank") <= k)


class PivotTable:
    """Precomputed distances from a block's vectors to pivots chosen by farthest-first traversal."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, n_pivots: int) -> None:
        self.ids, self.vectors = ids, vectors
        points = vectors.astype(np.float64)
        self.squares = np.einsum("ij,ij->i", points, points)
        pivot_rows = []
        distances = []
        min_distance = np.full(len(points), np.inf)
        for _ in range(min(n_pivots, len(points))):
            pivot_rows.append(min_distance.argmax())
            distances.append(np.linalg.norm(points - points[pivot_rows[-1]], axis=1))
            min_distance = np.minimum(min_distance, distances[-1])
        self.pivots = points[pivot_rows]
        self.distances = np.array(distances)

    def upper_bounds(self, query: np.ndarray) -> np.ndarray:
        """Return an upper bound on each vector's score, with a tolerance for rounding error."""
        point = query.astype(np.float64)
        query_distances = np.linalg.norm(self.pivots - point, axis=1)
        min_distance = np.abs(self.distances - query_distances[:, None]).max(axis=0)
        tolerance = 1e-9 * (point @ point + self.squares.max())
        return (point @ point + self.squares - min_distance**2) / 2 + tolerance

    def search(
        self, query_id: int, query: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the row indices and scores of the top ``k``, and the number of vectors scored."""
        bounds = self.upper_bounds(query)
        order = np.argsort(-bounds)
        order = order[self.ids[order] != query_id]
        top_rows = order[:0]
        scores = np.empty(0, np.int64)
        n_scored = 0
        while n_scored < len(order) and (
            len(top_rows) < k or bounds[order[n_scored]] >= scores[-1]
        ):
            batch = order[n_scored : 2 * n_scored + INITIAL_BATCH_SIZE]
            n_scored += len(batch)
            batch_scores = self.vectors[batch] @ query
            eligible = batch_scores >= scores[-1] if len(top_rows) == k else slice(None)
            top_rows = np.append(top_rows, batch[eligible])
            scores = np.append(scores, batch_scores[eligible])
            top_idx = np.lexsort((self.ids[top_rows], -scores))[:k]
            top_rows = top_rows[top_idx]
            scores = scores[top_idx]
        return top_rows, scores, n_scored


def _dedup_vectors(rows: DataFrame) -> DataFrame:
    typed = rows.select(col("vec_id").cast("long"), col("vector").cast("array<long>"))
    return stage(
        typed.dropna().groupBy("vec_id", "vector").agg(count("*").alias("copies"))
    )


def _to_matrix(vectors: pa.ChunkedArray, dim: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), dim), np.int64)
    has_value = np.arange(dim) < pc.list_value_length(vectors).to_numpy()[:, None]
    matrix[has_value] = pc.list_flatten(vectors).to_numpy()
    return matrix


def _search_block(
    candidates: pa.Table, queries: pa.Table, dim: int, k: int, n_pivots: int
) -> pa.Table:
    results = [np.empty((3, 0), np.int64)]
    if len(candidates) and len(queries):
        table = PivotTable(
            candidates["vec_id"].to_numpy(),
            _to_matrix(candidates["vector"], dim),
            n_pivots,
        )
        copies = np.minimum(candidates["copies"].to_numpy(), k)
        for query_id, query in zip(
            queries["vec_id"].to_numpy(), _to_matrix(queries["vector"], dim)
        ):
            rows, scores, _ = table.search(query_id, query, k)
            columns = np.stack([np.full(len(rows), query_id), table.ids[rows], scores])
            results.append(np.repeat(columns, copies[rows], axis=1)[:, :k])
    return pa.table(list(np.hstack(results)), names=["query_id", "vec_id", "score"])
