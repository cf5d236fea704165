"""Tests for exact top-k vector search with pivot-based pruning."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import to_multiset, write_tables
from tillroll.llm import queries, top_k


def brute_force_top_k(embeddings):
    rows = [
        (row["vec_id"], [math.floor(1024 * x) for x in row["embedding"]])
        for row in embeddings.to_pylist()
        if row["vec_id"] is not None and row["embedding"] is not None
        if all(x is not None and math.isfinite(x) for x in row["embedding"])
    ]
    neighbors = Counter()
    for query_id, query in {
        vec_id: vector for vec_id, vector in rows if vec_id % 100 == 0
    }.items():
        scores = (
            (-sum(x * y for x, y in zip(query, v)), vec_id)
            for vec_id, v in rows
            if vec_id != query_id
        )
        top_matches = enumerate(sorted(scores)[:10], 1)
        neighbors.update(
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in top_matches
        )
    return neighbors


def make_embeddings_table(rows):
    ids, vectors = zip(*rows)
    columns = {"vec_id": ids, "embedding": pa.array(vectors, pa.list_(pa.float32()))}
    return pa.table(columns | dict.fromkeys(["vector", "score", "copies"], ids))


@pytest.mark.parametrize(
    "block_rows", [top_k.BLOCK_ROWS, 7], ids=["few blocks", "many blocks"]
)
def test_edge_case_vectors_and_ties_match_brute_force(
    spark, tmp_path, monkeypatch, block_rows
):
    monkeypatch.setattr(top_k, "BLOCK_ROWS", block_rows)
    quantized_vectors = np.random.default_rng(0).integers(-2, 3, (400, 3)) / 3
    rows = [(5 * n, vector) for n, vector in enumerate(quantized_vectors.tolist(), -40)]
    rows += [
        (3000, None),
        (3100, [1, None]),
        (3200, [math.nan]),
        (3300, [-math.inf]),
        (3400, []),
    ]
    rows += [(3500, [9, 9, 9])] * 3 + [
        (None, [8, 8, 8]),
        (3600, [2e6, -1e-9, 0, 1]),
        (1, [7]),
    ]
    embeddings = make_embeddings_table(rows)
    result_df = queries.exact_top_k(
        spark, write_tables(tmp_path, embeddings=embeddings)
    )
    assert to_multiset(result_df) == brute_force_top_k(embeddings)


def test_returns_all_candidates_when_fewer_than_k(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        embeddings=make_embeddings_table([(0, [1.0]), (1, [-0.5]), (2, [0.25])]),
    )
    assert set(to_multiset(queries.exact_top_k(spark, data_dir))) == {
        (0, 1, 2, 262144),
        (0, 2, 1, -524288),
    }


def test_prunes_most_clustered_vectors_without_scoring():
    rng = np.random.default_rng(0)
    centers = rng.normal(0, 1000, (20, 64))
    vectors = (
        centers[rng.integers(0, 20, 5000)] + rng.normal(0, 30, (5000, 64))
    ).astype(int)
    _, scores, n_scored = top_k.PivotTable(np.arange(5000), vectors, 32).search(
        0, vectors[0], 10
    )
    assert scores.tolist() == sorted(vectors[1:] @ vectors[0], reverse=True)[:10]
    assert n_scored < 500


def test_matches_brute_force_on_sample_embeddings(spark, large_dir):
    expected = brute_force_top_k(pq.read_table(f"{large_dir}/embeddings.parquet"))
    assert to_multiset(queries.exact_top_k(spark, large_dir)) == expected
