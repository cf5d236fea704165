"""Tests for parity sketches, union-find and near-duplicate document clustering."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force, corpora
from tests.llm.corpora import (
    to_dataframe,
    to_multiset,
    replace_random_words,
    make_edge_case_documents,
    generate_text,
)
from tillroll.llm import fingerprints, jaccard_join, queries
from tillroll.llm.components import union_find
from tillroll.llm.parity_sketch import (
    JaccardSimilarity,
    build_parity_sketches,
    hamming_distances,
)

HASH_SETS = st.sets(st.integers(0, 2**64 - 1), min_size=1, max_size=80)


def to_hash_array(values):
    return np.array(sorted(values), np.uint64)


def compute_components(spark, docs, similarity):
    components_df = jaccard_join.near_duplicate_components(
        to_dataframe(spark, docs), similarity
    )
    return to_multiset(components_df, "doc_id", "n_shingles", "component_id")


@settings(deadline=None, database=None)
@given(HASH_SETS, HASH_SETS, st.integers(1, 3))
def test_hamming_distance_never_exceeds_symmetric_difference(left, right, n_words):
    sketches = build_parity_sketches(
        [to_hash_array(left), to_hash_array(right)], n_words
    )
    assert hamming_distances(sketches[0], sketches[1:])[0] <= len(left ^ right)


@settings(deadline=None, database=None, max_examples=300)
@given(HASH_SETS, HASH_SETS, HASH_SETS)
def test_sets_at_threshold_share_a_prefix_key(shared, left_extra, right_extra):
    left = shared | left_extra
    right = shared | right_extra
    similarity = JaccardSimilarity(
        percent=max(100 * len(left & right) // len(left | right), 1)
    )

    def get_prefix_keys(values):
        bands = similarity.part_keys(to_hash_array(values))
        return {
            key
            for keys in bands
            for key in sorted(keys)[: similarity.reach(len(values)) + 1]
        }

    assert get_prefix_keys(left) & get_prefix_keys(right)


def test_links_pairs_at_threshold_but_not_below(spark):
    docs = [
        (1, "a b c d e f g h i j"),
        (2, "A B\tc d e f g h i"),
        (3, "b c d e f g h i j k"),
    ]
    actual = compute_components(spark, docs, JaccardSimilarity(words=1, percent=90))
    assert set(actual) == {(1, 10, 1), (2, 9, 1), (3, 10, 3)}


@pytest.mark.parametrize(
    ("width", "percent", "hand_texts", "envoys"),
    [(3, 90, 512, 16), (3, 90, 8, 2), (5, 80, 8, 0)],
)
def test_components_match_brute_force_regardless_of_batch_size(
    spark, monkeypatch, width, percent, hand_texts, envoys
):
    monkeypatch.setattr(jaccard_join, "HAND_TEXTS", hand_texts)
    monkeypatch.setattr(jaccard_join, "ENVOYS", envoys)
    monkeypatch.setattr(fingerprints, "LOCAL_CROWD", hand_texts)
    original = generate_text(1, 129)
    boilerplate = generate_text(2, 60)
    chain_words = generate_text(3, 400).split()
    docs = [(n, replace_random_words(original, n, n % 5)) for n in range(100, 220)]
    docs += [(n, f"{boilerplate} {generate_text(n, n % 12)}") for n in range(300, 360)]
    docs += [
        (500 + 7 * n % 60, " ".join(chain_words[4 * n : 4 * n + 100]))
        for n in range(60)
    ]
    docs += make_edge_case_documents()
    expected = brute_force.find_near_duplicates(docs, width, percent)
    assert (
        compute_components(spark, docs, JaccardSimilarity(width, percent)) == expected
    )


def test_keeps_one_document_per_component(spark):
    text = generate_text(1, 200)
    docs = [
        (3, text),
        (3, text),
        (4, replace_random_words(text, 1, 1)),
        (5, ""),
        (6, ""),
        (None, text),
    ]
    deduped_df = jaccard_join.drop_near_duplicates(to_dataframe(spark, docs))
    assert to_multiset(deduped_df, "doc_id") == dict.fromkeys(
        [(3,), (5,), (6,), (None,)], 1
    )
    corpora.assert_columns_preserved(deduped_df)


def test_union_find_handles_long_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(100), 100)
    edges = [*zip(path, path[1:]), *((999, n) for n in range(500, 600)), (700, 700)]
    roots = dict(union_find(spark.createDataFrame(edges, "a long, b long")).collect())
    assert roots == dict.fromkeys(range(1, 100), 0) | dict.fromkeys(
        [*range(501, 600), 999], 500
    )


def test_matches_brute_force_on_sample_corpus(spark, medium_dir):
    expected = brute_force.find_near_duplicates(
        corpora.read_documents(medium_dir), 3, 90
    )
    assert to_multiset(queries.jaccard_join(spark, medium_dir)) == expected


def test_low_overlap_texts_are_sketched_only_once(spark):
    n_sketched = spark.sparkContext.accumulator(0)

    class CountingSimilarity(JaccardSimilarity):
        def hashes(self, text):
            n_sketched.add(1)
            return super().hashes(text)

    docs = [(doc_id, generate_text(doc_id, 300)) for doc_id in range(40)]
    docs.append((40, replace_random_words(docs[0][1], 1, 2)))
    rows = jaccard_join.near_duplicate_components(
        to_dataframe(spark, docs), CountingSimilarity()
    ).collect()
    assert {row.doc_id: (row.n_shingles, row.component_id) for row in rows} == {
        doc_id: (len(JaccardSimilarity().shingles(text.encode())), doc_id % 40)
        for doc_id, text in docs
    }
    assert n_sketched.value < 1.5 * len(docs)
