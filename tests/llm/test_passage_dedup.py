"""Tests for suffix sorting and cross-document passage deduplication."""

import random
from bisect import bisect_left

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.corpora import (
    to_dataframe,
    to_multiset,
    replace_random_words,
    make_edge_case_documents,
    generate_text,
    read_documents,
)
from tillroll.llm import fingerprints, passage_dedup, queries
from tillroll.llm.passage_dedup import remove_repeated_passages
from tillroll.llm.suffix_sort import compute_suffix_ranks


def compute_dedup_digests(spark, docs, min_bytes):
    deduped_df = remove_repeated_passages(to_dataframe(spark, docs), min_bytes)
    digest_exprs = (
        "n_bytes - length(kept) AS lost",
        "size(spans) AS runs",
        "sha2(kept, 256) AS rest",
    )
    return to_multiset(deduped_df.selectExpr("doc_id", "n_bytes", *digest_exprs))


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from([b"\0", b"\xff", b"ab", b"a" * 17, b"abab" * 6]), max_size=40
    ),
    st.integers(1, 60),
)
def test_suffix_ranks_match_naive_sort(parts, depth):
    text = b"".join(parts) + b"z" * (depth + 1)
    n = len(text) - depth + 1
    suffixes = [
        (offset >= n // 2, text[offset : offset + depth]) for offset in range(n)
    ]
    data = np.frombuffer(text + bytes(8), np.uint8)
    sizes = np.array([n // 2, n - n // 2])
    sorted_suffixes = sorted(suffixes)
    expected = [bisect_left(sorted_suffixes, suffix) for suffix in suffixes]
    assert compute_suffix_ranks(data, np.arange(n), sizes, depth).tolist() == expected


def test_removes_passages_of_min_length_from_later_documents_only(spark):
    docs = [
        (2, "..abcde..bcde..cdefg"),
        (1, "abcdefg abcde"),
        (3, "fg ab"),
        (4, "efg.."),
    ]
    rows = remove_repeated_passages(to_dataframe(spark, docs), min_bytes=5).collect()
    assert {row.doc_id: (row.spans, bytes(row.kept)) for row in rows} == {
        1: ([], b"abcdefg abcde"),
        2: ([(2, 7), (15, 20)], b"....bcde.."),
        3: ([(0, 5)], b""),
        4: ([], b"efg.."),
    }


@pytest.mark.parametrize("crowded", [False, True], ids=["ordinary", "crowded"])
def test_handles_edge_cases_duplicates_and_frequent_passages(
    spark, monkeypatch, crowded
):
    if crowded:
        monkeypatch.setattr(fingerprints, "LOCAL_CROWD", 3)
        monkeypatch.setattr(passage_dedup, "STEP_WINDOWS", 5000)
        for module in (fingerprints, passage_dedup):
            monkeypatch.setattr(module, "CROWD", 5)
            monkeypatch.setattr(module, "BLOCK_BYTES", 4000)
    shared_passage = generate_text(1, 25)
    original = generate_text(2, 150)
    docs = [
        (
            n,
            f"{generate_text(n, 9)} {shared_passage[n % 40 :]} {generate_text(n + 500, 9)}",
        )
        for n in range(10, 130)
    ]
    docs += [
        (n, replace_random_words(original, n, n % 4)) for n in range(200, 230)
    ] + make_edge_case_documents()
    random.Random(0).shuffle(docs)
    assert compute_dedup_digests(spark, docs, 50) == brute_force.dedup_passages(docs)


@pytest.mark.parametrize("length", [1, 9, 17])
def test_matches_brute_force_across_min_lengths_on_binary_alphabet(spark, length):
    rng = random.Random(length)
    docs = [(n, "".join(rng.choices("ab", k=rng.randrange(300)))) for n in range(60)]
    assert compute_dedup_digests(spark, docs, length) == brute_force.dedup_passages(
        docs, length
    )


def test_matches_brute_force_on_sample_corpus(spark, small_dir):
    expected = brute_force.dedup_passages(read_documents(small_dir))
    assert to_multiset(queries.passage_dedup(spark, small_dir)) == expected
