"""Tests for best-fit sequence packing with conflict constraints."""

import random
from collections import Counter, defaultdict
from itertools import accumulate

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import avg, col, when

from tests.llm import brute_force
from tests.llm.corpora import (
    to_dataframe,
    to_arrow_table,
    to_multiset,
    make_edge_case_documents,
    generate_text,
    write_tables,
)
from tillroll.llm import packing, queries
from tillroll.llm.packing import pack_best_fit, pack_documents

CONFLICT_BITS = st.sampled_from([0, 1, 2, 4])


@settings(deadline=None, database=None)
@given(
    st.lists(st.tuples(st.integers(1, 20), CONFLICT_BITS, CONFLICT_BITS), max_size=60),
    st.integers(1, 3),
)
def test_assigns_each_item_to_tightest_compatible_bin(items, max_per_source):
    bins, expected = [], []
    for size, source, cluster in items:
        candidates = [
            (-sum(sizes), bin_index)
            for bin_index, (sizes, sources, clusters) in enumerate(
                zip(*bin_items) for bin_items in bins
            )
            if sum(sizes) + size <= 20
            and not (source and sources.count(source) == max_per_source)
            and not (cluster and cluster in clusters)
        ]
        negated_load, bin_index = min(candidates, default=(0, len(bins)))
        bins += [[]] if bin_index == len(bins) else []
        bins[bin_index].append((size, source, cluster))
        expected.append((bin_index, -negated_load))
    assert pack_best_fit(items, 20, max_per_source) == expected


def test_packs_every_word_exactly_once_without_conflicts(spark, monkeypatch):
    monkeypatch.setattr(packing, "SHARD_PIECES", 300)
    monkeypatch.setattr(packing, "COPIES_AT_ONCE", 4)
    normal_docs = [(n, f" {generate_text(n, n % 150)}\n") for n in range(300)]
    docs = (
        normal_docs
        + [(n, "The same  words") for n in range(300, 400)]
        + make_edge_case_documents()
    )
    docs += [(400, "the same words")] * 9
    packed_rows = pack_documents(to_dataframe(spark, docs), capacity=64).collect()

    word_counts = Counter(
        (row.doc_id, word)
        for row in packed_rows
        for word in brute_force.words(row.text)
    )
    assert word_counts == Counter(
        (doc_id, word) for doc_id, text in docs for word in brute_force.words(text)
    )
    texts = defaultdict(str)
    sequences = defaultdict(list)
    for row in sorted(packed_rows, key=lambda row: row.piece):
        assert row.n_words == len(brute_force.words(row.text))
        texts[row.doc_id] += row.text
        sequences[row.sequence_id].append(row)
    assert all(texts[doc_id] == text for doc_id, text in normal_docs)
    assert len(sequences.pop(None)) == sum(
        not brute_force.words(text) for _, text in docs
    )

    for rows in sequences.values():
        rows.sort(key=lambda row: row.offset)
        end_offsets = list(accumulate(row.n_words for row in rows))
        assert [row.offset for row in rows] == [0, *end_offsets[:-1]]
        assert {row.sequence_words for row in rows} == {
            end_offsets[-1]
        } and end_offsets[-1] <= 64
        assert (
            max(Counter(row.source for row in rows if row.source).values(), default=0)
            <= 2
        )
        assert sum("same" in row.text for row in rows) <= 1

    random.Random(0).shuffle(docs)
    assert to_multiset(
        pack_documents(to_dataframe(spark, docs), capacity=64)
    ) == Counter(map(tuple, packed_rows))


def test_merges_partially_filled_sequences_across_shards(spark, monkeypatch):
    monkeypatch.setattr(packing, "SHARD_PIECES", 12)
    docs = to_dataframe(spark, [(n, generate_text(n, 32)) for n in range(100)])
    packed_rows = pack_documents(docs, capacity=64).collect()
    assert sorted(row.doc_id for row in packed_rows) == list(range(100))
    assert len({row.sequence_id for row in packed_rows}) == 50
    assert {row.sequence_words for row in packed_rows} == {64}


def test_separates_documents_in_same_cluster_unless_null(spark):
    docs = to_dataframe(spark, [(n, "same") for n in range(6)])
    docs = docs.withColumn("words", when(col("doc_id") < 3, 7))
    packed_df = pack_documents(docs, source="lang", cluster="words")
    assert (
        len(to_multiset(packed_df.filter("doc_id < 3"), "sequence_id"))
        == len(to_multiset(packed_df, "sequence_id"))
        == 3
    )


def test_near_duplicates_never_share_a_sequence_regardless_of_id(spark, tmp_path):
    text = generate_text(1, 100)
    near_duplicates = [
        (1, text),
        (1, text),
        (1, f"{text} a"),
        (2, f"{text} b"),
        (None, f"{text} c"),
    ]
    near_duplicates += [(3, text.upper())]
    docs = [*near_duplicates, (2, generate_text(2, 100)), (4, ""), (None, "")]
    packed_rows = queries.best_fit_packing(
        spark, write_tables(tmp_path, documents=to_arrow_table(docs))
    ).collect()
    assert Counter((row.doc_id, row.text) for row in packed_rows) == Counter(docs)
    sequence_ids = {
        row.sequence_id
        for row in packed_rows
        if (row.doc_id, row.text) in near_duplicates
    }
    assert len(sequence_ids) == len(near_duplicates)
    assert {row.sequence_id for row in packed_rows} == sequence_ids | {None}


def test_packs_sample_corpus_with_little_padding(spark, medium_dir):
    sequences_df = (
        queries.best_fit_packing(spark, medium_dir)
        .groupBy("sequence_id")
        .sum("n_words")
    )
    assert sequences_df.agg(avg("sum(n_words)")).first()[0] > 0.98 * 2048


def test_word_counts_match_with_and_without_cluster_column(spark):
    texts = ["a", "b c", "", None, " \t\n", "\x0bx\x0c\x1cy\r", "né\u00a0e \x00", "z"]
    docs = to_dataframe(spark, list(enumerate(texts)))
    for cluster_col in (None, "doc_id"):
        packed_rows = (
            pack_documents(docs, cluster=cluster_col).orderBy("doc_id").collect()
        )
        assert [row.n_words for row in packed_rows] == [1, 2, 0, 0, 0, 2, 2, 1]
