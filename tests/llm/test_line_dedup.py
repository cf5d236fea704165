"""Tests for exact and near-duplicate line removal."""

import random
from collections import Counter
from string import ascii_letters

from tests.llm import brute_force, corpora
from tests.llm.corpora import (
    to_dataframe,
    to_multiset,
    replace_random_words,
    make_edge_case_documents,
    generate_text,
)
from tillroll.llm import line_dedup, queries
from tillroll.llm.line_dedup import LineSimilarity, dedup_lines, drop_repeated_lines


def test_keeps_first_line_per_component_and_all_blank_lines(spark):
    repeated_line = generate_text(1, 60)
    unique_line = generate_text(2, 60)
    docs = [
        (2, f"{repeated_line}!\n\n{unique_line}\nok\n"),
        (1, f"ok\n{repeated_line}\n\nok"),
        (3, None),
        (None, "ok"),
    ]
    actual = {
        row.doc_id: row[1:] for row in dedup_lines(to_dataframe(spark, docs)).collect()
    }
    assert actual == {
        1: (f"ok\n{repeated_line}\n", 4, [3]),
        2: (f"\n{unique_line}\n", 5, [0, 3]),
        3: (None, 0, []),
        None: ("ok", 1, []),
    }


def test_matches_brute_force_on_edge_cases_chains_and_outliers(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "TASK_MEMBERS", 4)
    original = generate_text(1, 50)
    chain_words = generate_text(2, 200).split()
    docs = [
        (
            n,
            f"{generate_text(n, 8)}\n{replace_random_words(original, n, n % 7)}\nShare this",
        )
        for n in range(10, 130)
    ]
    docs += [
        (200 + 7 * n % 40, " ".join(chain_words[3 * n : 3 * n + 60])) for n in range(40)
    ]
    docs += make_edge_case_documents()
    # Use many short LSH bands so that no similar pair is missed by chance.
    deduped_df = dedup_lines(
        to_dataframe(spark, docs), LineSimilarity(bands=16, rows=2)
    )
    assert to_multiset(deduped_df, "doc_id", "text") == brute_force.deduped_lines(docs)


def test_default_bands_detect_pairs_at_threshold_but_not_below(spark):
    rng, docs = random.Random(0), []
    for n in range(1000):
        line = "".join(rng.choices(ascii_letters, k=107))
        docs += [(n, line), (n + 1000, line[: 87 if n < 800 else 86])]
    empty_text_df = dedup_lines(to_dataframe(spark, docs)).filter("text = ''")
    duplicate_ids = {row.doc_id for row in empty_text_df.collect()}
    assert duplicate_ids <= set(range(1000, 1800))
    assert len(duplicate_ids) >= 0.97 * 800


def test_recall_does_not_degrade_for_lines_with_few_shingles(spark):
    rng, pairs = random.Random(0), []
    for _ in range(1000):
        # Each pair's shingle sets have a Jaccard similarity of exactly 0.8.
        for length in (12, 17, 22, 27, 32, 37, 42):
            line = "".join(rng.choices(ascii_letters, k=length))
            pairs.append((line, line[: -((length - 7) // 5)]))
        periodic_line = "".join(map(chr, rng.sample(range(0x4E00, 0x5E00), 4))) * 50
        pairs.append((f"{periodic_line}!", periodic_line))
    docs = [(n, "\n".join(pair)) for n, pair in enumerate(pairs)]
    rows = dedup_lines(to_dataframe(spark, docs)).collect()
    misses_by_length = Counter(
        len(pairs[row.doc_id][0]) for row in rows if row.removed_lines != [1]
    )
    assert len(rows) == len(pairs)
    assert max(misses_by_length.values(), default=0) <= 30, misses_by_length


def test_keeps_rare_line_that_precedes_frequent_near_duplicate(spark):
    footer = generate_text(1, 40)
    docs = [
        (0, f"{footer}!"),
        *((n, f"{footer}\n{n}\nHome\n{footer}") for n in range(1, 1500)),
    ]
    # Use the maximum signature length of 64 entries.
    deduped_df = dedup_lines(
        to_dataframe(spark, docs).repartition(5), LineSimilarity(bands=16, rows=4)
    )
    expected = {0: f"{footer}!", 1: "1\nHome"} | {n: str(n) for n in range(2, 1500)}
    assert to_multiset(deduped_df, "doc_id", "text") == Counter(expected.items())


def test_drops_documents_emptied_by_deduplication(spark):
    docs = [(1, "one\ntwo"), (2, "two\n\none"), (3, "two\nthree"), (4, ""), (5, None)]
    deduped_df = drop_repeated_lines(to_dataframe(spark, docs))
    assert set(to_multiset(deduped_df, "doc_id", "text")) == {
        (1, "one\ntwo"),
        (3, "three"),
        (4, ""),
        (5, None),
    }
    corpora.assert_columns_preserved(deduped_df)


def test_matches_brute_force_on_sample_corpus(spark, small_dir):
    expected = brute_force.deduped_lines(corpora.read_documents(small_dir))
    assert (
        to_multiset(queries.line_dedup(spark, small_dir), "doc_id", "text") == expected
    )
