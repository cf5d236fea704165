"""Tests that encoding and decoding match the ``tokenizers`` library."""

import os
import random
from collections import Counter
from hashlib import sha256
from itertools import product

import numpy as np
import pytest
from tokenizers import Tokenizer
from tokenizers.models import BPE

from tests.llm import corpora
from tests.llm.corpora import (
    to_dataframe,
    to_arrow_table,
    to_multiset,
    make_edge_case_documents,
    write_tables,
)
from tillroll.llm import queries, tokenizing
from tillroll.llm.bpe import build_merge_table

FRAGMENTS = [
    *"<|endoftext|> <|startoftext|> <|ENDOFTEXT|> <| 's 'LL ' ΟΔΟΣ İ ß ﬁ 12 ½ !!! </w> 한".split(),
    *"e\u0301\u0323 \t\n\r\x00\x1c\x85\u00a0\u2003\u200b\ufeff\u1112\u1161\U0001f600\U000e0001",
    "the",
    "Thing",
]


def make_tokenizer_edge_cases():
    rng = random.Random(0)
    random_docs = [
        (doc_id, "".join(rng.choices(FRAGMENTS, k=rng.randrange(30))))
        for doc_id in range(500)
    ]
    return random_docs + make_edge_case_documents()


def get_tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pack_token_ids(ids):
    return np.array(ids, "<u4").tobytes()


@pytest.mark.parametrize("seed", range(25))
def test_speculative_encoding_matches_reference_for_random_merges(seed):
    rng = random.Random(seed)
    vocab = {"a": 0, "b": 1}
    merges = []
    while len(merges) < 14:
        left, right = rng.choices(list(vocab), k=2)
        if left + right not in vocab and len(left + right) <= 6:
            merges.append((left, right))
            vocab[left + right] = len(vocab)
    words = [
        "".join(letters) for n in range(1, 10) for letters in product("ab", repeat=n)
    ]
    symbols = np.array([vocab[letter] for letter in "".join(words)])
    tokens, starts = build_merge_table(vocab, merges).encode(
        symbols, np.cumsum(list(map(len, words)))
    )
    reference_bpe = BPE(vocab, merges)
    expected = [[token.id for token in reference_bpe.tokenize(word)] for word in words]
    assert [
        word_tokens.tolist() for word_tokens in np.split(tokens, starts[1:])
    ] == expected


def test_token_pair_is_incompatible_only_if_merge_crosses_boundary():
    table = build_merge_table(
        {"a": 0, "b": 1, "c": 2, "bc": 3, "ab": 4}, [("b", "c"), ("a", "b")]
    )
    assert table.propose(np.arange(3), np.array([0]), np.array([3])).tolist() == [
        4,
        -1,
        2,
    ]
    is_compatible = table.compatible(np.array([4, 0, 0, 4]), np.array([2, 3, 1, 4]))
    assert is_compatible.tolist() == [False, True, False, True]


def test_token_ids_and_decoded_text_match_reference(
    spark, small_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(tokenizing, "BLOCK_BYTES", 50_000)
    monkeypatch.setattr(tokenizing, "STEP_BYTES", 20_000)
    reference_tokenizer = Tokenizer.from_file(
        get_tokenizer_path(queries.TOKENIZER_FILE)
    )

    def compute_expected_digests(text):
        ids = reference_tokenizer.encode(text or "", add_special_tokens=False).ids
        decoded = reference_tokenizer.decode(ids, skip_special_tokens=False)
        return (
            len(ids),
            sha256(pack_token_ids(ids)).hexdigest(),
            sha256(decoded.encode()).hexdigest(),
        )

    docs = make_tokenizer_edge_cases() + corpora.read_documents(small_dir)
    result_df = queries.bpe_round_trip(
        spark, write_tables(tmp_path, documents=to_arrow_table(docs))
    )
    assert to_multiset(result_df) == Counter(
        (doc_id, *compute_expected_digests(text)) for doc_id, text in docs
    )


def test_lossless_tokenizer_round_trips_text(spark):
    path = get_tokenizer_path("byte_bpe_50k.json")
    docs = make_tokenizer_edge_cases()
    reference_tokenizer = Tokenizer.from_file(path)
    result_df = tokenizing.decode_ids(
        tokenizing.encode_texts(to_dataframe(spark, docs), path), path
    )
    expected = Counter(
        (doc_id, pack_token_ids(reference_tokenizer.encode(text or "").ids), text or "")
        for doc_id, text in docs
    )
    assert to_multiset(result_df) == expected


def test_handles_blank_text_and_unknown_token_ids(spark):
    path = get_tokenizer_path(queries.TOKENIZER_FILE)
    blank_df = tokenizing.round_trip(to_dataframe(spark, [(1, None), (2, " ")]), path)
    assert set(to_multiset(blank_df)) == {(1, b"", ""), (2, b"", "")}
    token_ids_df = spark.createDataFrame(
        [(1, None), (2, pack_token_ids([0, 10**6, 1]))], ["doc_id", "token_ids"]
    )
    assert set(to_multiset(tokenizing.decode_ids(token_ids_df, path), "decoded")) == {
        ("",),
        ('! "',),
    }
