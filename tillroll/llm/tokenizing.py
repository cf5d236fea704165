"""Encode text to token ids and decode it back, without a shuffle.

The tokenizer is loaded from a ``tokenizers`` file. That library's normalizer and pre-tokenizer
split the text into words, so Unicode handling matches it exactly. ``bpe`` then encodes each
distinct word once per block of texts. Ids are stored in the layout that training jobs memory-map:
little-endian unsigned 32-bit integers in one binary value per document.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tillroll.llm import corpus
from tillroll.llm.bpe import MergeTable, build_merge_table
from tillroll.llm.columnar import (
    to_binary_array,
    concat_text_bytes,
    to_list_array,
    chunk_by_weight,
    iter_text_blocks,
)

MAX_FILE_BYTES = 64 << 20
BLOCK_BYTES = 16 << 20
STEP_BYTES = 1 << 19

ENCODED_SCHEMA = "doc_id long, token_ids binary"
DECODED_SCHEMA = "doc_id long, token_ids binary, decoded string"


def encode_texts(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return each row's ``doc_id`` and ``token_ids``, with no extra tokens, truncation or padding.

    The file must define a byte-level BPE tokenizer, with or without an end-of-word suffix. Special
    token strings in the text are encoded as those tokens.

    Null text is treated as empty, and texts and words have no length limit. Every row is encoded,
    even if its id is null or duplicated. Empty input gives empty output. Other columns are ignored.
    """
    texts = docs.select(corpus.doc_id(), corpus.text_or_empty())
    return _apply_codec(texts, tokenizer_path, [Codec.encode], ENCODED_SCHEMA)


def decode_ids(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return each row's ``doc_id``, ``token_ids`` and ``decoded`` text, including special tokens.

    If the tokenizer has no decoder, tokens are joined with spaces. Null ``token_ids`` are treated
    as empty, and out-of-vocabulary ids are skipped.
    """
    ids = encoded.select(
        corpus.doc_id(), coalesce("token_ids", lit(b"")).alias("token_ids")
    )
    return _apply_codec(ids, tokenizer_path, [Codec.decode], DECODED_SCHEMA)


def round_trip(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Combine ``encode_texts`` and ``decode_ids`` in a single Python worker per task."""
    texts = docs.select(corpus.doc_id(), corpus.text_or_empty())
    return _apply_codec(
        texts, tokenizer_path, [Codec.encode, Codec.decode], DECODED_SCHEMA
    )


def _apply_codec(
    rows: DataFrame, tokenizer_path: str, steps: list[Callable], schema: str
) -> DataFrame:
    codec_args = rows.sparkSession.sparkContext.broadcast(
        read_tokenizer(tokenizer_path)
    )

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(**codec_args.value)
        for step in steps:
            batches = step(codec, batches)
        return batches

    return rows.mapInArrow(process_batches, schema)


def read_tokenizer(path: str) -> dict:
    """Load a tokenizer file and return ``Codec`` arguments as plain data that can be broadcast."""
    if Path(path).stat().st_size > MAX_FILE_BYTES:
        raise ValueError(f"{path} is larger than {MAX_FILE_BYTES} bytes")
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    if not _is_plain_byte_level_bpe(config):
        raise ValueError(f"{path} is no plain byte-level BPE tokenizer")

    model = config["model"]
    vocab = model["vocab"]
    alphabet = ByteLevel.alphabet()
    symbols = np.full((2, ord(max(alphabet)) + 1), -1)
    for char in alphabet:
        symbols[:, ord(char)] = (
            vocab[char],
            vocab[char + (model["end_of_word_suffix"] or "")],
        )
    specials = {token["content"]: token["id"] for token in config["added_tokens"]}
    id_to_token = {token_id: token for token, token_id in (vocab | specials).items()}
    merges = [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    ]
    minimal_config = {
        **config,
        "added_tokens": [],
        "model": {"type": "BPE", "vocab": {}, "merges": []},
    }
    return {
        "settings": json.dumps(minimal_config),
        "merges": tuple(build_merge_table(vocab, merges)),
        "symbols": symbols,
        "specials": specials,
        "tokens": pa.array(
            [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 2)]
        ),
    }


def _is_plain_byte_level_bpe(config: dict) -> bool:
    model = config["model"]
    added_tokens = config["added_tokens"]
    return (
        "merges" in model
        and '"ByteLevel"' in json.dumps(config["pre_tokenizer"])
        and not any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        )
        and not any(
            token[name]
            for token in added_tokens
            for name in ("single_word", "lstrip", "rstrip")
        )
        and not (
            config["normalizer"] and any(token["normalized"] for token in added_tokens)
        )
    )


class Codec:
    """A per-task tokenizer that encodes and decodes Arrow batches.

    ``symbols`` maps each character to its word-internal and end-of-word token ids. ``tokens`` maps
    each id to its string, with a trailing null entry for all unknown ids.
    """

    def __init__(
        self,
        settings: str,
        merges: tuple,
        symbols: np.ndarray,
        specials: dict,
        tokens: pa.Array,
    ) -> None:
        self.merges = MergeTable(*merges)
        self.symbols = symbols
        self.specials, self.tokens = specials, tokens
        tokenizer = Tokenizer.from_str(settings)
        self.normalize = (
            tokenizer.normalizer.normalize_str
            if tokenizer.normalizer is not None
            else str
        )
        self.split = tokenizer.pre_tokenizer.pre_tokenize_str
        self.decoder = tokenizer.decoder
        longest_first = sorted(map(re.escape, specials), key=len, reverse=True)
        self.special = re.compile(f"({'|'.join(longest_first) or '(?!)'})")
        self.drops_space = all(token.split() == [token] for token in specials) and all(
            self._words(space.join("ab..")) == list("ab..") for space in " \t\n\x0b\f\r"
        )

    def encode(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Replace the ``text`` column with ``token_ids``."""
        for block in iter_text_blocks(batches, BLOCK_BYTES):
            # Split on whitespace if it is only a delimiter: chunks repeat far more than full texts.
            texts = block["text"]
            unsplit = to_list_array(texts, np.arange(len(texts)))
            chunks = pc.ascii_split_whitespace(texts) if self.drops_space else unsplit
            ids = _encode_pieces(chunks, self._encode_chunks)
            values = ids.values.to_numpy().astype("<u4", copy=False)
            packed = to_binary_array(values, 4 * ids.value_lengths().to_numpy())
            yield block.drop_columns("text").append_column("token_ids", packed)

    def decode(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Decode ``token_ids`` and append the result as a ``decoded`` column."""
        for batch in batches:
            for start, end in chunk_by_weight(
                pc.binary_length(batch["token_ids"]).to_numpy(), STEP_BYTES
            ):
                block = batch.slice(start, end - start)
                yield block.append_column("decoded", self._decode(block["token_ids"]))

    def _decode(self, packed: pa.Array) -> pa.Array:
        data, offsets = concat_text_bytes(packed)
        flat_tokens = self.tokens.take(
            np.minimum(data[: offsets[-1]].view("<u4"), len(self.tokens) - 1)
        )
        valid_idx = np.flatnonzero(
            flat_tokens.is_valid().to_numpy(zero_copy_only=False)
        )
        tokens = to_list_array(
            flat_tokens.drop_null(), np.searchsorted(valid_idx, offsets[:-1] // 4)
        )
        if self.decoder is None:
            return pc.binary_join(tokens, " ")
        return pa.array(map(self.decoder.decode, tokens.to_pylist()), pa.string())

    def _words(self, text: str) -> list[str]:
        return [word for word, _ in self.split(self.normalize(text))]

    def _encode_chunks(self, chunks: list[str]) -> pa.ListArray:
        """Encode chunks, marking special tokens with a leading space, which no regular word has."""
        starts, words = [], []
        for chunk in chunks:
            starts.append(len(words))
            for i, part in enumerate(self.special.split(chunk)):
                words += [f" {part}"] if i % 2 else self._words(part)
        return _encode_pieces(
            to_list_array(pa.array(words, pa.string()), np.array(starts)),
            self._encode_words,
        )

    def _encode_words(self, words: list[str]) -> pa.ListArray:
        specials = {
            i: self.specials[word[1:]] for i, word in enumerate(words) if word[0] == " "
        }
        for word_idx in specials:
            words[word_idx] = " "
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)))
        code_points = np.frombuffer("".join(words).encode("utf-16-le"), "<u2")
        symbols = self.symbols[0][code_points]
        symbols[ends - 1] = self.symbols[1][code_points[ends - 1]]
        symbols[ends[list(specials)] - 1] = list(specials.values())
        tokens, starts = self.merges.encode(symbols, ends)
        return to_list_array(tokens.astype(np.uint32), starts)


def _encode_pieces(
    pieces: pa.ListArray, encode: Callable[[list[str]], pa.ListArray]
) -> pa.ListArray:
    """Convert lists of strings to lists of token ids, encoding each distinct string only once."""
    dict_array = pieces.values.dictionary_encode()
    ranges = chunk_by_weight(
        pc.binary_length(dict_array.dictionary).to_numpy(), STEP_BYTES
    )
    encoded = [
        encode(dict_array.dictionary[start:end].to_pylist()) for start, end in ranges
    ]
    ids = pa.concat_arrays([pa.array([], pa.list_(pa.uint32())), *encoded]).take(
        dict_array.indices
    )
    return pa.ListArray.from_arrays(ids.offsets.take(pieces.offsets), ids.values)
