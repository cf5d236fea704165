"""Detect license notices using a positional index of their rarest words.

The first pass computes the document frequency of each template word. Templates are then indexed by
their required word with the highest inverse document frequency (IDF), and a second pass looks up
each document's words in that index. For each candidate template, the positions of a key phrase's
rarest words are intersected at their relative offsets, and the results are verified word for word.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillroll.llm import corpus
from tillroll.llm.license_templates import TEMPLATES, LicenseTemplate

# The index is shipped to every task, so limit the total number of template words per scan.
MAX_TEMPLATE_WORDS = 500_000
N_RARE_WORDS = 3

RESULT_SCHEMA = (
    "doc_id long, n_words long, "
    "matches array<struct<start: long, end: long, template: string, label: string, score: double>>"
)

# Words are runs of digits, letters and non-ASCII bytes; ASCII letters are lowercased.
_WORD_BYTES = re.sub(rb"[^0-9a-z\x80-\xff]", b" ", bytes(range(256)).lower())


class KeyPhrase(NamedTuple):
    """A key phrase, its offset in the template, and its rarest words' offsets in the phrase."""

    words: list[bytes]
    offset: int
    rare: list[int]


class IndexedTemplate(NamedTuple):
    """A template with its words, their IDF weights, and its key phrases sorted rarest first."""

    template: LicenseTemplate
    words: list[bytes]
    weights: list[float]
    phrases: list[KeyPhrase]


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_score: float = 0.6,
    tolerance: int = 4,
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and all license ``matches``, in text order, for each row.

    A template matches when all its key phrases occur within ``tolerance`` words of their expected
    positions, and the words found within that tolerance make up at least ``min_score`` of its total
    IDF. A match spans its key phrases, from zero-based word index ``start`` to ``end`` (exclusive).

    Null text is treated as empty, and long texts are never truncated. Every row is scanned and
    counts toward the IDF, even with a null or duplicate id. Matches with the same start are all
    returned. Empty input gives empty output, and other columns are ignored.
    """
    template_words = [
        word for template in templates for word in _words(template.text.encode())
    ]
    if len(template_words) > MAX_TEMPLATE_WORDS:
        raise ValueError(
            f"scan for at most {MAX_TEMPLATE_WORDS} words of templates at a time"
        )
    texts = docs.select(corpus.doc_id(), corpus.text_bytes())
    idf = _compute_idf(texts, frozenset(template_words))
    index = defaultdict(list)
    for entry in (_index_template(template, idf) for template in templates):
        anchor = entry.phrases[0]
        index[anchor.words[anchor.rare[0]]].append(entry)
    rare_words = frozenset(index)
    schema = to_arrow_schema(StructType.fromDDL(RESULT_SCHEMA))

    def scan_document(text: bytes) -> tuple[int, list[tuple]]:
        words, positions = _words(text), defaultdict(list)
        entries = [
            entry for word in rare_words.intersection(words) for entry in index[word]
        ]
        for position, word in enumerate(words if entries else ()):
            if word in idf:
                positions[word].append(position)
        candidates = (
            match
            for entry in entries
            for match in _align_template(entry, words, positions, tolerance)
        )
        return len(words), sorted(
            match for match in candidates if match[-1] >= min_score
        )

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            n_words, matches = zip(
                *(scan_document(text.as_py()) for text in batch["text"])
            )
            yield pa.record_batch([batch["doc_id"], n_words, matches], schema=schema)

    return texts.mapInArrow(scan_batches, RESULT_SCHEMA)


def _words(text: bytes) -> list[bytes]:
    return text.translate(_WORD_BYTES).split()


def _compute_idf(texts: DataFrame, vocabulary: frozenset[bytes]) -> dict[bytes, float]:
    """Compute smoothed IDF over all documents. The empty word is a sentinel for the total count."""

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter({b"": 0})
        for batch in batches:
            counts[b""] += len(batch)
            for text in batch["text"]:
                counts.update(vocabulary.intersection(_words(text.as_py())))
        yield pa.record_batch({"word": list(counts), "n": list(counts.values())})

    partial_counts = texts.select("text").mapInArrow(
        count_doc_freqs, "word binary, n long"
    )
    totals = partial_counts.groupBy("word").agg(F.sum("n")).collect()
    counts = Counter({bytes(word): n for word, n in totals})
    return {
        word: 1 + math.log((1 + counts[b""]) / (1 + counts[word]))
        for word in vocabulary
    }


def _index_template(
    template: LicenseTemplate, idf: Mapping[bytes, float]
) -> IndexedTemplate:
    words, phrases = [], []
    for i, part in enumerate(re.split(r"\[(.*?)\]", template.text, flags=re.DOTALL)):
        part_words = _words(part.encode())
        if i % 2 and part_words:
            by_rarity = sorted(
                (-idf[word], offset) for offset, word in enumerate(part_words)
            )
            phrases.append(
                KeyPhrase(
                    part_words,
                    len(words),
                    [offset for _, offset in by_rarity[:N_RARE_WORDS]],
                )
            )
        words += part_words
    if not phrases:
        raise ValueError(f"the template {template.name!r} has no key phrase")
    phrases.sort(key=lambda phrase: -idf[phrase.words[phrase.rare[0]]])
    return IndexedTemplate(template, words, [idf[word] for word in words], phrases)


def _find_phrase_starts(
    phrase: KeyPhrase, words: list[bytes], positions: Mapping
) -> list[int]:
    postings = (
        {pos - offset for pos in positions[phrase.words[offset]]}
        for offset in phrase.rare
    )
    starts = sorted(start for start in set.intersection(*postings) if start >= 0)
    return [
        start
        for start in starts
        if words[start : start + len(phrase.words)] == phrase.words
    ]


def _find_nearby_position(
    positions: list[int], expected: int, tolerance: int
) -> int | None:
    """Return the first of the sorted positions within ``tolerance`` of ``expected``, or None."""
    i = bisect_left(positions, expected - tolerance)
    return (
        positions[i]
        if i < len(positions) and positions[i] <= expected + tolerance
        else None
    )


def _align_template(
    entry: IndexedTemplate, words: list[bytes], positions: Mapping, tolerance: int
) -> Iterator[tuple]:
    """Yield a scored match for each occurrence of the rarest key phrase where the others align."""
    anchor, *others = entry.phrases
    anchor_starts, *other_starts = (
        _find_phrase_starts(phrase, words, positions) for phrase in entry.phrases
    )
    for anchor_start in anchor_starts:
        origin = anchor_start - anchor.offset
        starts = [anchor_start]
        starts += (
            _find_nearby_position(hits, origin + phrase.offset, tolerance)
            for phrase, hits in zip(others, other_starts)
        )
        if None in starts:
            continue
        matched_weight = sum(
            weight
            for expected, (word, weight) in enumerate(
                zip(entry.words, entry.weights), origin
            )
            if _find_nearby_position(positions[word], expected, tolerance) is not None
        )
        end = max(
            start + len(phrase.words) for start, phrase in zip(starts, entry.phrases)
        )
        name, label, _ = entry.template
        yield min(starts), end, name, label, matched_weight / sum(entry.weights)
