"""Brute-force reference implementations of the corpus operators."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Sequence
from hashlib import sha256
from itertools import combinations, groupby
from string import ascii_lowercase, ascii_uppercase

from tests.llm.corpora import Document

ASCII_LOWERCASE_TABLE = str.maketrans(ascii_uppercase, ascii_lowercase)


def words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def dedup_passages(docs: Sequence[Document], length: int = 50) -> Counter:
    """Return each document's ID, byte count, removed byte and span counts, and output digest."""
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in docs]
    first_doc_ids = {}
    for doc_id, data in sorted(doc for doc in encoded_docs if doc[0] is not None):
        for offset in range(len(data) - length + 1):
            first_doc_ids.setdefault(data[offset : offset + length], doc_id)

    def dedup_document(doc_id: int | None, data: bytes) -> tuple:
        duplicate_mask = bytearray(len(data))
        for offset in range(len(data) - length + 1):
            if (
                doc_id is not None
                and first_doc_ids[data[offset : offset + length]] < doc_id
            ):
                duplicate_mask[offset : offset + length] = b"\1" * length
        deduped = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        n_spans = sum(is_duplicate for is_duplicate, _ in groupby(duplicate_mask))
        return (
            doc_id,
            len(data),
            sum(duplicate_mask),
            n_spans,
            sha256(deduped).hexdigest(),
        )

    return Counter(dedup_document(*doc) for doc in encoded_docs)


def find_connected_components(sets: Sequence[set], percent: int) -> list[int]:
    """Label each set with the lowest index in its component of the Jaccard similarity graph."""
    roots = list(range(len(sets)))
    for (i, left), (j, right) in combinations(enumerate(sets), 2):
        sizes = len(left), len(right)
        if left and roots[i] != roots[j] and 100 * min(sizes) >= percent * max(sizes):
            intersection_size = len(left & right)
            if 100 * intersection_size >= percent * (sum(sizes) - intersection_size):
                min_root, max_root = sorted((roots[i], roots[j]))
                roots = [min_root if root == max_root else root for root in roots]
    return roots


def find_near_duplicates(docs: Sequence[Document], width: int, percent: int) -> Counter:
    """Return each document's ID, shingle count and component ID."""

    def get_shingles(text: str | None) -> set[str]:
        tokens = words((text or "").translate(ASCII_LOWERCASE_TABLE))
        starts = range(max(len(tokens) - width + 1, bool(tokens)))
        return {" ".join(tokens[start : start + width]) for start in starts}

    docs_with_id = sorted(
        (doc for doc in docs if doc[0] is not None), key=lambda doc: doc[0]
    )
    shingle_sets = [get_shingles(text) for _, text in docs_with_id]
    rows = zip(
        docs_with_id, shingle_sets, find_connected_components(shingle_sets, percent)
    )
    clustered = Counter(
        (doc[0], len(shingles), docs_with_id[root][0]) for doc, shingles, root in rows
    )
    return clustered + Counter(
        (None, len(get_shingles(text)), None) for doc_id, text in docs if doc_id is None
    )


def deduped_lines(
    docs: Sequence[Document], width: int = 8, percent: int = 80
) -> Counter:
    """Return each document's ID and its text after line deduplication."""
    first_occurrence = {}
    for doc in sorted(doc for doc in docs if None not in doc):
        for line_no, line in enumerate(doc[1].split("\n")):
            first_occurrence.setdefault(line, (doc, line_no))
    lines = [line for line in first_occurrence if words(line)]
    shingle_sets = [
        {line[i : i + width] for i in range(max(len(line) - width + 1, 1))}
        for line in lines
    ]
    retained = {
        first_occurrence[lines[root]]
        for root in find_connected_components(shingle_sets, percent)
    }

    def dedup_text(doc: Document) -> str:
        indexed_lines = enumerate(doc[1].split("\n"))
        return "\n".join(
            line
            for line_no, line in indexed_lines
            if (doc, line_no) in retained or not words(line)
        )

    return Counter(doc if None in doc else (doc[0], dedup_text(doc)) for doc in docs)


def compute_quality_metrics(text: str | None) -> tuple:
    """Count words, word characters, symbols, repeated lines and repeated words; flag failures."""
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[i : i + 8]) for i in range(len(tokens) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + j
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for j in range(8)
    }
    return (
        len(tokens),
        sum(map(len, tokens)),
        sum(char in "#*$%&|<>" for char in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(tokens) < 20 or 100 * len(repeated_positions) > 30 * len(tokens),
    )


def find_license_names(text: str | None) -> tuple:
    """Return the word count, license name match count, first and last positions, and labels."""
    tokens = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
        (text or "").translate(ASCII_LOWERCASE_TABLE),
    )
    license_names = {
        "mit": "mit license",
        "apache": "apache license",
        "gpl": "general public license",
    }
    matches = {
        start: label
        for label, phrase in zip(license_names, map(str.split, license_names.values()))
        for start in range(len(tokens))
        if tokens[start : start + len(phrase)] == phrase
    }
    labels = ",".join(sorted(set(matches.values())))
    return (
        len(tokens),
        len(matches),
        min(matches, default=None),
        max(matches, default=None),
        labels,
    )


def find_base_secrets(text: str | None) -> tuple:
    """Return match counts for the three base secret types and a digest of the matched spans."""
    assignment_regex = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    rules = {
        "assign": (re.compile(assignment_regex, re.ASCII | re.IGNORECASE), 2, 6),
        "access": (re.compile("AKIA[A-Z0-9]+"), 0, 20),
        "hex": (re.compile("[0-9a-f]+"), 0, 24),
    }
    spans = sorted(
        (match.start(), rule_index, match.end(), kind)
        for rule_index, (kind, (pattern, group, min_length)) in enumerate(rules.items())
        for match in pattern.finditer(text or "")
        if len(match[group]) >= min_length
    )
    serialized_spans = ",".join(
        f"{kind}:{start}:{end}" for start, _, end, kind in spans
    )
    counts = Counter(span[-1] for span in spans)
    return (
        *(counts[kind] for kind in rules),
        sha256(serialized_spans.encode()).hexdigest(),
    )
