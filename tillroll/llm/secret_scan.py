"""Secret detection and masking with a trigram index, using only built-in functions.

Each rule's regex is compiled to a Boolean query over trigrams. The postings for those trigrams are
intersected per document, and the regex runs only on documents that satisfy its query. A rule with
no required trigrams runs on every document.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    bit_or,
    broadcast,
    coalesce,
    col,
    concat,
    decode,
    encode,
    explode,
    greatest,
    length,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)
from pyspark.sql.types import StructType

from tillroll.llm import corpus
from tillroll.llm.expressions import bind, running_sum
from tillroll.llm.secret_rules import RULES, SecretRule
from tillroll.llm.trigram_query import MATCH_ALL, TrigramQuery, build_trigram_query
from tillroll.sources.tables import create_literal_df

_MASK_BITS = 63
# Prepended to each UTF-32 segment so the decoder never mistakes its first character for a BOM.
_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def build_trigram_index(docs: DataFrame) -> DataFrame:
    """Return a (``trigram``, ``row_key``) posting for each byte trigram of the lowercased text.

    A one-off scan streams the postings. Persist them to rescan with different rules.
    """
    texts = docs.select(
        corpus.row_key(), lower(corpus.text_or_empty()).cast("binary").alias("text")
    )
    starts = sequence(lit(1), greatest(length("text") - 2, lit(1)))
    exploded = texts.withColumn("start", explode(starts))
    trigram = F.hash(substring("text", col("start"), lit(3)))
    return exploded.select(trigram.alias("trigram"), "row_key")


def find_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, index: DataFrame | None = None
) -> DataFrame:
    """Return each row's ``doc_id`` and ``secrets``, sorted by start offset and then rule order.

    Secrets are the leftmost, non-overlapping full matches of each rule. Each has a ``start`` and
    an exclusive ``end`` in code points, a ``rule`` index and a ``kind``. ``index`` is an optional
    persisted result of ``build_trigram_index`` for the same documents.

    Null text is treated as empty, and text is never truncated. Each row is scanned independently,
    even if its id is null or duplicated. Empty input gives empty output. Other columns are ignored.
    """
    return _scan_documents(docs.select("doc_id", "text"), rules, index).select(
        "doc_id", "secrets"
    )


def mask_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, mask: str = "[REDACTED]"
) -> DataFrame:
    """Replace each contiguous run of secrets with ``mask``, keeping all rows, columns and nulls."""
    text = col("row.text")
    secrets = col("secrets")
    masked = when(F.size(secrets) > 0, _mask_spans(text, secrets, mask)).otherwise(text)
    rows = _scan_documents(docs, rules, None).select(
        col("row").withField("text", masked).alias("row")
    )
    return rows.select("row.*")


def _scan_documents(
    docs: DataFrame, rules: Sequence[SecretRule], index: DataFrame | None
) -> DataFrame:
    if not rules:
        raise ValueError("a scan needs at least one rule")
    queries = [build_trigram_query(rule.pattern) for rule in rules]
    rows = corpus.wrap_with_row_key(docs)
    if any(query != MATCH_ALL for query in queries):
        postings = build_trigram_index(docs) if index is None else index
        rows = rows.join(_find_candidates(postings, queries), "row_key", "left")

    def apply_rule(rule_idx: int) -> Column:
        spans = _find_match_spans(
            coalesce("row.text", lit("")), rules[rule_idx], rule_idx
        )
        if queries[rule_idx] != MATCH_ALL:
            spans = when(col("may_match")[rule_idx], spans)
        return coalesce(spans, array())

    # Use explode rather than a projection so downstream operators don't re-evaluate the regexes.
    secrets = sort_array(concat(*map(apply_rule, range(len(rules)))))
    return rows.withColumn("secrets", explode(array(secrets)))


def _find_candidates(postings: DataFrame, queries: Sequence[TrigramQuery]) -> DataFrame:
    """Return the rows that satisfy at least one query, with one flag per query in ``may_match``."""
    trigrams = sorted(set().union(*(query.trigrams() for query in queries)))
    bit_slots = {
        text: (i // _MASK_BITS, 1 << i % _MASK_BITS) for i, text in enumerate(trigrams)
    }
    terms = create_literal_df(
        postings.sparkSession,
        [(text.encode(), *slot) for text, slot in bit_slots.items()],
        StructType.fromDDL("text binary, word int, bit long"),
    )
    # Safe to broadcast for any number of rules: printable ASCII has fewer than a million trigrams.
    hits = postings.join(
        broadcast(terms.withColumn("trigram", F.hash("text"))), "trigram"
    )
    bitmasks = (
        bit_or(when(col("word") == word, col("bit")).otherwise(0)).alias(f"mask{word}")
        for word in sorted({word for word, _ in bit_slots.values()})
    )

    def to_predicate(query: str | TrigramQuery) -> Column:
        if isinstance(query, str):
            word, bit = bit_slots[query]
            return col(f"mask{word}").bitwiseAND(bit) != 0
        return reduce(
            operator.and_ if query.needs_all else operator.or_,
            map(to_predicate, query.parts),
        )

    flags = array(
        *(
            lit(False) if query == MATCH_ALL else to_predicate(query)
            for query in queries
        )
    )
    flagged = (
        hits.groupBy("row_key")
        .agg(*bitmasks)
        .select("row_key", flags.alias("may_match"))
    )
    return flagged.filter(array_contains("may_match", True))


def _find_match_spans(text: Column, rule: SecretRule, rule_idx: int) -> Column:
    """Return the spans matched by a rule, or null if its regex has no matches.

    Spark doesn't expose match offsets, so they are computed by summing match and gap lengths.
    """

    def get_lengths(segments: Column) -> Column:
        return transform(segments, lambda segment: length(segment))

    def build_span(end: Column, size: Column) -> Column:
        fields = {
            "start": end - size,
            "rule": lit(rule_idx),
            "end": end,
            "kind": lit(rule.kind),
        }
        return struct(*(value.alias(name) for name, value in fields.items()))

    def locate_matches(sizes: Column) -> Column:
        gaps = get_lengths(F.slice(split(text, rule.pattern), 1, F.size(sizes)))
        spans = zip_with(
            running_sum(zip_with(gaps, sizes, lambda x, y: x + y)), sizes, build_span
        )
        return bind(
            get_lengths(regexp_extract_all(text, lit(rule.pattern), rule.group)),
            lambda group_sizes: F.filter(
                spans, lambda _, i: group_sizes[i] >= rule.min_length
            ),
        )

    match_sizes = get_lengths(regexp_extract_all(text, lit(rule.pattern), 0))
    return bind(
        match_sizes, lambda sizes: when(F.size(sizes) > 0, locate_matches(sizes))
    )


def _mask_spans(text: Column, secrets: Column, mask: str) -> Column:
    """Mask spans by sorting starts and ends separately and keeping each end-to-next-start gap."""
    gap_starts = concat(array(lit(0)), sort_array(secrets.end))
    gap_ends = concat(secrets.start, array(length(text)))
    gaps = zip_with(
        gap_starts, gap_ends, lambda x, y: struct(x.alias("at"), (y - x).alias("chars"))
    )
    unmasked = F.filter(
        gaps, lambda gap, i: (gap.chars > 0) | (i == 0) | (i == F.size(secrets))
    )

    def extract_segments(utf32_bytes: Column) -> Column:
        def decode_segment(gap: Column) -> Column:
            content = substring(utf32_bytes, 4 * gap.at + 1, 4 * gap.chars)
            return decode(concat(lit(_BYTE_ORDER_MARK), content), "UTF-32")

        return transform(unmasked, decode_segment)

    return array_join(bind(encode(text, "UTF-32"), extract_segments), mask)
