"""Document quality filtering with heuristic rules and a likelihood ratio, using only built-ins.

Unigrams and bigrams of words and punctuation are hashed into buckets. Two multinomials over the
buckets model the trusted documents and the raw corpus (as in Xie et al., 2023), and a document's
score is its mean log-likelihood ratio per n-gram.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    broadcast,
    col,
    concat,
    concat_ws,
    explode,
    from_json,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    pmod,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tillroll.llm import corpus
from tillroll.llm.expressions import bind

TOKEN_PATTERN = r"[\p{L}\p{M}\p{N}]+|[^\s\p{L}\p{M}\p{N}]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
# Fixed-point units per nat. Integer weights keep results independent of floating-point rounding.
WEIGHT_SCALE = 1000


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the quality filter.

    A score of 0 means a document is equally likely under the trusted and raw models. Most raw text
    is good, so good documents score near 0, and ``min_score`` requires clear evidence to drop one.
    """

    min_words: int = 20
    window_words: int = 8
    max_repeat_percent: int = 30
    min_score: float = -0.25


@dataclass(frozen=True)
class QualityModel:
    """Per-bucket log-likelihood ratios, scaled by ``WEIGHT_SCALE``."""

    weights: tuple[int, ...]

    def score(self, text: Column) -> Column:
        """Return the mean log-likelihood ratio per n-gram in nats, or 0 if there are no n-grams."""

        def mean_weight(weights: Column, buckets: Column) -> Column:
            total = aggregate(
                buckets, lit(0).cast("long"), lambda acc, idx: acc + weights[idx]
            )
            return total / greatest(size(buckets), lit(1)) / WEIGHT_SCALE

        lookup = from_json(lit(json.dumps(self.weights)), "array<int>")
        ngrams = _ngram_buckets(text, len(self.weights))
        return bind(
            lookup,
            lambda weights: bind(ngrams, lambda buckets: mean_weight(weights, buckets)),
        )


def fit_quality_model(
    docs: DataFrame,
    trusted: DataFrame,
    n_buckets: int = 1 << 15,
    smoothing: float = 10.0,
    max_trusted: int = 200_000,
) -> QualityModel:
    """Fit a model from the n-gram counts of all ``docs`` and of those with an id in ``trusted``.

    Trusted ids are hash-sampled down to at most ``max_trusted``. This bounds the broadcast size,
    and a single scan computes both counts without shuffling any text. ``smoothing`` is added to
    both the observed trusted count and the count expected from the raw corpus, so rare buckets
    get near-zero weights. If there is no trusted text, all weights are 0.
    """
    trusted_ids = trusted.select(corpus.doc_id()).dropna().distinct()
    sampled_ids = trusted_ids.orderBy(xxhash64("doc_id"), "doc_id").limit(max_trusted)
    labeled = docs.select(corpus.doc_id(), corpus.text_or_empty()).join(
        broadcast(sampled_ids.withColumn("trusted", lit(True))), "doc_id", "left"
    )
    ngrams = labeled.select("trusted", explode(_ngram_buckets(col("text"), n_buckets)))
    counts = ngrams.groupBy("col").agg(F.count("*"), F.count("trusted")).collect()

    trusted_fraction = sum(row[2] for row in counts) / max(
        sum(row[1] for row in counts), 1
    )
    weights = [0] * n_buckets
    for bucket, n_raw, n_trusted in counts:
        ratio = (n_trusted + smoothing) / (n_raw * trusted_fraction + smoothing)
        weights[bucket] = round(WEIGHT_SCALE * math.log(ratio))
    return QualityModel(tuple(weights))


def evaluate_quality(
    docs: DataFrame, model: QualityModel, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return ``doc_id``, five counts, ``base_failed``, ``kept`` and ``score``, without a shuffle.

    The counts are ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines that contain a
    word and duplicate an earlier line) and ``n_repeat_words`` (words covered by a repeated window).
    ``base_failed`` means too few words or too many repeated words. A document is ``kept`` if it
    passes the base rules and meets the minimum score; values exactly at a threshold pass.

    Null text has no words and fails. Text is never truncated, and each row is evaluated on its own,
    even if its id is null or duplicated. Empty input gives empty output. Other columns are ignored.
    """
    text = corpus.text_or_empty()
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(corpus.WORD_PATTERN))

    def compute_metrics(words: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_dup_lines": bind(lines, _count_duplicates),
            "n_repeat_words": _count_repeated_words(words, rules.window_words),
        }
        fields = (count.cast("long").alias(name) for name, count in counts.items())
        return struct(*fields, model.score(text).alias("score"))

    metrics = docs.select(
        corpus.doc_id(), inline(array(bind(corpus.words(text), compute_metrics)))
    )
    base_failed = _fails_base_rules(col("n_words"), col("n_repeat_words"), rules)
    passes_filter = ~base_failed & (col("score") >= rules.min_score)
    return metrics.select(
        *metrics.columns[:-1],
        base_failed.alias("base_failed"),
        passes_filter.alias("kept"),
        "score",
    )


def drop_low_quality(
    docs: DataFrame, model: QualityModel, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that ``evaluate_quality`` marks as ``kept``, preserving all columns."""

    def fails_rules(words: Column) -> Column:
        return _fails_base_rules(
            size(words), _count_repeated_words(words, rules.window_words), rules
        )

    text = corpus.text_or_empty()
    return docs.filter(
        ~bind(corpus.words(text), fails_rules) & (model.score(text) >= rules.min_score)
    )


def _fails_base_rules(
    n_words: Column, n_repeat_words: Column, rules: QualityRules
) -> Column:
    is_repetitive = 100 * n_repeat_words.cast(
        "long"
    ) > rules.max_repeat_percent * n_words.cast("long")
    return (n_words < rules.min_words) | is_repetitive


def _ngram_buckets(text: Column, n_buckets: int) -> Column:
    """Hash each unigram and bigram to a bucket. The last token is paired with end-of-text."""

    def hash_ngrams(tokens: Column) -> Column:
        def to_bucket(*ngram: Column) -> Column:
            return pmod(F.hash(lit(len(ngram)), *ngram), lit(n_buckets))

        unigrams = transform(tokens, lambda token: to_bucket(token))
        bigrams = transform(
            tokens, lambda token, i: to_bucket(token, get(tokens, i + 1))
        )
        return concat(unigrams, bigrams)

    return bind(regexp_extract_all(text, lit(TOKEN_PATTERN), 0), hash_ngrams)


def _count_duplicates(values: Column) -> Column:
    return size(values) - size(array_distinct(values))


def _count_repeated_words(words: Column, width: int) -> Column:
    """Count the words covered by any ``width``-word window that occurs more than once."""

    def build_window(start: Column) -> Column:
        return concat_ws(" ", *(words[start + offset] for offset in range(width)))

    def find_repeated_starts(sorted_windows: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry.words.isin(
                get(sorted_windows, i - 1).words, get(sorted_windows, i + 1).words
            )

        return sort_array(F.filter(sorted_windows, is_duplicate).start)

    def count_covered_words(starts: Column) -> Column:
        gaps = transform(
            starts, lambda pos, i: least(get(starts, i + 1) - pos, lit(width))
        )
        return aggregate(gaps, lit(0), lambda acc, gap: acc + gap)

    def count_repeated(windows: Column) -> Column:
        indexed = transform(
            windows, lambda x, i: struct(x.alias("words"), i.alias("start"))
        )
        n_covered = bind(
            bind(sort_array(indexed), find_repeated_starts), count_covered_words
        )
        return when(_count_duplicates(windows) > 0, n_covered).otherwise(0)

    windows = transform(sequence(lit(0), size(words) - width), build_window)
    return when(size(words) > width, bind(windows, count_repeated)).otherwise(0)
