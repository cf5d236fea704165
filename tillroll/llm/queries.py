"""Queries that run each corpus operator with production settings on a full table in a directory."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat_ws,
    expr,
    length,
    lit,
    sha2,
    size,
    sort_array,
    transform,
)
from pyspark.sql.types import StructType

from tillroll.llm import license_templates, secret_rules
from tillroll.llm.corpus import read_corpus
from tillroll.llm.jaccard_join import near_duplicate_components
from tillroll.llm.license_scan import scan_licenses
from tillroll.llm.line_dedup import dedup_lines
from tillroll.llm.packing import pack_documents
from tillroll.llm.parity_sketch import JaccardSimilarity
from tillroll.llm.passage_dedup import remove_repeated_passages
from tillroll.llm.quality import fit_quality_model, evaluate_quality
from tillroll.llm.secret_scan import find_secrets
from tillroll.llm.tokenizing import round_trip
from tillroll.llm.top_k import quantize, top_k_search
from tillroll.llm.url_filter import ALLOW, BLOCK, apply_url_rules
from tillroll.sources.tables import create_literal_df

URL_RULES = (
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
)
TOKENIZER_FILE = "word_bpe_49k.json"
QUERY_EVERY = 100


def passage_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents; return counts and a hash of the rest."""
    return remove_repeated_passages(read_corpus(spark, sf_dir), min_bytes=50).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        _array_size(col("spans")).alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def jaccard_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using 3-word shingles and a Jaccard threshold of 0.9."""
    components = near_duplicate_components(
        read_corpus(spark, sf_dir), JaccardSimilarity(words=3, percent=90)
    )
    return components.select("doc_id", "n_shingles", "component_id")


def url_filter(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each page's host, path, applied rule and verdict. Unmatched pages are allowed."""
    schema = StructType.fromDDL("host string, path string, verdict string")
    return apply_url_rules(
        read_corpus(spark, sf_dir, "pages"), create_literal_df(spark, URL_RULES, schema)
    )


def license_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's license family name positions, license labels and best score."""
    template_names = [template.name for template in license_templates.NAME_TEMPLATES]
    matches = col("matches")
    base_matches = F.filter(matches, lambda match: match.template.isin(template_names))

    def format_labels(license_matches: Column) -> Column:
        return array_join(sort_array(array_distinct(license_matches.label)), ",")

    return scan_licenses(read_corpus(spark, sf_dir)).select(
        "doc_id",
        "n_words",
        _array_size(base_matches).alias("n_base"),
        array_min(base_matches.start).alias("first_word"),
        array_max(base_matches.start).alias("last_word"),
        format_labels(base_matches).alias("base_labels"),
        format_labels(matches).alias("labels"),
        coalesce(array_max(matches.score), lit(0.0)).alias("score"),
    )


def line_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates of earlier lines from each document's text."""
    deduped = dedup_lines(read_corpus(spark, sf_dir))
    return deduped.withColumn("n_removed", _array_size(col("removed_lines")))


def get_trusted_doc_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ids of documents labeled as good quality and not labeled as toxic."""
    labels = read_corpus(spark, sf_dir, "labels")
    return labels.filter("quality = 1 AND toxic IS DISTINCT FROM 1").select("doc_id")


def quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality metrics, similarity to trusted text and filter result."""
    docs = read_corpus(spark, sf_dir)
    return evaluate_quality(
        docs, fit_quality_model(docs, get_trusted_doc_ids(spark, sf_dir))
    )


def exact_top_k(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the top 10 neighbors of every 100th embedding by integer inner product."""
    embeddings = read_corpus(spark, sf_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantize(col("embedding")).alias("vector"))
    return top_k_search(vectors, vectors.filter(col("vec_id") % QUERY_EVERY == 0), k=10)


def secret_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List each document's secrets as kind:start:end, with counts and a hash for the base kinds."""
    base_kinds = [rule.kind for rule in secret_rules.BASE_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret.kind.isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        spans = transform(
            secrets, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(spans, ",")

    return find_secrets(read_corpus(spark, sf_dir)).select(
        "doc_id",
        *(_array_size(filter_by_kind(kind)).alias(f"n_{kind}") for kind in base_kinds),
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def bpe_round_trip(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and hashes of its token ids and decoded text."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return round_trip(read_corpus(spark, sf_dir), path).select(
        "doc_id",
        expr("length(token_ids) DIV 4").alias("n_tokens"),
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def best_fit_packing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack document chunks into sequences of at most 2,048 words and return their positions.

    Near duplicates (5-word shingles, Jaccard threshold of 0.8) never share a sequence.
    """
    return pack_documents(
        read_corpus(spark, sf_dir), cluster=JaccardSimilarity(words=5, percent=80)
    )


def _array_size(array_col: Column) -> Column:
    return size(array_col).cast("long")


QUERIES = (
    passage_dedup,
    jaccard_join,
    url_filter,
    license_scan,
    line_dedup,
    quality_rules,
    exact_top_k,
    secret_scan,
    bpe_round_trip,
    best_fit_packing,
)
