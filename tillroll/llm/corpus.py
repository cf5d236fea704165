"""Corpus tables, plus the word tokenization and row keys shared by all operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    octet_length,
    regexp_extract_all,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from tillroll.sources.tables import require_columns, require_table, table_path

REQUIRED_COLUMNS = {
    "documents": ("doc_id", "text"),
    "labels": ("doc_id", "quality", "toxic"),
    "pages": ("page_id", "url"),
    "embeddings": ("vec_id", "embedding"),
}

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_corpus(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    """Read a corpus table with all its columns, raising if a required column is missing."""
    require_table(spark, folder, name)
    df = spark.read.parquet(table_path(folder, name))
    require_columns(df, REQUIRED_COLUMNS[name], name)
    return df


def doc_id() -> Column:
    """Return the document id cast to long."""
    return col("doc_id").cast("long").alias("doc_id")


def text_or_empty() -> Column:
    """Return the document text, or an empty string if null."""
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def text_bytes() -> Column:
    """Return the document text as UTF-8 bytes, empty if null."""
    return text_or_empty().cast("binary").alias("text")


def words(text: Column) -> Column:
    """Split ``text`` into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def row_key() -> Column:
    """Hash id and text into a uniform shuffle key that tolerates null or duplicate ids."""
    return xxhash64(doc_id(), text_or_empty()).alias("row_key")


def wrap_with_row_key(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``row_key``, nesting the input in ``row`` to avoid name collisions."""
    return docs.select(doc_id(), row_key(), struct("*").alias("row"))


def build_manifest(docs: DataFrame) -> DataFrame:
    """Return each document's ``doc_id``, ``row_key``, text ``digest`` and ``n_bytes``."""
    digest = unhex(sha2(text_bytes(), 256)).alias("digest")
    return docs.select(
        doc_id(), row_key(), digest, octet_length(text_or_empty()).alias("n_bytes")
    )


def get_first_per_digest(manifest: DataFrame) -> DataFrame:
    """Return the keys of the lowest-id row per ``digest`` as ``first``, ignoring null ids."""
    first = F.min(struct("doc_id", "row_key")).alias("first")
    return manifest.filter(col("doc_id").isNotNull()).groupBy("digest").agg(first)


def total_bytes(manifest: DataFrame) -> int:
    """Return the total size in bytes of the texts in a manifest."""
    return manifest.agg(F.sum("n_bytes")).first()[0] or 0
