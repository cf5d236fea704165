"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the output of the previous stage, and the directory of the corpus
tables. All but the last return the ``documents`` schema, updating ``n_chars`` when the text
changes. Extra columns are passed through regardless of their names or null values, texts are never
truncated, and empty input produces empty output.

Usage: ``python corpus_pipeline.py run --input FOLDER --output FOLDER``.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from tillroll.cli import main
from tillroll.llm.corpus import read_corpus
from tillroll.llm.jaccard_join import drop_near_duplicates
from tillroll.llm.line_dedup import drop_repeated_lines
from tillroll.llm.packing import pack_documents
from tillroll.llm.parity_sketch import JaccardSimilarity
from tillroll.llm.quality import drop_low_quality, fit_quality_model
from tillroll.llm.queries import get_trusted_doc_ids
from tillroll.llm.secret_scan import mask_secrets
from tillroll.sources.tables import write_table
from tillroll.sources.workspace import resolve_output_folder


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive, or unlike the trusted set in ``labels``.

    Null and empty texts are dropped. Rows with null or duplicate IDs are still filtered by text.
    """
    return drop_low_quality(
        docs, fit_quality_model(docs, get_trusted_doc_ids(spark, sf_dir))
    )


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate equal or similar lines, keeping the first, and drop documents losing all words.

    Rows with a null ID or no words are unchanged, and duplicate rows get the same result.
    """
    return _update_char_count(drop_repeated_lines(docs))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest ID per near-duplicate cluster (80% Jaccard similarity on 5-word shingles).

    Rows with a null ID or no words are not clustered. Rows are deduplicated on ID and text.
    """
    return drop_near_duplicates(docs, JaccardSimilarity(words=5, percent=80))


def secret_scan(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask all secrets. Every row is kept, including duplicates, and null texts remain null."""
    return _update_char_count(mask_secrets(docs))


def best_fit_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its text and its position in a packed sequence.

    Duplicate rows are assigned to different sequences. Texts with no words are left unassigned.
    """
    return pack_documents(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_duplicates", near_duplicates),
    ("secret_scan", secret_scan),
    ("best_fit_packing", best_fit_packing),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``. Each writes a table named after it, which the next reads."""
    docs = read_corpus(spark, sf_dir)
    output_folder = resolve_output_folder(spark, out_dir)
    for stage_name, stage_fn in STAGES:
        docs = write_table(stage_fn(spark, docs, sf_dir), output_folder, stage_name)
    return docs


def _update_char_count(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return docs.withColumn("n_chars", coalesce(length, "n_chars"))


if __name__ == "__main__":
    sys.exit(main(jobs=[run]))
