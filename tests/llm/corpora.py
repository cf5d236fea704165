"""Small test corpora. All texts are synthetic, and some are intentionally unusual or malformed."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

Document = tuple[int | None, str | None]

# Extra columns whose names collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = (
    "row row_key digest first bucket hash line line_no removed_lines root node words score kept "
    "secrets may_match start cluster piece n_words matches token_ids col"
).split()

_SYLLABLES = "ka lo mi ne su ta ri vo pe du bé zü ña xo 語 😀".split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate random words of one to four syllables, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Return the text with ``n_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = generate_text(rng.getrandbits(32), 1)
    return " ".join(words)


def make_edge_case_documents() -> list[Document]:
    """Build documents with null, empty, blank or long texts and null, duplicate or extreme IDs."""
    normal_text = generate_text(-1001, 120)
    long_text = generate_text(-1002, 30_000)
    return [
        (9001, None),
        (9002, None),
        (9003, ""),
        (9004, ""),
        (9005, " \t\n\x0b\f\r\n\n"),
        (9006, "x"),
        (9007, "X"),
        (9008, "É\u00a0é\u2028\x00\x1f\x85\ufeff İ"),
        (9009, normal_text),
        (9009, normal_text),
        (9009, generate_text(-1003, 90)),
        (9010, normal_text),
        (None, normal_text),
        (None, None),
        (9011, long_text),
        (9012, f"{long_text} {normal_text}"),
        (9013, "a" * 70_000),
        (2**63 - 1, "a" * 300),
        (-(2**63), generate_text(-1004, 60)),
    ]


def to_arrow_table(docs: Sequence[Document]) -> pa.Table:
    """Build an Arrow table with the standard columns (some null) and ``CONFLICTING_COLUMNS``."""
    ids = [doc[0] for doc in docs]
    texts = [doc[1] for doc in docs]
    sources = [
        (
            None
            if doc_id is None or doc_id % 7 == 0
            else f"site{doc_id % 3 and doc_id % 11}"
        )
        for doc_id in ids
    ]
    columns = {
        "doc_id": pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
        "lang": pa.nulls(len(docs), pa.string()),
        "source": pa.array(sources, pa.string()),
        "n_chars": pa.array(
            [None if text is None else len(text) for text in texts], pa.int64()
        ),
    }
    extra_columns = {
        name: pa.array([name] * len(docs), pa.string()) for name in CONFLICTING_COLUMNS
    }
    return pa.table(columns | extra_columns)


def to_dataframe(spark: SparkSession, docs: Sequence[Document]) -> DataFrame:
    """Convert documents to a DataFrame with the same columns as ``to_arrow_table``."""
    return spark.createDataFrame(to_arrow_table(docs))


def write_tables(data_dir: Path, **tables: pa.Table) -> str:
    """Write each named table to ``data_dir`` as Parquet and return the directory path."""
    for name, table in tables.items():
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def make_labels(trusted_ids: Iterable[int]) -> pa.Table:
    """Build a labels table that marks the given documents as high quality."""
    schema = pa.schema(
        {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
    )
    return pa.Table.from_pylist(
        [{"doc_id": doc_id, "quality": 1} for doc_id in trusted_ids], schema
    )


def read_documents(data_dir: str) -> list[Document]:
    """Read document IDs and texts from ``data_dir`` without using Spark."""
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def to_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the given columns (all by default) into an unordered multiset of row tuples."""
    return Counter(map(tuple, df.select(*columns or df.columns).collect()))


def assert_columns_preserved(df: DataFrame) -> None:
    """Assert that all document columns are preserved and the extra columns are unmodified."""
    assert df.columns == to_arrow_table([]).column_names
    assert set(to_multiset(df, *CONFLICTING_COLUMNS)) <= {tuple(CONFLICTING_COLUMNS)}
