"""Tests for the five-stage corpus pipeline and behavior shared by all queries."""

import re

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

import corpus_pipeline
from tests.comparing import assert_tables_equal
from tests.llm.corpora import (
    to_dataframe,
    to_arrow_table,
    replace_random_words,
    make_labels,
    make_edge_case_documents,
    generate_text,
    write_tables,
)
from tillroll import cli
from tillroll.llm import queries, queries_sql
from tillroll.llm.corpus import REQUIRED_COLUMNS
from tillroll.sources.tables import InputError

QUERIES = [*queries.QUERIES, corpus_pipeline.run]


def test_each_stage_consumes_previous_stage_output(spark, tmp_path, out_dir):
    clean_docs = {
        n: f"{generate_text(n, 150)}\n{generate_text(n + 500, 150)}" for n in range(60)
    }
    dirty_docs = {
        # Synthetic low-quality text, duplicates and a fake password.
        100: generate_text(100, 400).replace(" ", "$$$ "),
        101: "too short",
        102: clean_docs[1],
        103: f"{replace_random_words(generate_text(2, 150), 0, 1)}\n{generate_text(103, 40)}",
        104: clean_docs[3].replace("\n", " "),
        105: f"{generate_text(105, 40)} password=made-up-value",
    }
    documents = to_arrow_table(list((clean_docs | dirty_docs).items()))
    data_dir = write_tables(
        tmp_path, documents=documents, labels=make_labels(range(40))
    )
    packed_rows = corpus_pipeline.run(spark, data_dir, out_dir).collect()

    stage_outputs = [
        pq.read_table(f"{out_dir}/{name}.parquet") for name, _ in corpus_pipeline.STAGES
    ]
    assert [table.column_names for table in stage_outputs[:4]] == [
        documents.column_names
    ] * 4
    remaining_dirty_ids = [
        set(table["doc_id"].to_pylist()) - set(clean_docs) for table in stage_outputs
    ]
    assert remaining_dirty_ids == [
        {102, 103, 104, 105},
        {103, 104, 105},
        *[{103, 105}] * 3,
    ]
    assert all(
        row["n_chars"] == len(row["text"]) for row in stage_outputs[3].to_pylist()
    )
    modified_docs = {
        103: generate_text(103, 40),
        105: f"{generate_text(105, 40)} [REDACTED]",
    }
    assert {row.doc_id: row.text for row in packed_rows} == clean_docs | modified_docs


@pytest.mark.parametrize(
    ("stage", "n_rows"),
    [
        (corpus_pipeline.quality_rules, 8),
        (corpus_pipeline.line_dedup, 16),
        (corpus_pipeline.near_duplicates, 15),
        (corpus_pipeline.secret_scan, 19),
        (corpus_pipeline.best_fit_packing, 19 + 2 * 14),
    ],
)
def test_each_stage_handles_edge_case_rows(spark, tmp_path, stage, n_rows):
    data_dir = write_tables(tmp_path, labels=make_labels([]))
    assert (
        len(
            stage(
                spark, to_dataframe(spark, make_edge_case_documents()), data_dir
            ).collect()
        )
        == n_rows
    )


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_empty_input_returns_no_rows(spark, small_dir, tmp_path, query):
    tables = {
        name: pq.read_table(f"{small_dir}/{name}.parquet")[:0]
        for name in REQUIRED_COLUMNS
    }
    assert query(spark, write_tables(tmp_path, **tables)).collect() == []


@pytest.mark.parametrize(
    ("name", "sql"),
    [
        ("url_filter", queries_sql.URL_VERDICTS_SQL),
        ("exact_top_k", queries_sql.NEAREST_EMBEDDINGS_SQL),
    ],
    ids=["urls", "embeddings"],
)
def test_cli_output_matches_reference_sql(spark, medium_dir, out_dir, name, sql):
    assert cli.main([name, "--input", medium_dir, "--output", out_dir], QUERIES) == 0
    with duckdb.connect() as connection:
        for table in REQUIRED_COLUMNS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{medium_dir}/{table}.parquet'"
            )
        expected = connection.sql(sql).to_arrow_table()
    assert_tables_equal(spark.read.parquet(f"{out_dir}/{name}.parquet"), expected)


def test_missing_text_column_raises_input_error(spark, tmp_path):
    with pytest.raises(InputError, match="documents lacks required columns: text"):
        corpus_pipeline.run(
            spark, write_tables(tmp_path, documents=pa.table({"doc_id": [1]}))
        )


@pytest.mark.parametrize(
    "query", [queries.line_dedup, queries.quality_rules, queries.secret_scan]
)
def test_native_queries_avoid_python_udfs_and_cross_joins(
    spark, small_dir, monkeypatch, capsys, query
):
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, path):
        writer._df.explain()
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    query(spark, small_dir).explain()
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", capsys.readouterr().out
    )
