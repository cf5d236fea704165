"""Tests for job side outputs and input validation."""

import json
from collections import Counter
from inspect import signature
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests import awkward
from tests.comparing import assert_matches_sql, assert_tables_equal
from tests.making import to_arrow_table, append_tables, read_json_file, read_rows
from tillroll.plans import (
    cleaning,
    cleaning_sql,
    deployment,
    evaluation,
    preparation,
    profiling,
    profiling_sql,
    scoring,
)
from tillroll.sources.run_records import read_runs
from tillroll.sources.schemas import MODEL_FEATURES, PROFILE_STATISTICS
from tillroll.sources.tables import InputError
from tillroll.streaming import accuracy


def read_json_lines(json_dir):
    texts = (file.read_text() for file in Path(json_dir).glob("*.json"))
    return [json.loads(record) for text in texts for record in text.splitlines()]


@pytest.mark.parametrize(
    ("job", "reports"),
    [
        (
            cleaning.clean_invoice_lines,
            {
                "cleaning_funnel": cleaning_sql.CLEANING_FUNNEL,
                "cleaning_summary": cleaning_sql.CLEANING_SUMMARY,
                "clean_column_report": cleaning_sql.CLEAN_COLUMN_REPORT,
            },
        ),
        (
            profiling.profile_raw_extracts,
            {
                "raw_null_profile": profiling_sql.RAW_NULL_PROFILE,
                "quantity_histogram": profiling_sql.QUANTITY_HISTOGRAM,
                "quantity_boxplot": profiling_sql.QUANTITY_BOXPLOT,
            },
        ),
    ],
)
def test_side_outputs_match_reference_sql(spark, awkward_dir, out_dir, job, reports):
    job(spark, awkward_dir, out_dir)
    for name, sql in reports.items():
        assert_matches_sql(
            spark.read.parquet(f"{out_dir}/{name}.parquet"), sql, awkward_dir
        )


@pytest.mark.parametrize(
    ("job", "table", "column"),
    [
        (cleaning.check_clean_table, "invoice_lines_y2", "price"),
        (cleaning.clean_invoice_lines, "invoice_lines_y2", "price"),
        (scoring.score_customer_table, "customer_exports", "m_score"),
        (scoring.explain_customer_scores, "forest_trees", "threshold"),
        (deployment.deploy_approved_runs, "model_runs", "profile_json"),
        (accuracy.stream_live_accuracy, "request_outcomes", "actual_spend"),
    ],
)
def test_missing_input_column_raises_before_any_write(
    spark, tmp_path, job, table, column
):
    tables = awkward.make_input_tables() | awkward.model()
    invalid_table = to_arrow_table(table, tables.pop(table)).drop_columns(column)
    pq.write_table(invalid_table, tmp_path / f"{table}.parquet")
    output_args = (
        [str(tmp_path / "out")] if "out_dir" in signature(job).parameters else []
    )
    with pytest.raises(InputError, match=f"{table} lacks required columns: {column}"):
        job(spark, append_tables(tmp_path, **tables), *output_args)
    assert not (tmp_path / "out").exists()


def test_missing_or_too_few_features_raise_input_error(spark, awkward_dir, tmp_path):
    exports = to_arrow_table(
        "customer_exports", awkward.make_customers(3)
    ).drop_columns("m_score")
    pq.write_table(exports, tmp_path / "customer_exports.parquet")
    with pytest.raises(InputError, match="m_score"):
        preparation.check_feature_table(spark, str(tmp_path))
    with pytest.raises(InputError, match="at least 10"):
        preparation.check_feature_table(spark, awkward_dir, features=MODEL_FEATURES[:9])


def test_rejected_requests_are_quarantined_with_their_body(spark, awkward_dir, out_dir):
    scoring.parse_score_requests(spark, awkward_dir, out_dir)
    requests_by_id = {
        row["request_id"]: row for row in read_rows(awkward_dir, "score_requests")
    }
    for row in read_rows(out_dir, "parsed_requests"):
        original_body = requests_by_id[row["request_id"]]["request_body"]
        assert row["request_body"] == (None if row["status"] == "ok" else original_body)


def test_writes_json_responses_and_rejected_requests_separately(
    spark, awkward_dir, out_dir
):
    rows = scoring.score_requests_batch(spark, awkward_dir, out_dir).collect()
    responses = read_json_lines(f"{out_dir}/responses.json")
    responses_by_id = {row["request_id"]: row["response"] for row in responses}
    assert responses_by_id == {
        row.request_id: json.loads(row.response) for row in rows if row.response
    }
    rejected_rows = read_rows(out_dir, "rejected_requests")
    rejected_statuses = {row["request_id"]: row["status"] for row in rejected_rows}
    assert rejected_statuses == {
        row.request_id: row.status for row in rows if row.status != "ok"
    }


def test_campaign_lists_are_partitioned_by_segment_including_unscored(
    spark, awkward_dir, out_dir
):
    rows = scoring.campaign_lists(spark, awkward_dir, out_dir).collect()
    partition_dirs = Path(out_dir, "campaign_lists.parquet").glob("list=*")
    row_counts = {path.name: pq.read_table(path).num_rows for path in partition_dirs}
    assert row_counts == Counter(f"list={row.segment or 'Unscored'}" for row in rows)
    assert row_counts["list=Unscored"] == 1


def test_writes_metrics_only_for_runs_with_best_candidate(spark, awkward_dir, out_dir):
    rows = evaluation.select_and_gate_best(spark, awkward_dir, out_dir).collect()
    best_records = [row.asDict() for row in rows if row.best_candidate is not None]
    assert read_json_lines(f"{out_dir}/best_metrics.json") == best_records
    assert [record["best_candidate"] for record in best_records] == [2]


def test_written_profile_matches_returned_statistics(spark, awkward_dir, out_dir):
    profile = preparation.training_profile(spark, awkward_dir, out_dir).collect()
    assert read_json_file(out_dir, "training_profile.json") == {
        row.feature: {name: row[name] for name in PROFILE_STATISTICS} for row in profile
    }


def test_reading_run_directories_matches_model_runs_table(spark, awkward_dir, tmp_path):
    filenames = ("metrics.json", "feature_list.json", "training_profile.json")
    runs = read_rows(awkward_dir, "model_runs")[:7]
    for run_id, *payloads in (run.values() for run in runs):
        run_dir = Path(append_tables(tmp_path / f"run_id={run_id}", **awkward.model()))
        for filename, payload in zip(filenames, payloads):
            if payload is not None:
                (run_dir / filename).write_text(payload)
    assert_tables_equal(
        read_runs(spark, str(tmp_path)), to_arrow_table("model_runs", runs)
    )
