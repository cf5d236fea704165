"""Tests that streaming results are unaffected by batch boundaries, restarts and interruptions."""

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from pathlib import Path

import pytest

from tests import awkward
from tests.making import make_line, make_message, append_tables, read_rows
from tillroll.operators.cleaning import get_clean_lines
from tillroll.streaming import accuracy, feed, requests, rescoring, runner, upgrades

SOURCES = [
    (feed.stream_clean_feed, "invoice_feed"),
    (feed.stream_customer_totals, "invoice_feed"),
    (feed.stream_daily_funnel, "invoice_feed"),
    (upgrades.stream_segment_upgrades, "invoice_feed"),
    (rescoring.stream_rescore_customers, "invoice_feed"),
    (requests.score_requests_stream, "score_requests"),
    (requests.stream_request_health, "score_requests"),
    (requests.stream_request_drift, "score_requests"),
    (accuracy.stream_live_accuracy, "score_requests"),
    (accuracy.stream_live_accuracy, "request_outcomes"),
]
ONE_FILE_PER_BATCH = runner.Pace(files_per_batch=1)


def delete_last_commit(out_dir):
    """Delete the last checkpoint commit to simulate a crash between a batch's write and commit."""
    (commits_dir,) = Path(out_dir).glob("checkpoints/*/commits")
    last_commit = max(commits_dir.glob("[0-9]*"), key=lambda commit: int(commit.name))
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


def test_late_line_revises_upgrades_and_lines_past_top_segment_are_pruned(
    spark, tmp_path, out_dir
):
    def collect_upgrades():
        upgrade_rows = upgrades.stream_segment_upgrades(
            spark, str(tmp_path), out_dir
        ).collect()
        return {
            row.segment: (row.message_id, row.running_spend) for row in upgrade_rows
        }

    append_tables(
        tmp_path,
        invoice_feed=[
            make_message(message_id, price=1000.0) for message_id in range(1, 100)
        ],
    )
    assert collect_upgrades() == {
        "Medium Value": (1, 1000),
        "High Value": (2, 2000),
        "VIP": (5, 5000),
    }
    # Five lines sum to exactly the VIP threshold, so a sixth is retained as a rounding margin.
    retained_rows = spark.read.parquet(f"{out_dir}/upgrade_lines").collect()
    assert sorted(row.message_id for row in retained_rows) == [1, 2, 3, 4, 5, 6]

    append_tables(
        tmp_path,
        invoice_feed=[
            make_message(100, price=2500.0, invoice_date=datetime(2008, 1, 1))
        ],
    )
    assert collect_upgrades() == {
        "Medium Value": (100, 2500),
        "High Value": (100, 2500),
        "VIP": (3, 5500),
    }


def test_rescoring_handles_empty_feed_and_updates_on_first_file(
    spark, tmp_path, out_dir
):
    history = [make_line(customer_id=1), *[make_line(customer_id=2, price=80.0)] * 2]
    data_dir = append_tables(
        tmp_path, invoice_lines_y1=history, invoice_lines_y2=[], **awkward.model()
    )
    Path(data_dir, "invoice_feed.parquet").mkdir()
    assert rescoring.stream_rescore_customers(spark, data_dir, out_dir).count() == 2

    append_tables(
        data_dir,
        invoice_feed=[
            make_message(message_id, country="France") for message_id in range(3000)
        ],
    )
    assert rescoring.stream_rescore_customers(spark, data_dir, out_dir).count() == 1


def test_each_message_is_clean_or_quarantined_with_reason(spark, awkward_dir, out_dir):
    feed.stream_clean_feed(spark, awkward_dir, out_dir)
    stored_rows = read_rows(out_dir, "feed_lines")
    input_ids = {row["message_id"] for row in read_rows(awkward_dir, "invoice_feed")}
    assert sorted(row["message_id"] for row in stored_rows) == sorted(input_ids)
    assert all(
        (row["reason"] is None) == (row["outcome"] == "clean") for row in stored_rows
    )


def test_processing_time_trigger_picks_up_new_files(spark, tmp_path, out_dir):
    def wait_for_batch(batch_id):
        commit = Path(out_dir, f"checkpoints/daily_funnel/commits/{batch_id}")
        deadline = time.monotonic() + 120
        while not (commit.exists() or future.done() or time.monotonic() > deadline):
            time.sleep(0.1)

    data_dir = append_tables(tmp_path / "in", invoice_feed=[make_message(1)])
    (new_file,) = Path(
        append_tables(tmp_path / "later", invoice_feed=[make_message(2)])
    ).rglob("part-*")
    trigger = runner.Pace(interval="200 milliseconds")
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            feed.stream_daily_funnel, spark, data_dir, out_dir, trigger
        )
        try:
            wait_for_batch(0)
            Path(data_dir, "invoice_feed.parquet/later.parquet").hardlink_to(new_file)
            wait_for_batch(1)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert future.result().first().n_messages == 2


def test_stream_uses_rocksdb_state_store_and_leaves_session_unchanged(
    spark, empty_dir, out_dir
):
    original_conf = spark.conf.getAll
    feed.stream_daily_funnel(spark, empty_dir, out_dir)
    assert "RocksDB" in Path(out_dir, "checkpoints/daily_funnel/offsets/0").read_text()
    assert (spark.conf.getAll, spark.streams.active) == (original_conf, [])
