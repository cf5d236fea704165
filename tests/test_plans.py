"""Tests for physical plan and workspace properties that matter on a cluster."""

import re
import uuid
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.making import make_line, make_lines_df, make_message, append_tables
from tillroll.ml.serving import SpendModel
from tillroll.operators import cleaning, purchase_tallies
from tillroll.operators.copies import deduplicate_by_key
from tillroll.plans import profiling, segments
from tillroll.sources import workspace
from tillroll.sources.batches import SortedLog, customer_bucket, is_in_customer_buckets
from tillroll.sources.tables import read_customers, create_literal_df
from tillroll.streaming.runner import AVAILABLE_NOW, read_stream


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def find_plan_nodes(plan, name):
    return re.findall(rf"^\(\d+\) {name}", plan, re.MULTILINE)


def test_cleaning_filters_are_pushed_down_and_unused_columns_pruned(
    spark, small_dir, plan_of
):
    plan = plan_of(segments.segment_migration(spark, small_dir))
    assert len(find_plan_nodes(plan, "Scan parquet")) == 2
    assert plan.count("EqualNullSafe(country,United Kingdom)") == 2
    assert plan.count("GreaterThan(quantity,0)") == 2
    assert "description" not in plan and "Join" not in plan


def test_overlap_audit_pushes_down_date_filter(spark, small_dir, plan_of):
    plan = plan_of(profiling.extract_overlap_audit(spark, small_dir))
    assert "GreaterThanOrEqual(invoice_date,2010-11" in plan


def test_scoring_evaluates_forest_once_without_shuffle(spark, small_dir, plan_of):
    plan = plan_of(
        SpendModel.load(spark, small_dir).predict(read_customers(spark, small_dir))
    )
    assert (plan.count("mean_leaf_value("), find_plan_nodes(plan, "Exchange")) == (
        1,
        [],
    )


def test_customer_bucket_filter_is_pushed_down_to_log_scan(spark, out_dir, plan_of):
    df = spark.range(1000).toDF("customer_id").select("*", customer_bucket())
    stored_df = SortedLog(spark, out_dir, df.schema, ["bucket"]).write(df, 0)
    filtered_df = stored_df.filter(is_in_customer_buckets(df.filter("customer_id < 3")))
    assert "PushedFilters: [In(bucket" in plan_of(filtered_df)
    assert sorted(row.customer_id for row in filtered_df.collect()) == [0, 1, 2]


@pytest.mark.parametrize("large", [False, True])
def test_purchase_aggregation_adds_shuffles_only_for_large_accounts(
    spark, plan_of, shrink_limits, large
):
    shrink_limits(task_values=1 if large else 100)
    sales_df = cleaning.get_market_sales(
        make_lines_df(spark, [make_line(price=4.0), make_line(price=9.0)])
    )
    previous_minimums = [(1, 1, "A1", 7.0), (1, 2, "blue mug", 4.0)]
    previous_minimums_df = create_literal_df(
        spark, previous_minimums, purchase_tallies.ITEM_MINIMUMS_SCHEMA
    )
    new_minimums_df = purchase_tallies.find_new_item_minimums(
        sales_df, previous_minimums_df
    )
    n_shuffles = 3 if large else 1
    assert len(find_plan_nodes(plan_of(new_minimums_df), "Exchange")) == n_shuffles
    deltas_df = purchase_tallies.aggregate_purchases(
        sales_df, workspace.materialize(new_minimums_df)
    )
    assert len(find_plan_nodes(plan_of(deltas_df), "Exchange")) == n_shuffles
    assert dict(new_minimums_df.select("item", "was").collect()) == {
        "500001": None,
        "A1": 7.0,
    }
    counts_df = deltas_df.select(
        "amount", "n_lines", "num_unique_products", "num_unique_descriptions"
    )
    assert sorted(counts_df.collect()) == [
        (4.0, 1, 1, 0),
        (7.0, 0, -1, 0),
        (9.0, 1, 0, 0),
    ]


def test_bulk_duplicates_are_dropped_before_state_store(spark, tmp_path):
    data_dir = append_tables(
        tmp_path, invoice_feed=[make_message(1)] * 30_000 + [make_message(2)]
    )
    messages_df = deduplicate_by_key(
        read_stream(spark, data_dir, "invoice_feed", AVAILABLE_NOW), "message_id"
    )
    writer = messages_df.writeStream.format("noop").trigger(availableNow=True)
    query = writer.start(checkpointLocation=str(tmp_path / "checkpoint"))
    query.awaitTermination()
    (state,) = query.lastProgress.stateOperators
    assert state.numRowsTotal == 2
    assert state.customMetrics["numDroppedDuplicateRows"] < 10


def test_materialize_checkpoints_to_shared_folder(spark):
    def list_part_files():
        return set(
            Path(workspace.get_shared_folder(spark).removeprefix("file:")).glob(
                "rdd-*/part-*"
            )
        )

    files_before = list_part_files()
    df = workspace.materialize(spark.range(0, 10, 1, 2))
    assert len(list_part_files() - files_before) == 2
    assert df.agg(F.sum("id")).first()[0] == 45


class FakeClusterContext:
    """Fake SparkContext with a non-local master."""

    master = "yarn"
    folder = None

    def getCheckpointDir(self):
        return self.folder

    def setCheckpointDir(self, folder):
        self.folder = f"{folder}/{uuid.uuid4()}"


def test_cluster_requires_and_uses_configured_checkpoint_dir():
    conf = {"spark.checkpoint.dir": "hdfs:///shared"}
    session = SimpleNamespace(sparkContext=FakeClusterContext(), conf=conf)
    assert workspace.resolve_output_folder(session, None).startswith("hdfs:///shared/")
    assert workspace.get_shared_folder(session) == workspace.get_shared_folder(session)
    conf["spark.checkpoint.dir"] = "hdfs:///moved"
    assert workspace.get_shared_folder(session).startswith("hdfs:///moved/")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(
            SimpleNamespace(sparkContext=FakeClusterContext(), conf={})
        )
