"""Tests for loading, saving and scoring with stored models."""

import math
from statistics import fmean

import pytest

from tests import awkward
from tests.comparing import assert_tables_equal
from tests.making import to_dataframe, append_tables, read_rows
from tillroll.ml import versions
from tillroll.ml.serving import SpendModel
from tillroll.plans import scoring
from tillroll.sources.tables import InputError, read_customers
from tillroll.streaming.runner import AVAILABLE_NOW, append_to_table, read_stream


def predict_tree(tree, scaled_features):
    node = 0
    while tree["left_child"][node] != -1:
        goes_left = scaled_features[tree["split_slot"][node]] <= tree["threshold"][node]
        node = tree["left_child" if goes_left else "right_child"][node]
    return tree["node_value"][node]


@pytest.fixture(scope="module")
def customers(spark):
    return to_dataframe(spark, "customer_exports", awkward.make_customers(200))


@pytest.mark.parametrize("folder", ["small_dir", "awkward_dir"])
def test_predictions_match_reference_tree_traversal(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    inputs, trees = (
        read_rows(data_dir, name) for name in ("model_inputs", "forest_trees")
    )
    for row in (
        SpendModel.load(spark, data_dir)
        .predict(read_customers(spark, data_dir))
        .collect()
    ):
        values = [row[entry["feature"]] for entry in inputs]
        if None in values or not all(map(math.isfinite, values)):
            assert row.predicted is None
            continue
        scaled_features = {
            entry["slot"]: (value - entry["center"]) / entry["spread"]
            for entry, value in zip(inputs, values)
        }
        expected = math.expm1(
            fmean(predict_tree(tree, scaled_features) for tree in trees)
        )
        assert row.predicted == pytest.approx(expected, rel=1e-12)


def test_value_equal_to_threshold_takes_left_branch(spark, awkward_dir):
    boundary_row = awkward.make_customers(1)[0] | {
        "num_transactions": 30,
        "avg_transaction_amount": 20.0,
    }
    customer_df = to_dataframe(spark, "customer_exports", [boundary_row])
    scored_row = SpendModel.load(spark, awkward_dir).predict(customer_df).first()
    assert scored_row.predicted_log == pytest.approx((6.0 + 5.0 + 8.0) / 3)


@pytest.mark.parametrize(
    ("folder", "max_nodes"), [("awkward_dir", 1), ("small_dir", 10_000)]
)
def test_forest_too_large_to_broadcast_is_scored_in_groups(
    spark, request, folder, max_nodes
):
    data_dir = request.getfixturevalue(folder)
    df = read_customers(spark, data_dir)
    broadcast_model = SpendModel.load(spark, data_dir)
    grouped_model = SpendModel.load(spark, data_dir, max_nodes)
    assert_tables_equal(grouped_model.predict(df), broadcast_model.predict(df))
    explain_exprs = ("customer_id", "base_log", "posexplode(contributions)")
    assert_tables_equal(
        *(
            model.explain(df).selectExpr(*explain_exprs)
            for model in (grouped_model, broadcast_model)
        )
    )


def test_grouped_scoring_supports_streaming(spark, awkward_dir, out_dir):
    stream_df = read_stream(spark, awkward_dir, "customer_exports", AVAILABLE_NOW)
    scored_df = SpendModel.load(spark, awkward_dir, max_nodes=1).predict(stream_df)
    expected_df = SpendModel.load(spark, awkward_dir).predict(
        read_customers(spark, awkward_dir)
    )
    assert_tables_equal(
        append_to_table(scored_df, out_dir, "scores", AVAILABLE_NOW), expected_df
    )


@pytest.mark.parametrize(
    ("table", "kept", "complaint"),
    [
        ("forest_trees", 0, "0 nodes"),
        ("model_inputs", 0, "inputs"),
        ("model_inputs", 15, "slot"),
    ],
)
def test_load_rejects_incomplete_model(spark, tmp_path, table, kept, complaint):
    model_tables = awkward.model()
    model_dir = append_tables(
        tmp_path, **model_tables | {table: model_tables[table][:kept]}
    )
    with pytest.raises(InputError, match=complaint):
        SpendModel.load(spark, model_dir)


def test_version_is_served_only_after_deployment(spark, customers, out_dir):
    def get_served_predictions():
        scored_df = SpendModel.load(spark, out_dir).predict(customers)
        return {row.predicted_log for row in scored_df.collect()}

    model_tables = awkward.model()
    single_leaf_tables = model_tables | {
        "forest_trees": model_tables["forest_trees"][:1]
    }
    append_tables(versions.get_version_dir(out_dir, 9), **single_leaf_tables)
    append_tables(versions.get_version_dir(out_dir, 10), **model_tables)
    versions.deploy(spark, out_dir, 9)
    assert get_served_predictions() == {6.0}
    versions.deploy(spark, out_dir, 10)
    assert len(get_served_predictions()) > 1
