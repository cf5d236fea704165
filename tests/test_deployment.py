"""Tests for deploying approved training runs."""

import json
from pathlib import Path

from tests.comparing import assert_matches_sql
from tests.making import append_tables
from tests.stopping import stop_while_writing
from tillroll import cli
from tillroll.ml import versions
from tillroll.plans.deployment import deploy_approved_runs
from tillroll.plans.deployment_sql import DEPLOYMENT_HISTORY
from tillroll.sources.run_records import read_run
from tillroll.sources.schemas import MODEL_FEATURES, PROFILE_STATISTICS


def make_model_run(run_id, **overrides):
    metrics = {
        "model_name": "forest",
        "mae": 100 + run_id,
        "rmse": 900,
        "r2": 0.9,
        "mape": 9,
    }
    metrics |= {"log_transform": True, "features_used": MODEL_FEATURES}
    return {
        "run_id": run_id,
        "metrics_json": json.dumps(metrics | overrides),
        "feature_list_json": json.dumps([f"é{run_id}"], ensure_ascii=False),
        "profile_json": json.dumps(
            {f"é{run_id}": dict.fromkeys(PROFILE_STATISTICS, 1)}
        ),
    }


RUNS = [
    make_model_run(1, mae=600),
    make_model_run(2),
    make_model_run(3, log_transform=False),
    make_model_run(5) | {"profile_json": None},
    make_model_run(8, r2=0.8),
    make_model_run(13) | {"metrics_json": "{"},
]
EXPECTED_HISTORY = [
    (1, "refused", None, None, None, None),
    (2, "deployed", 2, 102, 0.9, None),
    (3, "failed_checks", 2, 102, 0.9, None),
    (5, "failed_checks", 2, 102, 0.9, None),
    (8, "deployed", 8, 108, 0.8, 2),
    (13, "refused", 8, 108, 0.8, None),
]


def test_incremental_deployment_recovers_from_failure_and_is_idempotent(
    spark, tmp_path, out_dir
):
    def deploy_batch(batch_name, runs):
        data_dir = append_tables(tmp_path / batch_name, model_runs=reversed(runs))
        return sorted(deploy_approved_runs(spark, data_dir, out_dir).collect())

    def read_deployed_run():
        return read_run(spark, versions.get_deployed_dir(spark, out_dir)).first()[1:]

    def get_output_mtimes():
        return {path: path.stat().st_mtime_ns for path in Path(out_dir).rglob("*")}

    assert deploy_batch("first", RUNS[:4]) == EXPECTED_HISTORY[:4]
    assert read_deployed_run() == tuple(RUNS[1].values())[1:]
    with stop_while_writing("deployment_history"):
        deploy_batch("stopped", RUNS[4:])
    assert deploy_batch("second", RUNS[4:]) == EXPECTED_HISTORY
    assert read_deployed_run() == tuple(RUNS[4].values())[1:]

    mtimes_before = get_output_mtimes()
    assert deploy_batch("again", RUNS) == EXPECTED_HISTORY
    assert get_output_mtimes() == mtimes_before


def test_serving_run_carries_over_across_partitions(spark, medium_dir, shrink_limits):
    assert_matches_sql(
        deploy_approved_runs(spark, medium_dir), DEPLOYMENT_HISTORY, medium_dir
    )


def test_cli_fails_unless_latest_run_is_deployed(spark, tmp_path, out_dir):
    def run_cli(runs):
        data_dir = append_tables(tmp_path / "in", model_runs=runs)
        return cli.main(
            ["deploy_approved_runs", "--input", data_dir, "--output", out_dir]
        )

    assert [run_cli(RUNS[:2]), run_cli(RUNS[2:3])] == [0, cli.EXIT_REJECTED]
