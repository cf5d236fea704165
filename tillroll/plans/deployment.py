"""Deploy approved training runs and track the deployment history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from tillroll.ml import versions
from tillroll.operators import gates
from tillroll.operators.skew import with_running_sum
from tillroll.sources import run_records
from tillroll.sources.batches import SnapshotTable
from tillroll.sources.schemas import BIGINT, DOUBLE, STRING, schema_of
from tillroll.sources.workspace import materialize, resolve_output_folder

DEPLOYED = "deployed"

_SERVING_COLUMNS = ("run_id", "mae", "r2")
_HISTORY_SCHEMA = schema_of(
    run_id=BIGINT,
    decision=STRING,
    serving_run_id=BIGINT,
    serving_mae=DOUBLE,
    serving_r2=DOUBLE,
    replaced_run_id=BIGINT,
)


def deploy_approved_runs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Evaluate runs in ID order and deploy only those that pass the release gate and checks.

    Updates and returns ``deployment_history``: each run's decision and the run serving after it.
    The latest deployed run's three files are published together as a version under ``models``.
    Previously evaluated runs keep their decisions.
    """
    output_dir = resolve_output_folder(spark, out_dir)
    runs_df = run_records.read_runs(spark, data_dir)
    history_table = SnapshotTable(
        spark, f"{output_dir}/deployment_history", _HISTORY_SCHEMA
    )
    # A deployed run is the serving run in its own row, so the history has all required metrics.
    previous_df = history_table.read().selectExpr(
        "run_id", "decision", "serving_mae mae", "serving_r2 r2"
    )
    new_decisions_df = materialize(
        compute_deployment_decisions(runs_df).join(previous_df, "run_id", "anti")
    )
    n_new_runs, latest_run_id = new_decisions_df.agg(
        count("*"), F.max(when(_is_deployed(), col("run_id")))
    ).first()
    if not n_new_runs:
        return history_table.read()

    # Publish before writing the history, because recorded runs are never reprocessed.
    serving_version = versions.deployed_version(spark, output_dir)
    if latest_run_id is not None and (
        serving_version is None or latest_run_id > serving_version
    ):
        run = runs_df.filter(col("run_id") == latest_run_id).first()
        run_records.write_run(
            spark, run, versions.get_version_dir(output_dir, latest_run_id)
        )
        versions.deploy(spark, output_dir, latest_run_id)
    batch_id = max(history_table.batch_ids(), default=0) + 1
    return history_table.write(
        build_serving_history(previous_df.unionByName(new_decisions_df)), batch_id
    )


def compute_deployment_decisions(runs_df: DataFrame) -> DataFrame:
    """Return each run's deployment ``decision`` with its ``mae`` and ``r2``."""
    metrics_df = run_records.parse_metrics(runs_df)
    profile_checks_df = gates.profile_coverage(
        run_records.parse_profiles(runs_df)
    ).select("run_id", "passed")
    decision = (
        when(~gates.is_approved(), "refused")
        .when(~(gates.is_accepted() & col("passed")), "failed_checks")
        .otherwise(DEPLOYED)
    )
    checked_df = metrics_df.join(profile_checks_df, "run_id")
    return checked_df.select("run_id", decision.alias("decision"), "mae", "r2")


def build_serving_history(decisions_df: DataFrame) -> DataFrame:
    """Add the serving and replaced runs to each decision, joining on a running deployment count."""
    counted_df = with_running_sum(decisions_df, _is_deployed().cast("int"), ["run_id"])
    deployments_df = counted_df.filter(_is_deployed())
    serving_df = deployments_df.select(
        "running", *(col(name).alias(f"serving_{name}") for name in _SERVING_COLUMNS)
    )
    replaced_df = deployments_df.selectExpr(
        "running + 1 AS running", "run_id AS replaced_run_id"
    )
    lookup_df = materialize(serving_df.join(replaced_df, "running", "left"))
    return (
        counted_df.join(lookup_df, "running", "left")
        .withColumn("replaced_run_id", when(_is_deployed(), col("replaced_run_id")))
        .select(*_HISTORY_SCHEMA.names)
    )


def _is_deployed() -> Column:
    return col("decision") == DEPLOYED
