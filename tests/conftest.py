"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from tests import awkward
from tests.making import append_tables
from tillroll.operators import skew
from tillroll.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.log.level": "ERROR",
        "spark.sql.shuffle.partitions": "8",
        # Use a time zone with daylight saving time; results must not depend on it.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("tillroll tests", spark_conf)
    if session.conf.get("spark.checkpoint.dir", None) is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


def get_sample_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def small_dir():
    return get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return get_sample_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return append_tables(
        tmp_path_factory.mktemp("awkward"),
        **awkward.make_input_tables(),
        **awkward.model()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    empty_tables = {name: [] for name in awkward.make_input_tables()}
    return append_tables(
        tmp_path_factory.mktemp("empty"), **empty_tables, **awkward.model()
    )


@pytest.fixture
def out_dir(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def shrink_limits(spark, monkeypatch):
    """Lower thresholds so small inputs use the large-input code paths with multi-task shuffles."""

    def set_limits(task_values=skew.TASK_VALUES, broadcast_rows=skew.BROADCAST_ROWS):
        monkeypatch.setattr(skew, "TASK_VALUES", task_values)
        monkeypatch.setattr(skew, "BROADCAST_ROWS", broadcast_rows)

    coalesce_conf_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(coalesce_conf_key, "false")
    yield set_limits
    spark.conf.unset(coalesce_conf_key)
