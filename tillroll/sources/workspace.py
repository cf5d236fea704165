"""Shared folder for checkpoints and for job output that has no explicit location."""

from __future__ import annotations

import posixpath
import re
import tempfile
import threading
import uuid
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_setup_lock = threading.Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    context = spark.sparkContext
    with _setup_lock:
        configured = spark.conf.get(CHECKPOINT_SETTING, None)
        current = context.getCheckpointDir()
        if current is None or (configured and not _is_child_of(current, configured)):
            context.setCheckpointDir(
                configured or _create_local_temp_folder(context.master)
            )
        return context.getCheckpointDir()


def _is_child_of(folder: str, parent: str) -> bool:
    return posixpath.dirname(folder).endswith(posixpath.normpath(urlparse(parent).path))


def _create_local_temp_folder(master: str) -> str:
    if not re.fullmatch(r"local(-cluster)?(\[.*\])?", master):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return tempfile.mkdtemp(prefix="tillroll-")


def generate_temp_path(spark: SparkSession) -> str:
    """Generate a unique path inside the shared folder."""
    return f"{get_shared_folder(spark)}/folder-{uuid.uuid4().hex}"


def resolve_output_folder(spark: SparkSession, out_dir: str | None) -> str:
    """Return ``out_dir`` if given, otherwise a unique path inside the shared folder."""
    return out_dir or generate_temp_path(spark)


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared folder so it is computed once and survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()
