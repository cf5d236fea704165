"""Model versioning. The latest version with a deployment marker is served.

The marker is written only after the version is complete, so deployment is atomic: readers see
either the old model or the new one.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from tillroll.sources import files

_DEPLOYMENT_MARKER_FILE = "deployed.json"


def get_version_dir(base_dir: str, version: int | str) -> str:
    """Return the model directory for a version."""
    return f"{base_dir}/models/{version}"


def get_next_version(spark: SparkSession, base_dir: str) -> int:
    """Return the highest existing version number, deployed or not, plus one."""
    version_dirs = files.glob_paths(spark, get_version_dir(base_dir, "[0-9]*"))
    return max((int(path.split("/")[-1]) for path in version_dirs), default=0) + 1


def deploy(spark: SparkSession, base_dir: str, version: int) -> None:
    """Mark a version as deployed. The version must already be fully written."""
    files.write_json(
        spark,
        {"version": version},
        f"{get_version_dir(base_dir, version)}/{_DEPLOYMENT_MARKER_FILE}",
    )


def deployed_version(spark: SparkSession, base_dir: str) -> int | None:
    """Return the latest deployed version in ``base_dir``, or None if there is none."""
    marker_paths = files.glob_paths(
        spark, f"{get_version_dir(base_dir, '*')}/{_DEPLOYMENT_MARKER_FILE}"
    )
    return max((int(path.split("/")[-2]) for path in marker_paths), default=None)


def get_deployed_dir(spark: SparkSession, base_dir: str) -> str:
    """Return the deployed version's directory, or ``base_dir`` if no version is deployed."""
    version = deployed_version(spark, base_dir)
    return base_dir if version is None else get_version_dir(base_dir, version)
