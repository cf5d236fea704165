"""Read and parse the JSON artifacts of training runs: metrics, feature list and profile."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    explode_outer,
    isnotnull,
    lit,
    nullif,
    struct,
    transform_values,
    try_variant_get,
    when,
)

from tillroll.functions import json_values
from tillroll.sources import files
from tillroll.sources.schemas import METRICS, MODEL_RUNS_SCHEMA, PROFILE_STATISTICS
from tillroll.sources.tables import has_table, read_table, create_literal_df

METRICS_FILE = "metrics.json"
FEATURE_LIST_FILE = "feature_list.json"
PROFILE_FILE = "training_profile.json"
_RUN_FILES = {
    "metrics_json": METRICS_FILE,
    "feature_list_json": FEATURE_LIST_FILE,
    "profile_json": PROFILE_FILE,
}

# Run ID assigned when reading a single training job's folder.
DEFAULT_RUN_ID = 0

_METRICS_FIELDS = {
    "model_name": json_values.string,
    **dict.fromkeys(METRICS, json_values.number),
    "n_features": json_values.integer,
    "n_customers": json_values.integer,
    "log_transform": json_values.boolean,
    "features_used": json_values.strings,
}


def read_run(spark: SparkSession, folder: str) -> DataFrame:
    """Read a training job's artifacts as a single row. A missing file yields a null column."""
    contents = [
        files.read_text(spark, f"{folder}/{name}") for name in _RUN_FILES.values()
    ]
    return create_literal_df(spark, [(DEFAULT_RUN_ID, *contents)], MODEL_RUNS_SCHEMA)


def write_run(spark: SparkSession, run: Row, folder: str) -> None:
    """Write a run's three JSON artifacts to ``folder`` unchanged."""
    for column, file_name in _RUN_FILES.items():
        files.write_text(spark, run[column], f"{folder}/{file_name}")


def read_run_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per ``run_id=<number>`` subfolder that contains at least one artifact."""
    file_glob = "{" + ",".join(_RUN_FILES.values()) + "}"
    reader = spark.read.schema("value string, run_id bigint").option("basePath", folder)
    raw_df = reader.text(f"{folder}/run_id=*", wholetext=True, pathGlobFilter=file_glob)
    artifacts_df = raw_df.select("run_id", "value", "_metadata.file_name")
    return artifacts_df.groupBy("run_id").agg(
        *(
            F.max(when(col("file_name") == file_name, col("value"))).alias(column)
            for column, file_name in _RUN_FILES.items()
        )
    )


def read_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``model_runs`` table, falling back to a run archive and then to a single run."""
    if has_table(spark, folder, "model_runs"):
        return read_table(spark, folder, "model_runs")
    if files.has_glob_match(spark, f"{folder}/run_id=*"):
        return read_run_archive(spark, folder)
    return read_run(spark, folder)


def parse_metrics(runs_df: DataFrame) -> DataFrame:
    """Parse the metrics JSON into one typed row per run.

    A field with the wrong JSON type becomes null without affecting other fields. ``readable``
    indicates whether the file is a JSON object, and ``n_listed`` is the length of its
    ``features_used`` array regardless of element types.
    """
    fields_ddl = ", ".join(f"{name}: variant" for name in _METRICS_FIELDS)
    parsed = json_values.parse_json_strict(col("metrics_json"), f"struct<{fields_ddl}>")
    record = col("record")
    return runs_df.select("run_id", parsed.alias("record")).select(
        "run_id",
        record.isNotNull().alias("readable"),
        *(parser(record[name]).alias(name) for name, parser in _METRICS_FIELDS.items()),
        json_values.array_length(record["features_used"]).alias("n_listed"),
    )


def _parse_statistics(_feature: Column, entry: Column) -> Column:
    return struct(
        *(
            json_values.number(try_variant_get(entry, f"$.{name}", "variant")).alias(
                name
            )
            for name in PROFILE_STATISTICS
        )
    )


def parse_profiles(runs_df: DataFrame) -> DataFrame:
    """Parse each run's ``listed`` features and ``profile`` map; each is null if unparseable."""
    feature_list = json_values.parse_json_strict(col("feature_list_json"), "variant")
    entries = json_values.parse_json_strict(col("profile_json"), "map<string, variant>")
    return runs_df.select(
        "run_id", feature_list.alias("listed"), entries.alias("entries")
    ).select(
        "run_id",
        json_values.strings(col("listed")).alias("listed"),
        transform_values("entries", _parse_statistics).alias("profile"),
    )


def explode_profiles(runs_df: DataFrame) -> DataFrame:
    """Return one row per run and profiled feature, with its first index in the feature list."""
    # With a plain explode, Spark would add a filter for empty maps and parse every file twice.
    entries_df = (
        parse_profiles(runs_df)
        .select(
            "run_id", "listed", explode_outer("profile").alias("feature", "statistics")
        )
        .filter(isnotnull("feature"))
    )
    position = nullif(array_position("listed", col("feature")), lit(0))
    feature_index = (position - 1).cast("int").alias("slot")
    return entries_df.select("run_id", "feature", feature_index, "statistics.*")
