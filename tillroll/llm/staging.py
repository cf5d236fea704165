"""Helpers for materializing intermediate tables in a directory shared by all executors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from tillroll.sources.tables import read_parquet
from tillroll.sources.workspace import generate_temp_path

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
PARTITIONS_PER_SPARSE_FILE = 32


def stage(df: DataFrame) -> DataFrame:
    """Write ``rows`` under ``spark.checkpoint.dir`` and return them as stored.

    The table outlives any executor, and the planner knows its size. Nothing needs the shuffles
    behind it again, so Spark is told to free their disk at once.
    """
    spark = df.sparkSession
    path = generate_temp_path(spark)
    previous_cleanup = spark.conf.get(SHUFFLE_CLEANUP_CONF)
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.option("parquet.enable.dictionary", "false").parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_CONF, previous_cleanup)
    return read_parquet(spark, path, df.schema)


def stage_sparse(df: DataFrame) -> DataFrame:
    """Coalesce and :func:`stage` a table much smaller than the corpus the shuffles are sized for.

    Each task writes several partitions to avoid producing many small files. The last operator must
    not be a shuffled hash join, which holds every partition's memory until the task ends.
    """
    spark = df.sparkSession
    n_files = _get_shuffle_partitions(spark) // PARTITIONS_PER_SPARSE_FILE
    return stage(df.coalesce(max(n_files, spark.sparkContext.defaultParallelism)))


def with_group_aggregates(df: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Join per-group aggregates back onto a sparse table, tolerating skewed groups.

    The aggregates are staged first. Spark splits a skewed join only if both sides come directly
    from a shuffle, which rules out a window or a join with an unmaterialized aggregate.
    """
    return df.join(stage_sparse(df.groupBy(key).agg(*aggregates)), key)


def bucket_count(spark: SparkSession, total: int, bucket_size: int) -> int:
    """Return the bucket count for a target ``bucket_size``, at least one per shuffle partition."""
    return max(-(-total // bucket_size), _get_shuffle_partitions(spark))


def _get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
