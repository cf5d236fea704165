"""Read tables as streams and write streams to tables with exactly-once semantics."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tillroll.sources.batches import KeyedTable
from tillroll.sources.schemas import TABLE_SCHEMAS
from tillroll.sources.tables import read_parquet, require_stored_columns, table_path

# Deduplication state can outgrow the heap, so keep it in RocksDB unless the session overrides this.
# Changelog checkpointing uploads only state changes, and disabling row counts avoids an extra lookup.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# By default, Spark ignores late-arriving files that are over a week older than the newest file.
MAX_FILE_AGE = "36500d"

_start_lock = threading.Lock()


@dataclass(frozen=True)
class Pace:
    """Trigger and batch size settings. By default, a query processes all available input and stops.

    With an ``interval`` such as '1 minute', it keeps running and polls for new files at that interval.
    """

    interval: str | None = None
    files_per_batch: int = 1000


AVAILABLE_NOW = Pace()


def read_stream(
    spark: SparkSession, data_dir: str, name: str, trigger: Pace
) -> DataFrame:
    """Read a table as a Parquet file stream, using its declared schema."""
    require_stored_columns(spark, data_dir, name)
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    configured_reader = reader.options(
        maxFilesPerTrigger=trigger.files_per_batch, maxFileAge=MAX_FILE_AGE
    )
    # Spark's file source expects a directory, so use a glob to also support single-file tables.
    return configured_reader.parquet(table_path(data_dir, "{" + name + "}"))


def append_to_table(
    df: DataFrame,
    out_dir: str,
    name: str,
    trigger: Pace,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Append a stream to a Parquet table tracked by the file sink's metadata log, and return the table."""
    path = table_path(out_dir, name)
    writer = (
        df.writeStream.format("parquet").partitionBy(*partition_by).option("path", path)
    )
    _run_query(df.sparkSession, writer, out_dir, name, trigger)
    return read_parquet(df.sparkSession, path, df.schema)


def upsert_to_table(
    aggregated_df: DataFrame,
    keys: Sequence[str],
    out_dir: str,
    name: str,
    trigger: Pace,
) -> DataFrame:
    """Run a streaming aggregation, upsert each batch's updated groups, and return the full table."""
    table = KeyedTable(
        aggregated_df.sparkSession, f"{out_dir}/{name}", aggregated_df.schema, keys
    )
    for_each_batch(aggregated_df, table.write, out_dir, name, trigger)
    return table.read()


def for_each_batch(
    df: DataFrame,
    handler: Callable[[DataFrame, int], object],
    out_dir: str,
    name: str,
    trigger: Pace,
) -> None:
    """Call ``handler`` on each micro-batch. It must be idempotent, as the last batch may be replayed."""
    writer = df.writeStream.outputMode("update").foreachBatch(handler)
    _run_query(df.sparkSession, writer, out_dir, name, trigger)


def _run_query(
    spark: SparkSession,
    writer: DataStreamWriter,
    out_dir: str,
    name: str,
    trigger: Pace,
) -> None:
    trigger_kwargs = (
        {"processingTime": trigger.interval}
        if trigger.interval
        else {"availableNow": True}
    )
    with _use_state_store_defaults(spark):
        query = writer.trigger(**trigger_kwargs).start(
            checkpointLocation=f"{out_dir}/checkpoints/{name}"
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def _use_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for any state store settings that the session has not set.

    A query copies the session config at startup, so the defaults are only needed until then.
    """
    with _start_lock:
        unset_keys = [
            key for key in STATE_STORE_SETTINGS if spark.conf.get(key, None) is None
        ]
        try:
            for key in unset_keys:
                spark.conf.set(key, STATE_STORE_SETTINGS[key])
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
