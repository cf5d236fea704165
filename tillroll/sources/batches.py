"""Parquet tables updated in numbered batches, for jobs that must resume safely.

Each batch has its own directory and is committed once Spark writes its ``_SUCCESS`` marker. An
interrupted write therefore leaves the table unchanged, and rewriting a batch is idempotent. Batch
IDs are consecutive, so a step can locate the batches it needs without listing the others.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    expr,
    lit,
    max_by,
    pmod,
    struct,
)
from pyspark.sql.types import StructType

from tillroll.sources import files
from tillroll.sources.schemas import BIGINT, schema_of
from tillroll.sources.tables import create_literal_df, write_parquet

# ID of the batch that holds the initial state from before a stream started.
INITIAL_BATCH_ID = -1
CUSTOMER_BUCKETS = 1 << 16


class BatchTable:
    """A table to which each batch appends rows."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema

    def write(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write one batch and read it back."""
        cast_cols = (col(field.name).cast(field.dataType) for field in self.schema)
        write_parquet(df.select(*cast_cols), self._folder(batch_id))
        return self.read_batch(batch_id)

    def batch_ids(self) -> list[int]:
        """Return the IDs of all committed batches in ascending order."""
        markers = files.glob_paths(self.spark, f"{self.path}/batch=*/_SUCCESS")
        return sorted(
            int(re.search(r"(-?\d+)/_SUCCESS$", marker)[1]) for marker in markers
        )

    def has_batch(self, batch_id: int) -> bool:
        """Return whether a batch is committed."""
        return files.exists(self.spark, f"{self._folder(batch_id)}/_SUCCESS")

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read the rows written by one batch."""
        return self._read_numbered([batch_id]).drop("batch")

    def read(self, before: int | None = None) -> DataFrame:
        """Read the table's current state, or its state before a given batch."""
        return self._read_numbered(self._live_batches(before)).drop("batch")

    def _live_batches(self, before: int | None) -> list[int]:
        last_batch_id = (
            max(self.batch_ids(), default=INITIAL_BATCH_ID)
            if before is None
            else before - 1
        )
        return sorted(filter(self.has_batch, self._parts(last_batch_id)))

    def _parts(self, last_batch_id: int) -> Iterable[int]:
        """Return the IDs of the batches that make up the table as of ``last_batch_id``."""
        return range(INITIAL_BATCH_ID, last_batch_id + 1)

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/batch={batch_id}"

    def _read_numbered(self, batch_ids: Sequence[int]) -> DataFrame:
        read_schema = schema_of(*self.schema, batch=BIGINT)
        if not batch_ids:
            return create_literal_df(self.spark, [], read_schema)
        reader = self.spark.read.schema(read_schema).option("basePath", self.path)
        return reader.parquet(*map(self._folder, batch_ids))


class SnapshotTable(BatchTable):
    """A table that each batch replaces with a full snapshot.

    To bound storage in a long-running stream, batch directories created by this instance are
    deleted once they are two snapshots old. The previous snapshot is retained for active readers
    and for retries of the last batch. Directories from earlier runs are never deleted.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType) -> None:
        super().__init__(spark, path, schema)
        self._created: set[int] = set()

    def write(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write one batch, read it back, and delete the batches it makes obsolete."""
        if not files.exists(self.spark, self._folder(batch_id)):
            self._created.add(batch_id)
        written_df = super().write(df, batch_id)

        retained_ids = {*self._parts(batch_id - 1), batch_id}
        for obsolete_id in self._created - retained_ids:
            files.remove_folder(self.spark, self._folder(obsolete_id))
        self._created &= retained_ids
        return written_df

    def _parts(self, last_batch_id: int) -> Iterable[int]:
        return [last_batch_id]


class SortedLog(SnapshotTable):
    """An append-only table, kept sorted to enable data skipping.

    Compaction is size-tiered: a write keeps merging in earlier directories that span no more
    batches than it has accumulated so far. After n batches, a read scans at most log2(n) + 2
    directories, and each row has been written at most that many times.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        sort_cols: Sequence[str],
    ) -> None:
        super().__init__(spark, path, schema)
        self.order = sort_cols

    def write(self, df: DataFrame, batch_id: int, presorted: bool = False) -> DataFrame:
        """Write one batch, merging in any earlier batches that are due for compaction.

        Input with ``presorted`` partitions is shuffled only if compaction is needed.
        """
        ids_to_compact = set(self._parts(batch_id - 1)) - set(self._parts(batch_id))
        if presorted and not ids_to_compact:
            return super().write(df, batch_id)
        existing_df = self._read_numbered(sorted(ids_to_compact)).drop("batch")
        merged_df = df.select(*self.schema.names).unionByName(existing_df)
        sorted_df = merged_df.repartitionByRange(*self.order).sortWithinPartitions(
            *self.order
        )
        return super().write(sorted_df, batch_id)

    def _parts(self, last_batch_id: int) -> Iterator[int]:
        while last_batch_id >= 0:
            yield last_batch_id
            last_batch_id = (last_batch_id & (last_batch_id + 1)) - 1
        yield INITIAL_BATCH_ID


class KeyedTable(SnapshotTable):
    """A merge-on-read table in which each batch upserts rows by key.

    A batch stores only its changed rows, and reads return the latest row per key. Every
    ``compact_every``-th batch is a full snapshot, so reads never need the batches before it.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        compact_every: int = 16,
    ) -> None:
        super().__init__(spark, path, schema)
        self.keys = keys
        self.compact_every = compact_every

    def write(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write one batch's changed rows, or a full snapshot if compaction is due."""
        if batch_id % self.compact_every == 0 and (
            ids_to_compact := self._live_batches(batch_id)
        ):
            updates_df = df.select(*self.schema.names, lit(batch_id).alias("batch"))
            df = self._newest(
                self._read_numbered(ids_to_compact).unionByName(updates_df)
            )
        return super().write(df, batch_id)

    def read(
        self, before: int | None = None, among: DataFrame | None = None
    ) -> DataFrame:
        """Read the latest row per key, from the current state or from before the latest batch.

        If ``among`` is given, only its keys are returned.
        """
        live_ids = self._live_batches(before)
        versions_df = self._read_numbered(live_ids)
        if among is not None:
            versions_df = versions_df.join(among, list(self.keys), "semi")
        return (
            self._newest(versions_df)
            if len(live_ids) > 1
            else versions_df.drop("batch")
        )

    def _parts(self, last_batch_id: int) -> Iterable[int]:
        return range(
            max(last_batch_id - last_batch_id % self.compact_every, INITIAL_BATCH_ID),
            last_batch_id + 1,
        )

    def _newest(self, versions_df: DataFrame) -> DataFrame:
        latest_row = max_by(struct(*self.schema.names), "batch").alias("newest")
        return versions_df.groupBy(*self.keys).agg(latest_row).select("newest.*")


def customer_bucket() -> Column:
    """Return the hash ``bucket`` column used to sort a log for efficient customer lookups."""
    return pmod(F.hash("customer_id"), lit(CUSTOMER_BUCKETS)).alias("bucket")


def is_in_customer_buckets(customers_df: DataFrame) -> Column:
    """Return a pushdown predicate that skips buckets containing none of the given customers."""
    bucket_ids_sql = customers_df.agg(
        array_join(collect_set(customer_bucket()), ",")
    ).first()[0]
    return expr(f"bucket IN ({bucket_ids_sql or 'NULL'})")
