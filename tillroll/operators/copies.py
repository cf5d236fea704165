"""Deduplicate messages and requests that were delivered more than once."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf


def deduplicate_by_key(df: DataFrame, *key_cols: str) -> DataFrame:
    """Return one row per key, assuming rows with the same key are identical.

    Streaming state stores only the keys and never expires them: with a watermark, a late
    duplicate could be counted twice, or a late original dropped.
    """
    if not df.isStreaming:
        return df.distinct()
    return df.filter(_is_first_in_batch(key_cols)).dropDuplicates(list(key_cols))


def _is_first_in_batch(key_cols: Sequence[str]) -> Column:
    """Return whether a row is the first occurrence of its key within an Arrow batch.

    Unlike ``distinct``, streaming deduplication has no map-side aggregation before the shuffle,
    so a producer stuck in a retry loop would otherwise overload a single task.
    """

    @arrow_udf("boolean")
    def is_first_occurrence(*columns: pa.Array) -> pa.Array:
        row_indices = np.arange(len(columns[0]))
        batch = pa.table([row_indices, *columns], names=["place", *key_cols])
        first_rows = batch.group_by(list(key_cols), use_threads=False).aggregate(
            [("place", "min")]
        )
        return pa.array(np.isin(row_indices, first_rows["place_min"].to_numpy()))

    return is_first_occurrence.asNondeterministic()(*key_cols)
