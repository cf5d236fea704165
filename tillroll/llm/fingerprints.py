"""Find the small fraction of fingerprints that occur in more than one document.

Each fingerprint is assigned to a bucket and shuffled as a 32-bit tag, packed into an array with the
others from its block. The bucket count scales with the corpus, so hash collisions rarely make a
unique fingerprint look shared, and these false positives only cost extra verification. Only shared
fingerprints are returned.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, shiftright, struct, when

from tillroll.llm.columnar import (
    to_list_array,
    lookup_sorted,
    run_lengths,
    run_starts,
    iter_text_blocks,
)

BLOCK_BYTES = 4 << 20
# Document frequencies are capped at CROWD. A fingerprint in at least LOCAL_CROWD rows of one block
# is a hot key: its frequency is CROWD everywhere, and those rows are spread out to avoid skew.
CROWD = 1 << 14
LOCAL_CROWD = 32

FingerprintFn = Callable[[pa.Array], tuple[np.ndarray, ...]]


def find_shared_fingerprints(
    texts: DataFrame,
    fingerprint_fn: FingerprintFn,
    n_buckets: int,
    count_cols: Sequence[str] = (),
) -> DataFrame:
    """Return, per ``row_key``, the fingerprints ``shared`` with other rows and their frequencies.

    ``fingerprint_fn`` maps a block of texts to ascending row indices and 64-bit fingerprints.
    All rows containing a fingerprint get the same document frequency (``holders``).

    It then returns one array of per-text counts for each of ``count_cols``, which become columns.
    They are null wherever one entry of ``shared`` might represent several fingerprints.
    """

    def partition_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches, BLOCK_BYTES):
            keys = block["row_key"].to_numpy()
            row_idx, fingerprints, *counts = fingerprint_fn(block["text"])
            yield (
                bucketed := _partition_fingerprints(
                    keys[row_idx], _pack_bucket_tags(fingerprints, n_buckets), n_buckets
                )
            )
            if counts and len(bucketed["tags"].flatten()) == len(fingerprints):
                yield _build_count_batch(keys, counts, n_buckets)

    def extract_count(index: int) -> Column:
        address = col("address")
        count = when(
            shiftright(address, 32) == -1 - index, address.bitwiseAND(0xFFFFFFFF)
        )
        return when(F.count(count) == 1, F.max(count)).alias(count_cols[index])

    bucket_schema = "bucket long, home long, tags array<int>, keys array<long>, crowded array<boolean>"
    freq_schema = "row_key long, address long, holders int"
    doc_freqs = (
        texts.mapInArrow(partition_batches, bucket_schema)
        .groupBy("bucket")
        .applyInArrow(_count_doc_frequencies, freq_schema)
    )
    shared = collect_list(when(col("address") >= 0, struct("address", "holders")))
    return doc_freqs.groupBy("row_key").agg(
        shared.alias("shared"), *map(extract_count, range(len(count_cols)))
    )


def make_doc_frequency_lookup(
    block: pa.RecordBatch, n_buckets: int
) -> Callable[[np.ndarray], np.ndarray]:
    """Build a document frequency lookup for a block joined with :func:`find_shared_fingerprints`."""
    addresses, doc_freqs = (
        field.to_numpy() for field in block["shared"].flatten().flatten()
    )
    shared, first_idx = np.unique(addresses, return_index=True)
    doc_freqs = doc_freqs[first_idx]
    return lambda fingerprints: lookup_sorted(
        shared, doc_freqs, _pack_bucket_tags(fingerprints, n_buckets), absent=1
    )


def _pack_bucket_tags(fingerprints: np.ndarray, n_buckets: int) -> np.ndarray:
    """Reduce each fingerprint to a bucket in the upper 32 bits and a tag in the lower 32."""
    return fingerprints.view(np.int64) % (n_buckets << 32)


def _partition_fingerprints(
    keys: np.ndarray, addresses: np.ndarray, n_buckets: int
) -> pa.RecordBatch:
    """Group by bucket. A hot key keeps one row in its ``home`` bucket; the rest go by row key."""
    order = np.argsort(addresses, kind="stable")
    order = order[run_starts(addresses[order], keys[order])]
    first_idx = run_starts(addresses[order])
    sizes = run_lengths(first_idx, len(order))
    is_hot = np.zeros(len(addresses), bool)
    is_hot[order] = np.repeat(sizes >= LOCAL_CROWD, sizes)
    redistribute = is_hot.copy()
    redistribute[order[first_idx]] = False

    bucket = np.where(redistribute, keys % n_buckets, addresses >> 32)
    order = np.sort(bucket[order] << 32 | order) & 0xFFFFFFFF
    starts = run_starts(bucket[order], addresses[order] >> 32)
    columns = {"tags": addresses.astype(np.int32), "keys": keys, "crowded": is_hot}
    list_columns = {
        name: to_list_array(values[order], starts) for name, values in columns.items()
    }
    first_idx = order[starts]
    return pa.record_batch(
        {
            "bucket": bucket[first_idx],
            "home": addresses[first_idx] >> 32,
            **list_columns,
        }
    )


def _build_count_batch(
    keys: np.ndarray, counts: Sequence[np.ndarray], n_buckets: int
) -> pa.RecordBatch:
    """Build one row per count column. A negative ``home`` exempts it from any bucket's filter."""
    count_ids = np.arange(len(counts))
    tags = np.concatenate(counts).astype(np.int32)
    row_keys = np.tile(keys, len(count_ids))
    columns = {"tags": tags, "keys": row_keys, "crowded": np.zeros(len(tags), bool)}
    list_columns = {
        name: to_list_array(values, count_ids * len(keys))
        for name, values in columns.items()
    }
    bucket = np.full(len(count_ids), keys[0] % n_buckets)
    return pa.record_batch({"bucket": bucket, "home": -1 - count_ids, **list_columns})


def _count_doc_frequencies(bucket: pa.Table) -> pa.Table:
    tags, keys, is_hot = (
        pc.list_flatten(bucket[name]).to_numpy() for name in ("tags", "keys", "crowded")
    )
    home_buckets = np.repeat(
        bucket["home"].to_numpy(), pc.list_value_length(bucket["tags"]).to_numpy()
    )
    addresses = home_buckets << 32 | tags.view(np.uint32)
    order = np.argsort(addresses)
    starts = run_starts(addresses[order])
    sizes = run_lengths(starts, len(order)).astype(np.int32)
    capped_counts = np.minimum(sizes, CROWD)
    capped_counts[np.logical_or.reduceat(is_hot[order], starts)] = CROWD
    doc_freqs = np.empty(len(order), np.int32)
    doc_freqs[order] = np.repeat(capped_counts, sizes)

    keep_mask = (doc_freqs > 1) | (home_buckets < 0)
    return pa.table(
        {"row_key": keys, "address": addresses, "holders": doc_freqs}
    ).filter(keep_mask)
