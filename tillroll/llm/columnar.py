"""Helpers for tasks that work on Arrow batches with NumPy."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# An odd multiplier with well-distributed bits: 2**64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit values."""
    mixed = values * HASH_MULTIPLIER
    mixed ^= mixed >> np.uint64(32)
    return mixed


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal keys."""
    is_start = np.zeros(len(keys[0]), bool)
    is_start[:1] = True
    for key in keys:
        is_start[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(is_start)


def run_lengths(starts: np.ndarray, total: int) -> np.ndarray:
    """Return the length of each run, given the start indices and the total length."""
    return np.diff(starts, append=total)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def chunk_by_weight(weights: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Return consecutive index ranges, each weighing under ``limit`` excluding its last item."""
    offsets = np.cumsum(weights, dtype=np.int64) - weights
    return pairwise([*run_starts(offsets // limit).tolist(), len(weights)])


def lookup_sorted(
    keys: np.ndarray, values: np.ndarray, queries: np.ndarray, absent: int
) -> np.ndarray:
    """Look up each query in the sorted ``keys``; return its value, or ``absent`` if missing."""
    if not len(keys):
        return np.full(len(queries), absent)
    indices = np.minimum(np.searchsorted(keys, queries), len(keys) - 1)
    return np.where(keys[indices] == queries, values[indices], absent)


def to_list_array(values: np.ndarray | pa.Array, starts: np.ndarray) -> pa.ListArray:
    """Build a list array by splitting ``values`` at the offsets in ``starts``."""
    return pa.ListArray.from_arrays(
        np.append(starts, len(values)).astype(np.int32), values
    )


def to_binary_array(data: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Build a binary array by splitting ``data`` into values of the given byte sizes."""
    offsets = np.append(0, np.cumsum(sizes)).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(sizes), buffers)


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split the batches into blocks with about ``target_bytes`` of ``text`` each."""
    for batch in batches:
        for start, end in chunk_by_weight(
            pc.binary_length(batch["text"]).to_numpy(), target_bytes
        ):
            yield batch.slice(start, end - start)


def concat_text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated text bytes, padded for 8-byte reads, and the text offsets."""
    offsets = np.append(
        0, np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    )
    joined = pc.binary_join(
        to_list_array(texts, np.zeros(1)), pa.scalar(b"", texts.type)
    )[0].as_py()
    return np.frombuffer(joined + bytes(8), np.uint8), offsets
