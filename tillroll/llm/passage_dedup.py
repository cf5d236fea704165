"""Exact substring deduplication against earlier documents, using a partitioned suffix array.

Every window of ``min_bytes`` bytes has an *anchor* (a minimizer): the smallest hash among its
shorter n-grams. Identical windows have the same anchor, so the suffix array can be partitioned into
one independent bucket per anchor, and a bucket confined to one document needs no sorting. The job

1. excludes exact duplicates of earlier documents from the search,
2. shuffles anchors, about one per 16 bytes, to find those shared between documents,
3. shuffles the text segments with shared anchors to their buckets and sorts the suffixes there,
4. joins the duplicate spans back to their documents and removes them.

Hashes are used only for partitioning; every match is verified on the actual bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, collect_list, lit, struct, when

from tillroll.llm import corpus
from tillroll.llm.columnar import (
    to_binary_array,
    concat_text_bytes,
    to_list_array,
    mix64,
    chunk_by_weight,
    concat_ranges,
    run_lengths,
    run_starts,
    iter_text_blocks,
)
from tillroll.llm.fingerprints import (
    BLOCK_BYTES,
    CROWD,
    make_doc_frequency_lookup,
    find_shared_fingerprints,
)
from tillroll.llm.staging import bucket_count, stage
from tillroll.llm.suffix_sort import sliding_uint64_view, compute_suffix_ranks

BUCKET_BYTES = 16 << 20
STEP_WINDOWS = 1 << 16

SEGMENTS_SCHEMA = "bucket long, anchor int, row_key long, doc_id long, start long, end long, bytes binary"
SPANS_SCHEMA = "row_key long, doc_id long, start long, end long"
RESULT_SCHEMA = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"


class AnchorRuns(NamedTuple):
    """Runs of consecutive windows with the same anchor in a text block's concatenated bytes."""

    rows: np.ndarray
    starts: np.ndarray
    counts: np.ndarray
    anchors: np.ndarray

    def take(self, selector: np.ndarray | slice) -> AnchorRuns:
        """Select runs by index array, boolean mask or slice."""
        return AnchorRuns(*(column[selector] for column in self))


def remove_repeated_passages(docs: DataFrame, min_bytes: int = 50) -> DataFrame:
    """Remove every ``min_bytes``-byte substring that also occurs in a document with a smaller id.

    Returns one row per input row with ``doc_id``, ``n_bytes``, the maximal removed ``spans`` of the
    UTF-8 text (end exclusive), and the ``kept`` bytes, which may be cut mid-character. Matches are
    computed on the original input and never cross document boundaries. Repeats within the first
    document that contains a substring are kept.

    Null text is treated as empty, and long texts are searched without truncation. Rows with the
    same id are not deduplicated against each other, so duplicate rows get the same result. Rows
    with a null id are left unchanged and don't affect other rows. Empty input gives empty output,
    and other columns are ignored.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    manifest = stage(corpus.build_manifest(docs))
    buckets = bucket_count(
        docs.sparkSession, corpus.total_bytes(manifest), BUCKET_BYTES
    )
    first_occurrences = corpus.get_first_per_digest(manifest).select(
        "first.row_key", lit(True).alias("is_first")
    )

    # All three joins use ``row_key`` as the only join key, so the texts are shuffled once.
    texts = docs.select(corpus.row_key(), corpus.doc_id(), corpus.text_bytes())
    texts = texts.join(first_occurrences, "row_key", "left")
    originals = texts.filter("is_first")
    shared_anchors = find_shared_fingerprints(
        originals, partial(_compute_anchors, min_bytes), buckets
    )
    segments = originals.join(shared_anchors, "row_key").mapInArrow(
        partial(_emit_segments, min_bytes, buckets), SEGMENTS_SCHEMA
    )
    spans = segments.groupBy("bucket").applyInArrow(
        lambda bucket: _find_duplicate_spans(bucket, min_bytes), SPANS_SCHEMA
    )
    spans_by_row = spans.groupBy("row_key").agg(
        collect_list(struct("doc_id", "start", "end")).alias("found")
    )

    n_bytes = F.length("text").cast("long")
    is_duplicate = (
        col("is_first").isNull() & col("doc_id").isNotNull() & (n_bytes >= min_bytes)
    )
    full_span = struct(
        "doc_id", lit(0).cast("long").alias("start"), n_bytes.alias("end")
    )
    doc_spans = F.filter("found", lambda span: span.doc_id == col("doc_id"))
    duplicate_spans = (
        when(is_duplicate, array(full_span)).otherwise(doc_spans).alias("covered")
    )
    with_spans = texts.join(spans_by_row, "row_key", "left").select(
        "doc_id", "text", duplicate_spans
    )
    return with_spans.mapInArrow(_remove_spans, RESULT_SCHEMA)


def _hash_windows(
    data: np.ndarray, starts: np.ndarray | slice, length: int
) -> np.ndarray:
    """Hash the ``length``-byte window at each start offset."""
    keys = sliding_uint64_view(data)
    hashes = mix64(keys[starts] >> np.uint64(8 * max(8 - length, 0)))
    for offset in range(8, length, 8):
        hashes = mix64(hashes + keys[min(offset, length - 8) :][starts])
    return hashes.view(np.int64)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _find_anchor_runs(data: np.ndarray, offsets: np.ndarray, length: int) -> AnchorRuns:
    """Return anchor runs covering every window that lies entirely within one text."""
    ngram_size = max(2 * length // 5, 1)
    n_windows = offsets[-1] - length + 1
    forced_starts = np.sort(np.append(offsets, offsets - length + 1))
    starts = [np.empty(0, np.int64)]
    anchors = [np.empty(0, np.int64)]
    for low in range(0, n_windows, STEP_WINDOWS):
        high = min(low + STEP_WINDOWS, n_windows)
        ngram_hashes = _hash_windows(
            data, slice(low, high + length - ngram_size), ngram_size
        )
        min_hashes = _sliding_minimum(ngram_hashes, length - ngram_size + 1)
        is_run_start = np.append(True, min_hashes[1:] != min_hashes[:-1])
        is_run_start[
            forced_starts[slice(*np.searchsorted(forced_starts, [low, high]))] - low
        ] = True
        starts.append(low + np.flatnonzero(is_run_start))
        anchors.append(min_hashes[starts[-1] - low])
    starts = np.concatenate(starts)
    rows = np.searchsorted(offsets, starts, "right") - 1
    runs = AnchorRuns(
        rows, starts, run_lengths(starts, n_windows), np.concatenate(anchors)
    )
    return runs.take(starts + length <= offsets[rows + 1])


def _compute_anchors(length: int, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    runs = _find_anchor_runs(*concat_text_bytes(texts), length)
    return runs.rows, runs.anchors


def _sorted_windows(
    data: np.ndarray, runs: AnchorRuns, doc_ids: np.ndarray, length: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each window's row, start offset and duplicate flag, in batches of anchor buckets.

    A window is a duplicate if it also occurs in a document with a smaller id.
    """
    runs = runs.take(np.argsort(runs.anchors))
    bucket_starts = run_starts(runs.anchors)
    sizes = np.add.reduceat(runs.counts, bucket_starts)
    boundaries = np.append(bucket_starts, len(runs.rows))
    for low, high in chunk_by_weight(sizes, STEP_WINDOWS):
        batch = runs.take(slice(boundaries[low], boundaries[high]))
        rows = np.repeat(batch.rows, batch.counts)
        starts = concat_ranges(batch.starts, batch.counts)
        ids = doc_ids[rows]
        if len(starts) > 2 * STEP_WINDOWS:
            yield rows, starts, ids > _min_id_per_window_chunked(
                data, starts, ids, length
            )
        else:
            ranks = compute_suffix_ranks(data, starts, sizes[low:high], length)
            yield rows, starts, ids > _min_id_by_group(ranks, ids)[ranks]


def _min_id_by_group(groups: np.ndarray, ids: np.ndarray) -> np.ndarray:
    min_ids = np.full(groups.max() + 1, np.iinfo(np.int64).max)
    np.minimum.at(min_ids, groups, ids)
    return min_ids


def _min_id_per_window_chunked(
    data: np.ndarray, starts: np.ndarray, ids: np.ndarray, length: int
) -> np.ndarray:
    """Return the smallest document id for each window of a large bucket, e.g. from periodic text.

    The bucket is sorted in chunks, then the distinct windows from all chunks are sorted together.
    """

    def rank_windows(window_starts: np.ndarray) -> np.ndarray:
        return compute_suffix_ranks(
            data, window_starts, np.array([len(window_starts)]), length
        )

    distinct_starts = starts[:0]
    distinct_indices = np.empty_like(starts)
    for low in range(0, len(starts), STEP_WINDOWS):
        chunk = slice(low, low + STEP_WINDOWS)
        _, first_indices, inverse = np.unique(
            rank_windows(starts[chunk]), return_index=True, return_inverse=True
        )
        distinct_indices[chunk] = inverse + len(distinct_starts)
        distinct_starts = np.append(distinct_starts, starts[chunk][first_indices])
    ranks = rank_windows(distinct_starts)[distinct_indices]
    return _min_id_by_group(ranks, ids)[ranks]


def _merge_spans(
    rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge overlapping or adjacent spans per row. Offsets index all rows' concatenated bytes."""
    order = np.argsort(starts)
    rows = rows[order]
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_span_start = np.ones(len(order), bool)
    is_span_start[1:] = (starts[1:] > max_ends[:-1]) | (rows[1:] != rows[:-1])
    return (
        rows[is_span_start],
        starts[is_span_start],
        max_ends[np.roll(is_span_start, -1)],
    )


def _span_columns(
    block: pa.RecordBatch, doc_offsets: np.ndarray, *spans: np.ndarray
) -> dict[str, np.ndarray | pa.Array]:
    """Build document-relative span columns, given each document's start in ``doc_offsets``."""
    rows, starts, ends = spans
    key_columns = {name: block[name].take(rows) for name in ("row_key", "doc_id")}
    return {
        **key_columns,
        "start": starts - doc_offsets[rows],
        "end": ends - doc_offsets[rows],
    }


def _emit_segments(
    length: int, buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches, BLOCK_BYTES):
        for anchors, spans, content in _block_segments(block, length, buckets):
            partition_keys = {
                "bucket": anchors % buckets,
                "anchor": anchors.astype(np.int32),
            }
            yield pa.record_batch({**partition_keys, **spans, "bytes": content})


def _block_segments(
    block: pa.RecordBatch, length: int, buckets: int
) -> Iterator[tuple]:
    """Yield the anchors, spans and bytes to shuffle. A span with null bytes is a known duplicate.

    A high-frequency anchor would produce an unbounded bucket, so its suffixes are sorted locally
    first. Windows that don't occur under a smaller id in this block are then emitted individually,
    using the hash of the whole window as the anchor.
    """
    data, offsets = concat_text_bytes(block["text"])

    def build_segments(runs: AnchorRuns) -> tuple:
        sizes = runs.counts + length - 1
        spans = _span_columns(
            block, offsets, runs.rows, runs.starts, runs.starts + sizes
        )
        return (
            runs.anchors,
            spans,
            to_binary_array(data[concat_ranges(runs.starts, sizes)], sizes),
        )

    runs = _find_anchor_runs(data, offsets, length)
    doc_frequencies = make_doc_frequency_lookup(block, buckets)(runs.anchors)
    regular_runs = runs.take((doc_frequencies > 1) & (doc_frequencies < CROWD))
    for low, high in chunk_by_weight(regular_runs.counts + length, 16 * STEP_WINDOWS):
        yield build_segments(regular_runs.take(slice(low, high)))

    frequent_runs = runs.take(doc_frequencies == CROWD)
    doc_ids = block["doc_id"].to_numpy()
    for rows, starts, is_duplicate in _sorted_windows(
        data, frequent_runs, doc_ids, length
    ):
        first_starts = starts[~is_duplicate]
        yield build_segments(
            AnchorRuns(
                rows[~is_duplicate],
                first_starts,
                np.ones_like(first_starts),
                _hash_windows(data, first_starts, length),
            )
        )
        duplicate_spans = _merge_spans(
            rows[is_duplicate], starts[is_duplicate], starts[is_duplicate] + length
        )
        spans = _span_columns(block, offsets, *duplicate_spans)
        yield spans["row_key"].to_numpy(), spans, pa.nulls(
            len(spans["start"]), pa.binary()
        )


def _find_duplicate_spans(bucket: pa.Table, length: int) -> pa.Table:
    is_known_duplicate = bucket["bytes"].is_null()
    span_tables = [
        bucket.filter(is_known_duplicate).select(["row_key", "doc_id", "start", "end"])
    ]
    for segments in (
        bucket.filter(pc.invert(is_known_duplicate)).combine_chunks().to_batches()
    ):
        data, offsets = concat_text_bytes(segments["bytes"])
        anchors = segments["anchor"].to_numpy()
        doc_ids = segments["doc_id"].to_numpy()
        runs = AnchorRuns(
            np.arange(len(anchors)),
            offsets[:-1],
            np.diff(offsets) - length + 1,
            anchors,
        )
        doc_offsets = offsets[:-1] - segments["start"].to_numpy()
        for rows, starts, is_duplicate in _sorted_windows(data, runs, doc_ids, length):
            duplicate_spans = _merge_spans(
                rows[is_duplicate], starts[is_duplicate], starts[is_duplicate] + length
            )
            span_tables.append(
                pa.table(_span_columns(segments, doc_offsets, *duplicate_spans))
            )
    return pa.concat_tables(span_tables, promote_options="default")


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches, BLOCK_BYTES):
        data, offsets = concat_text_bytes(block["text"])
        duplicate_spans, row_indices = block["covered"], np.arange(len(block))
        rows = np.repeat(
            row_indices, duplicate_spans.value_lengths().fill_null(0).to_numpy()
        )
        span_bounds = (
            duplicate_spans.flatten().field(name).to_numpy()
            for name in ("start", "end")
        )
        rows, starts, ends = _merge_spans(
            rows, *(bound + offsets[rows] for bound in span_bounds)
        )

        boundaries = np.concatenate(
            [[0], np.column_stack([starts, ends]).ravel(), [len(data)]]
        )
        keep_mask = np.repeat(
            np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries)
        )
        n_removed_bytes = np.bincount(rows, ends - starts, len(block)).astype(np.int64)
        spans = pa.StructArray.from_arrays(
            [starts - offsets[rows], ends - offsets[rows]], ["start", "end"]
        )
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"],
                "n_bytes": np.diff(offsets),
                "spans": to_list_array(spans, np.searchsorted(rows, row_indices)),
                "kept": to_binary_array(
                    data[keep_mask], np.diff(offsets) - n_removed_bytes
                ),
            }
        )
