"""Near-duplicate detection: an exact Jaccard self-join on word shingles using parity sketches.

1. Exact duplicates are represented by the row with the smallest id.
2. Sketch parts are joined per size band. A text's *probes* (join keys) are those of its rarest
   parts that other texts share, so most texts have none, even if they contain boilerplate.
3. Texts connected by probes form a candidate group (``family``), which is split into task-sized
   chunks (``hand``). Within a chunk, pairs are pruned by Hamming distance and verified on their
   shingles. Only edges between different components are checked, so a cluster of near-duplicates
   is never expanded into all its pairs.
4. Chunks of the same group are then compared, using only texts that share a probe across
   components.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    length,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tillroll.llm import corpus
from tillroll.llm.columnar import to_list_array, iter_text_blocks
from tillroll.llm.components import merge_roots, map_to_roots, union_find
from tillroll.llm.fingerprints import (
    BLOCK_BYTES,
    make_doc_frequency_lookup,
    find_shared_fingerprints,
)
from tillroll.llm.parity_sketch import (
    JaccardSimilarity,
    build_parity_sketches,
    hamming_distances,
)
from tillroll.llm.staging import (
    bucket_count,
    stage,
    stage_sparse,
    with_group_aggregates,
)

BUCKET_BYTES = 16 << 20
HAND_TEXTS = 512
CHUNK_BYTES = 8 << 20
# About this many texts of a large candidate group are replicated to all its chunks to connect them.
ENVOYS = 16
MAX_SKETCH_WORDS = 1024

_KEYS = ["doc_id", "row_key"]
NODE_TYPE = "struct<doc_id: long, row_key: long>"
PROBED_SCHEMA = (
    "doc_id long, row_key long, n_shingles long, probes array<long>, text binary"
)


def near_duplicate_components(
    docs: DataFrame, similarity: JaccardSimilarity = JaccardSimilarity()
) -> DataFrame:
    """Return ``doc_id``, ``row_key``, ``n_shingles`` and ``component_id`` for each row.

    ``component_id`` is the smallest id in the row's connected component, including its own. There
    are no false negatives at any text length, and the similarity threshold is inclusive.

    Texts that are null or have no words never match. Neither do rows with a null id, which get a
    null component. Rows with the same id are each compared by their own text. Empty input gives
    empty output, and other columns are ignored.
    """
    return _assign_roots(docs, similarity).select(
        "doc_id", "row_key", "n_shingles", col("root.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: JaccardSimilarity = JaccardSimilarity()
) -> DataFrame:
    """Keep the row with the smallest id in each component, with all its columns.

    Rows with no matches are kept. Rows with the same id and text are deduplicated.
    """
    duplicates = (
        _assign_roots(docs, similarity)
        .filter(col("root") != _node_struct())
        .select(*_KEYS)
    )
    retained = corpus.wrap_with_row_key(docs).join(duplicates, _KEYS, "left_anti")
    return retained.dropDuplicates(_KEYS).select("row.*")


def _node_struct() -> Column:
    return struct(*_KEYS)


def _assign_roots(docs: DataFrame, similarity: JaccardSimilarity) -> DataFrame:
    """Return the manifest with ``n_shingles`` and the ``root`` node of each row."""
    manifest = stage(corpus.build_manifest(docs))
    first_rows = corpus.get_first_per_digest(manifest)
    buckets = bucket_count(
        docs.sparkSession, corpus.total_bytes(manifest), BUCKET_BYTES
    )
    texts = docs.select(corpus.doc_id(), corpus.row_key(), corpus.text_bytes())
    unique_texts = texts.join(
        first_rows.select("first.row_key"), "row_key"
    ).dropDuplicates(_KEYS)
    count_cols = ("n_shingles", "n_spare")
    shared = find_shared_fingerprints(
        unique_texts, partial(_compute_part_keys, similarity), buckets, count_cols
    )
    # A text with at most n_spare shared parts has no probes, so skip recomputing its sketch.
    is_pruned = F.size("shared") <= col("n_spare")
    probe_input = unique_texts.join(shared, "row_key", "left").select(
        *_KEYS,
        when(is_pruned, col("n_shingles")).alias("n_shingles"),
        when(is_pruned, None).otherwise(col("shared")).alias("shared"),
        when(is_pruned, lit(b"")).otherwise(col("text")).alias("text"),
    )
    probed = stage(
        probe_input.mapInArrow(
            partial(_select_probes, similarity, buckets), PROBED_SCHEMA
        )
    )
    roots = _link_candidates(probed.filter(col("text").isNotNull()), similarity)

    assignments = probed.select(
        _node_struct().alias("first"), _node_struct().alias("root"), "n_shingles"
    )
    assignments = (
        map_to_roots(assignments, "root", roots).join(first_rows, "first").drop("first")
    )
    with_id = manifest.filter(col("doc_id").isNotNull()).join(assignments, "digest")
    without_id = texts.filter(col("doc_id").isNull()).mapInArrow(
        partial(_count_shingles, similarity),
        "doc_id long, row_key long, n_shingles long",
    )
    root = coalesce(when(col("n_shingles") > 0, col("root")), _node_struct())
    return with_id.unionByName(without_id, allowMissingColumns=True).withColumn(
        "root", root
    )


def _link_candidates(candidates: DataFrame, similarity: JaccardSimilarity) -> DataFrame:
    """Return the node-to-root mapping for the texts that have probes."""
    texts = candidates.select(_node_struct().alias("node"), "text")
    postings = candidates.select(
        _node_struct().alias("node"), explode("probes").alias("probe")
    )
    with_min_node = with_group_aggregates(postings, "probe", F.min("node").alias("a"))
    candidate_groups = union_find(with_min_node.select("a", col("node").alias("b")))

    weight = greatest(length("text"), lit(CHUNK_BYTES // HAND_TEXTS)).alias("weight")
    members = texts.select("node", col("node").alias("family"), weight)
    members = _assign_chunks(
        map_to_roots(members, "family", candidate_groups), "family"
    )
    members = stage_sparse(members.filter("n_texts > 1"))
    is_replicated = pmod(F.hash("node"), col("n_texts")) < ENVOYS
    chunk_ids = when(is_replicated, sequence(lit(0), col("n_hands") - 1)).otherwise(
        array("hand")
    )
    assignments = members.select(
        "node", "family", explode(chunk_ids).alias("hand")
    ).select(
        "node", col("node").alias("root"), xxhash64("family", "hand").alias("meeting")
    )
    roots = union_find(_verify_candidates(assignments, texts, similarity))

    multi_chunk = members.filter(col("n_hands") > 1)
    if multi_chunk.isEmpty():
        return roots
    multi_chunk = multi_chunk.select(
        "node", "family", "weight", col("node").alias("root")
    )
    assignments = _replicate_across_chunks(
        map_to_roots(multi_chunk, "root", roots), postings
    )
    return merge_roots(
        roots, union_find(_verify_candidates(assignments, texts, similarity))
    )


def _assign_chunks(members: DataFrame, group: str) -> DataFrame:
    """Add each member's chunk index (``hand``) and its group's ``n_texts`` and ``n_hands``."""
    n_chunks = ceil(F.sum("weight") / CHUNK_BYTES).alias("n_hands")
    with_counts = with_group_aggregates(
        members, group, count("*").alias("n_texts"), n_chunks
    )
    return with_counts.withColumn("hand", pmod(xxhash64("node"), "n_hands"))


def _replicate_across_chunks(members: DataFrame, postings: DataFrame) -> DataFrame:
    """Assign each text to every chunk pair (``meeting``) where it shares a probe across components.

    Large components get dedicated chunks, so their chunks are never compared with each other.
    """
    weighted = with_group_aggregates(
        members, "root", F.sum("weight").alias("root_weight")
    )
    large_root = when(col("root_weight") >= CHUNK_BYTES // 2, col("root"))
    subgroups = weighted.withColumn("pile", xxhash64("family", large_root))
    chunked = _assign_chunks(subgroups, "pile").select(
        "node", "root", xxhash64("pile", "hand").alias("hand")
    )
    postings = stage_sparse(postings.join(chunked, "node"))
    root_ranges = postings.groupBy("probe", col("hand").alias("other")).agg(
        F.min("root").alias("lowest"), F.max("root").alias("highest")
    )
    cross_component = postings.join(root_ranges, "probe").filter(
        "root != lowest OR root != highest"
    )
    chunk_pair_key = xxhash64(least("hand", "other"), greatest("hand", "other"))
    return cross_component.select(
        "node", "root", chunk_pair_key.alias("meeting")
    ).distinct()


def _verify_candidates(
    assignments: DataFrame, texts: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    grouped = assignments.join(texts, "node").groupBy("meeting")
    return grouped.applyInArrow(
        lambda group: _find_spanning_edges(group, similarity),
        f"a {NODE_TYPE}, b {NODE_TYPE}",
    )


def _compute_part_keys(
    similarity: JaccardSimilarity, texts: pa.Array
) -> tuple[np.ndarray, ...]:
    """Return row indices, part keys, and per-text counts of shingles and parts beyond the rarest."""
    keys, counts = [np.empty(0, np.uint64)], []
    for text in texts.to_pylist():
        hashes = similarity.hashes(text)
        keys += (bands := similarity.part_keys(hashes))
        n_spare = min(map(len, bands), default=0) - similarity.reach(len(hashes)) - 1
        counts.append((sum(map(len, bands)), len(hashes), max(n_spare, 0)))
    n_keys, sizes, spare_counts = np.array(counts, np.int64).reshape(-1, 3).T
    return (
        np.repeat(np.arange(len(texts)), n_keys),
        np.concatenate(keys),
        sizes,
        spare_counts,
    )


def _select_probes(
    similarity: JaccardSimilarity, buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count each text's shingles and select its probes. ``text`` is set to null if it has none."""
    for block in iter_text_blocks(batches, BLOCK_BYTES):
        get_doc_freqs = make_doc_frequency_lookup(block, buckets)
        sizes = block["n_shingles"].to_pylist()
        starts = []
        probe_keys = []
        for row, size in enumerate(sizes):
            starts.append(len(probe_keys))
            if size is not None:
                continue
            hashes = similarity.hashes(block["text"][row].as_py())
            sizes[row] = len(hashes)
            for band in similarity.part_keys(hashes):
                keys = band.view(np.int64)
                doc_freqs = get_doc_freqs(keys)
                rarest = np.lexsort((keys, doc_freqs))[
                    : similarity.reach(len(hashes)) + 1
                ]
                probe_keys += keys[rarest[doc_freqs[rarest] > 1]].tolist()
        probes = to_list_array(np.array(probe_keys, np.int64), np.array(starts))
        has_no_probes = probes.value_lengths().to_numpy() == 0
        text = block["text"].take(pa.array(np.arange(len(block)), mask=has_no_probes))
        key_columns = {name: block[name] for name in ("doc_id", "row_key")}
        yield pa.record_batch(
            {**key_columns, "n_shingles": sizes, "probes": probes, "text": text}
        )


def _count_shingles(
    similarity: JaccardSimilarity, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches, BLOCK_BYTES):
        sizes = [len(similarity.hashes(text)) for text in block["text"].to_pylist()]
        yield block.drop_columns("text").append_column(
            "n_shingles", pa.array(sizes, pa.int64())
        )


def _find_spanning_edges(group: pa.Table, similarity: JaccardSimilarity) -> pa.Table:
    """Return a spanning forest of the matches in one comparison group, as edges between roots."""
    texts, root_ids = group["text"].to_pylist(), {}
    roots = (tuple(root.values()) for root in group["root"].to_pylist())
    components = np.array([root_ids.setdefault(root, len(root_ids)) for root in roots])
    hash_sets = [similarity.hashes(text) for text in texts]
    sizes = np.array([len(hashes) for hashes in hash_sets])
    sketches = build_parity_sketches(
        hash_sets, min(int(sizes.mean()) // 16 + 1, MAX_SKETCH_WORDS)
    )

    def is_match(a: int, b: int) -> bool:
        difference = np.setxor1d(hash_sets[a], hash_sets[b], assume_unique=True)
        if not similarity.allows(len(difference), sizes[a] + sizes[b]):
            return False
        shingles_a = similarity.shingles(texts[a])
        shingles_b = similarity.shingles(texts[b])
        return similarity.allows(
            len(shingles_a ^ shingles_b), len(shingles_a) + len(shingles_b)
        )

    edges = []
    for a in range(1, len(texts)):
        others = np.flatnonzero(components[:a] != components[a])
        distances = hamming_distances(sketches[a], sketches[others])
        is_candidate = similarity.allows(distances, sizes[a] + sizes[others])
        for b in others[is_candidate][np.argsort(distances[is_candidate])].tolist():
            if components[a] != components[b] and is_match(a, b):
                components[components == components[a]] = components[b]
                edges.append((a, b))
    endpoints = np.array(edges, np.int64).reshape(-1, 2)
    return pa.table(
        {
            "a": group["root"].take(endpoints[:, 0]),
            "b": group["root"].take(endpoints[:, 1]),
        }
    )
