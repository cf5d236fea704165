"""Best-fit packing of documents into training sequences, with source and cluster constraints.

Only documents longer than a sequence are split (Ding et al., 2024). Chunks are hash-partitioned
into shards of bounded size, so every shard gets the same mix regardless of source or cluster skew.
Partially filled sequences are then pooled across shards and repacked. Packing shuffles only chunk
lengths and keys; the text is joined to the final plan.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    coalesce,
    col,
    count,
    explode,
    expr,
    least,
    lit,
    lower,
    octet_length,
    pmod,
    posexplode,
    regexp_extract_all,
    sequence,
    when,
    xxhash64,
)

from tillroll.llm import corpus
from tillroll.llm.columnar import concat_text_bytes, chunk_by_weight
from tillroll.llm.fingerprints import BLOCK_BYTES
from tillroll.llm.jaccard_join import near_duplicate_components
from tillroll.llm.parity_sketch import JaccardSimilarity
from tillroll.llm.staging import stage

SHARD_PIECES = 2048
COPIES_AT_ONCE = 1 << 16

_CHUNK_COLUMNS = ("doc_id", "row_key", "source", "cluster", "copy", "piece", "n_words")
_PLACEMENT_COLUMNS = ("sequence_id", "offset", "sequence_words")


@dataclass(slots=True)
class Bin:
    """A sequence being packed, with bitmasks of the sources and clusters it no longer accepts."""

    used: int = 0
    full_sources: int = 0
    clusters: int = 0


def pack_documents(
    docs: DataFrame,
    capacity: int = 2048,
    per_source: int = 2,
    source: str = "source",
    cluster: str | JaccardSimilarity | None = None,
) -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` words.

    A sequence holds at most ``per_source`` chunks with the same value in the ``source`` column, and
    at most one chunk per duplicate cluster. ``cluster`` is either a column name or the similarity
    used to group lowercased texts as near duplicates. By default, texts with the same lowercased
    words form a cluster.

    Returns one row per chunk with ``doc_id``, the zero-based chunk index ``piece``, ``source``,
    ``n_words``, ``sequence_id``, the ``offset`` within that sequence, the sequence's total
    ``sequence_words``, and the chunk's ``text``. Concatenating a document's chunks in order
    reproduces its text. The plan is independent of input row order.

    Null text is treated as empty, and a text without words yields one chunk with no sequence. A
    null source or cluster never conflicts. Every row is packed, including duplicates and rows with
    a null id; ties on length are broken by a hash. Empty input gives empty output, and other
    columns are ignored.
    """
    if capacity < 1 or per_source < 1:
        raise ValueError("capacity and per_source must be positive")
    word_counts = stage(_count_words(docs, source, cluster))
    chunks = _explode_chunks(word_counts, capacity)
    n_chunks = (
        word_counts.agg(
            F.sum(col("copies") * (_last_chunk_index(capacity) + 1))
        ).first()[0]
        or 0
    )
    n_shards = n_chunks // SHARD_PIECES + 1
    shard_id = pmod(xxhash64(*_CHUNK_COLUMNS), lit(n_shards))
    schema = ", ".join(
        map(
            " ".join, [*chunks.dtypes, *((name, "long") for name in _PLACEMENT_COLUMNS)]
        )
    )
    shards = chunks.withColumn("shard", shard_id).groupBy("shard")
    plan = shards.applyInArrow(
        lambda shard: _pack_shard(shard, capacity, per_source), schema
    )
    plan = _repack(plan, n_shards, capacity, per_source)

    join_keys = ["row_key", "id_hash", "piece"]
    id_hash = F.hash(corpus.doc_id()).alias("id_hash")
    exploded_text = posexplode(_split_into_chunks(col("text"), capacity)).alias(
        "piece", "text"
    )
    texts = docs.select(corpus.row_key(), id_hash, corpus.text_or_empty()).select(
        *join_keys[:2], exploded_text
    )
    packed = plan.select("*", id_hash).join(texts.dropDuplicates(join_keys), join_keys)
    return packed.select(
        "doc_id", "piece", "source", "n_words", *_PLACEMENT_COLUMNS, "text"
    )


def pack_best_fit(
    items: Iterable[tuple[int, int, int]], capacity: int, per_source: int
) -> list[tuple[int, int]]:
    """Return the bin and offset assigned to each (size, source bit, cluster bit) item.

    A bit of 0 never conflicts. Open bins are sorted by remaining capacity. The search starts at the
    first bin that fits the item and continues until it finds one without a conflict.
    """
    bins: list[Bin] = []
    open_bins: list[tuple[int, int]] = []
    source_counts, placements = Counter(), []
    for size, source, cluster in items:
        for index in range(bisect_left(open_bins, (size, 0)), len(open_bins)):
            target_bin = bins[bin_id := open_bins[index][1]]
            if not (target_bin.full_sources & source or target_bin.clusters & cluster):
                del open_bins[index]
                break
        else:
            bin_id = len(bins)
            bins.append(target_bin := Bin())
        placements.append((bin_id, target_bin.used))
        target_bin.used += size
        target_bin.clusters |= cluster
        source_counts[bin_id, source] += 1
        if source_counts[bin_id, source] == per_source:
            target_bin.full_sources |= source
        if target_bin.used < capacity:
            insort(open_bins, (capacity - target_bin.used, bin_id))
    return placements


def _count_words(
    docs: DataFrame, source: str, cluster: str | JaccardSimilarity | None
) -> DataFrame:
    """Return document metadata with ``n_words``, counting identical rows in ``copies``."""
    if isinstance(cluster, JaccardSimilarity):
        word_counts = _count_words(docs, source, "doc_id").drop("cluster")
        return word_counts.join(_cluster_near_duplicates(docs, cluster), "row_key")
    keyed_docs = docs.select(
        corpus.doc_id(),
        corpus.row_key(),
        col(source).cast("string").alias("source"),
        (col(cluster) if cluster else corpus.words(corpus.text_or_empty())).alias(
            "cluster"
        ),
        corpus.text_bytes(),
    )
    cluster_key = col("cluster") if cluster else lower(array_join("cluster", " "))
    cluster_hash = when(col("cluster").isNotNull(), xxhash64(cluster_key))
    n_words = arrow_udf(_word_counts, "int")("text") if cluster else F.size("cluster")
    metadata = keyed_docs.withColumns(
        {"cluster": cluster_hash, "n_words": n_words}
    ).drop("text")
    return metadata.groupBy(*metadata.columns).agg(count("*").alias("copies"))


def _word_counts(texts: pa.Array) -> pa.Array:
    """Count the words in each text without materializing them."""
    counts = [np.empty(0, np.int64)]
    for start, end in chunk_by_weight(pc.binary_length(texts).to_numpy(), BLOCK_BYTES):
        data, offsets = concat_text_bytes(texts.slice(start, end - start))
        in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        is_word_start = in_word.copy()
        is_word_start[1:] &= ~in_word[:-1]
        is_word_start[offsets] = in_word[offsets]
        counts.append(np.diff(np.searchsorted(np.flatnonzero(is_word_start), offsets)))
    return pa.array(np.concatenate(counts), pa.int32())


def _cluster_near_duplicates(
    docs: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Map each ``row_key`` to its near-duplicate ``cluster``.

    The row key serves as the document id so that rows with a null id are clustered too.
    """
    text = lower(corpus.text_or_empty()).alias("text")
    keyed_docs = docs.select(corpus.row_key().alias("doc_id"), text)
    components = near_duplicate_components(keyed_docs, similarity).select(
        "doc_id", "component_id"
    )
    return components.toDF("row_key", "cluster").distinct()


def _last_chunk_index(capacity: int) -> Column:
    return expr(f"int(greatest(n_words - 1, 0) DIV {capacity})")


def _explode_chunks(word_counts: DataFrame, capacity: int) -> DataFrame:
    """Return one row per copy and chunk, exploding copies in two steps to bound array size."""
    last_copy = col("copies") - 1
    batch_starts = sequence(lit(0), last_copy, lit(COPIES_AT_ONCE))
    copy_indices = sequence(
        "first", least(col("first") + COPIES_AT_ONCE - 1, last_copy)
    )
    n_words = least(col("n_words") - col("piece") * capacity, lit(capacity))
    return (
        word_counts.withColumn("first", explode(batch_starts))
        .withColumn("copy", explode(copy_indices))
        .withColumn("piece", explode(sequence(lit(0), _last_chunk_index(capacity))))
        .withColumn("n_words", n_words.cast("long"))
        .select(*_CHUNK_COLUMNS)
    )


def _repack(
    plan: DataFrame, n_shards: int, capacity: int, per_source: int
) -> DataFrame:
    """Repartition partially filled sequences by sequence id into new shards and repack them.

    Repeats until they fit in one shard or the shard count stops halving, which keeps the total
    work linear.
    """
    completed = []
    is_partial = coalesce(col("sequence_words") < capacity, lit(False))
    while True:
        staged_plan = stage(plan)
        completed.append(staged_plan.filter(~is_partial))
        partial_sequences = staged_plan.filter(is_partial)
        prev_n_shards = n_shards
        n_shards = partial_sequences.count() // SHARD_PIECES + 1
        shard_id = pmod(xxhash64("sequence_id", lit(n_shards)), lit(n_shards))
        shards = partial_sequences.withColumn("shard", shard_id).groupBy("shard")
        plan = shards.applyInArrow(
            lambda shard: _repack_shard(shard, capacity, per_source), staged_plan.schema
        )
        if n_shards == 1 or 2 * n_shards > prev_n_shards:
            return reduce(lambda acc, df: acc.unionByName(df), completed, plan)


def _split_into_chunks(text: Column, capacity: int) -> Column:
    chunk_pattern = f"{corpus.WHITESPACE_PATTERN}*+(?:{corpus.WORD_PATTERN}+{corpus.WHITESPACE_PATTERN}*+){{1,{capacity}}}+"
    may_exceed_capacity = (octet_length(text) > 2 * capacity) & text.rlike(
        corpus.WORD_PATTERN
    )
    return when(
        may_exceed_capacity, regexp_extract_all(text, lit(chunk_pattern), 0)
    ).otherwise(array(text))


def _assign_conflict_bits(values: list, max_per_bin: int) -> list[int]:
    """Map each non-null value occurring more than ``max_per_bin`` times to a unique bit, else 0."""
    frequent = (
        value
        for value, n in Counter(values).items()
        if value is not None and n > max_per_bin
    )
    bit_by_value = {value: 1 << index for index, value in enumerate(frequent)}
    return [bit_by_value.get(value, 0) for value in values]


def _pack_shard(
    shard: pa.Table, capacity: int, per_source: int, *sort_cols: str
) -> pa.Table:
    """Pack chunks ordered by ``sort_cols``, then longest first.

    Chunks without words get null placement columns.
    """
    sort_keys = [
        *((name, "ascending") for name in sort_cols),
        ("n_words", "descending"),
    ]
    tiebreakers = [
        (name, "ascending")
        for name in ("row_key", "source", "cluster", "copy", "piece")
    ]
    chunks = shard.sort_by([*sort_keys, *tiebreakers]).select(_CHUNK_COLUMNS)
    sizes = [size for size in chunks["n_words"].to_pylist() if size]
    source_bits = _assign_conflict_bits(chunks["source"].to_pylist(), per_source)
    cluster_bits = _assign_conflict_bits(chunks["cluster"].to_pylist(), 1)
    placements = pack_best_fit(
        zip(sizes, source_bits, cluster_bits), capacity, per_source
    )
    bins, offsets = np.array(placements, np.int64).reshape(-1, 2).T
    columns = (
        shard["shard"][0].as_py() << 32 | bins,
        offsets,
        np.bincount(bins, sizes)[bins],
    )
    null_padding = pa.nulls(len(chunks) - len(sizes), pa.int64())
    for name, values in zip(_PLACEMENT_COLUMNS, columns):
        chunks = chunks.append_column(
            name, pa.chunked_array([values.astype(np.int64), null_padding])
        )
    return chunks


def _repack_shard(shard: pa.Table, capacity: int, per_source: int) -> pa.Table:
    """Repack whole sequences, reusing their ids, unless that would need more sequences.

    Conflicts leave short chunks in nearly empty sequences, so this also tries packing those first.
    """
    sequence_ids = np.unique(shard["sequence_id"].to_numpy())
    candidates = (
        _pack_shard(shard, capacity, per_source, *sort_cols)
        for sort_cols in ([], ["sequence_words"])
    )
    packed = min(candidates, key=lambda chunks: len(chunks["sequence_id"].unique()))
    packed_ids, bins = np.unique(packed["sequence_id"].to_numpy(), return_inverse=True)
    if len(packed_ids) > len(sequence_ids):
        return shard.select(packed.column_names)
    return packed.set_column(
        len(_CHUNK_COLUMNS), "sequence_id", pa.array(sequence_ids[bins])
    )
