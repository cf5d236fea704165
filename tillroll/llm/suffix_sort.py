"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004), vectorized across buckets.

All buckets are processed in lockstep, so each step of either phase is a few array operations.
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

SHALLOW_BYTES = 16
_LEADING_ZEROS = np.array([8 - value.bit_length() for value in range(256)])


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """View each 8-byte window of ``data`` as a big-endian uint64, which preserves sort order."""
    return np.ndarray(len(data) - 7, ">u8", data, strides=(1,))


def compute_suffix_ranks(
    data: np.ndarray, starts: np.ndarray, bucket_sizes: np.ndarray, depth: int
) -> np.ndarray:
    """Return each suffix's rank when sorted by bucket and then by its first ``depth`` bytes.

    ``starts`` holds the suffix offsets, grouped by bucket. Tied suffixes share the lowest rank.
    ``data`` must extend at least ``depth + 8`` bytes from every start offset.
    """
    ranks = np.repeat(np.cumsum(bucket_sizes) - bucket_sizes, bucket_sizes)
    tied = _multikey_quicksort(data, starts, ranks, min(depth, SHALLOW_BYTES))
    if depth > SHALLOW_BYTES and len(tied):
        tails = sliding_window_view(data, depth - SHALLOW_BYTES)[
            starts[tied] + SHALLOW_BYTES
        ]
        ranks[tied] += BlindTries(tails, ranks[tied]).places()
    return ranks


def _multikey_quicksort(
    data: np.ndarray, starts: np.ndarray, ranks: np.ndarray, depth: int
) -> np.ndarray:
    """Refine ``ranks`` by three-way partitioning on 8-byte keys; return the suffixes still tied."""
    key_view = sliding_uint64_view(data)
    n = len(starts)
    # The last write to a group's slot sets its pivot, so shuffling the order randomizes the pivots.
    active = np.random.default_rng(0).permutation(n)
    matched_bytes = np.zeros(n, np.int64)
    pivots = np.empty(n, np.uint64)
    while len(active):
        excess_bits = (np.maximum(matched_bytes + 8 - depth, 0) * 8).astype(np.uint64)
        keys = key_view[starts[active] + matched_bytes] >> excess_bits
        groups = ranks[active]
        pivots[groups] = keys
        below = keys < pivots[groups]
        above = keys > pivots[groups]
        n_below = np.bincount(groups[below], minlength=n)[groups]
        n_at_or_below = np.bincount(groups[~above], minlength=n)[groups]
        groups += np.where(above, n_at_or_below, n_below * ~below)
        ranks[active] = groups
        matched_bytes += 8 * ~(below | above)
        unresolved = (matched_bytes < depth) & (np.bincount(groups)[groups] > 1)
        active = active[unresolved]
        matched_bytes = matched_bytes[unresolved]
    return np.flatnonzero(np.bincount(ranks)[ranks] > 1)


class BlindTries:
    """One binary Patricia trie per group, over the rows of a byte matrix.

    Each node stores only its branching bit index. A lookup tests just those bits, then a single
    comparison with the leaf it reaches determines the insertion point. ``links`` holds the children
    of node ``i`` at ``2i`` and ``2i + 1``, followed by the roots. Leaves are encoded as ``~row``.
    """

    def __init__(self, rows: np.ndarray, groups: np.ndarray) -> None:
        self.rows, self.n_bits = rows, rows.shape[1] * 8
        self.roots = 2 * len(rows) + groups
        self.branch_bits = np.zeros(len(rows), np.int64)
        self.links = np.empty(self.roots.max() + 1, np.int64)
        pending = np.arange(len(rows))
        self.links[self.roots] = ~pending
        while len(pending):
            pending = self._insert(pending)

    def places(self) -> np.ndarray:
        """Return each row's rank, defined as the number of smaller rows in its group."""
        ranks = np.zeros(len(self.rows), np.int64)
        row_ids = np.arange(len(self.rows))
        nodes = self.links[self.roots]
        while (is_internal := nodes >= 0).any():
            row_ids = row_ids[is_internal]
            nodes = nodes[is_internal]
            sides = self._bit(row_ids, self.branch_bits[nodes])
            ranks[row_ids] += (
                sides * np.bincount(nodes[sides == 0], minlength=len(ranks))[nodes]
            )
            nodes = self.links[2 * nodes + sides]
        return ranks

    def _insert(self, row_ids: np.ndarray) -> np.ndarray:
        """Insert at most one new row per edge and return the rows still pending."""
        leaves = ~self.links[self._descend(row_ids, np.full(len(row_ids), self.n_bits))]
        diff = self.rows[row_ids] ^ self.rows[leaves]
        byte_idx = (diff != 0).argmax(axis=1)
        diff_byte = diff[np.arange(len(row_ids)), byte_idx]
        row_ids = row_ids[diff_byte > 0]
        bits = (8 * byte_idx + _LEADING_ZEROS[diff_byte])[diff_byte > 0]

        edges, selected = np.unique(self._descend(row_ids, bits), return_index=True)
        nodes = row_ids[selected]
        sides = self._bit(row_ids[selected], bits[selected])
        self.branch_bits[nodes] = bits[selected]
        self.links[2 * nodes + sides] = ~nodes
        self.links[2 * nodes + 1 - sides] = self.links[edges]
        self.links[edges] = nodes
        return np.delete(row_ids, selected)

    def _descend(self, row_ids: np.ndarray, stop_bits: np.ndarray) -> np.ndarray:
        """Return each row's first edge to a leaf or a node branching at or after its stop bit."""
        edges = self.roots[row_ids]
        active = np.arange(len(row_ids))
        while len(active):
            nodes = self.links[edges[active]]
            can_descend = (nodes >= 0) & (self.branch_bits[nodes] < stop_bits[active])
            active = active[can_descend]
            nodes = nodes[can_descend]
            edges[active] = 2 * nodes + self._bit(
                row_ids[active], self.branch_bits[nodes]
            )
        return edges

    def _bit(self, row_ids: np.ndarray, bits: np.ndarray) -> np.ndarray:
        return self.rows[row_ids, bits >> 3] >> (7 - (bits & 7)) & 1
