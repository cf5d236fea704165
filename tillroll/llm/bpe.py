"""Vectorized byte-pair encoding: tokenize greedily, verify, and fall back to exact merging.

A sequence of tokens is a word's encoding if and only if each token encodes to itself and each
adjacent pair encodes to that pair. Greedy longest matches often have that property, and it can be
checked for all pairs at once with a few array operations.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from heapq import heapify, heappop, heappush
from typing import NamedTuple

import numpy as np

from tillroll.llm.columnar import lookup_sorted, concat_ranges

NO_MERGE = np.iinfo(np.int64).max


class MergeTable(NamedTuple):
    """A vocabulary's merge rules as flat arrays. A token pair is keyed by ``left * size + right``.

    For each token, ``births`` is the rank of the merge that creates it (-1 for a base symbol), and
    ``lefts`` and ``rights`` are that merge's inputs. A symbol's id is also the id of the trie node
    for the tokens that start with it.
    """

    size: int
    births: np.ndarray
    lefts: np.ndarray
    rights: np.ndarray
    pairs: np.ndarray
    pair_ranks: np.ndarray
    rank_of: dict[int, int]
    made_by: list[int]
    trie_edges: np.ndarray | None = None
    trie_targets: np.ndarray | None = None
    trie_tokens: np.ndarray | None = None

    def encode(
        self, symbols: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode the non-empty words ending at ``ends``; return the tokens and per-word offsets."""
        starts = np.append(0, ends)[:-1]
        tokens = self.propose(symbols, starts, ends)
        positions = np.flatnonzero(tokens >= 0)
        word_ids = np.searchsorted(ends, positions, "right")
        pair_idx = np.flatnonzero(word_ids[1:] == word_ids[:-1])
        is_valid = self.compatible(
            tokens[positions[pair_idx]], tokens[positions[pair_idx + 1]]
        )
        failed = np.unique(word_ids[pair_idx[~is_valid]])

        fallback_tokens = []
        for start, end in zip(starts[failed].tolist(), ends[failed].tolist()):
            fallback_tokens += self.merge(symbols[start:end].tolist())
        tokens[concat_ranges(starts[failed], (ends - starts)[failed])] = fallback_tokens
        positions = np.flatnonzero(tokens >= 0)
        return tokens[positions], np.searchsorted(positions, starts)

    def propose(
        self, symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Tokenize by greedy longest match; return the token starting at each symbol, or -1."""
        word_ends = np.repeat(ends, ends - starts)
        longest = symbols.copy()
        lengths = np.ones(len(symbols), np.int64)
        positions = np.arange(len(symbols))
        nodes = symbols
        depth = 1
        while len(positions):
            in_bounds = positions + depth < word_ends[positions]
            positions = positions[in_bounds]
            edges = nodes[in_bounds] * self.size + symbols[positions + depth]
            nodes = lookup_sorted(self.trie_edges, self.trie_targets, edges, absent=-1)
            positions = positions[nodes >= 0]
            nodes = nodes[nodes >= 0]
            depth = depth + 1
            is_token = self.trie_tokens[nodes] >= 0
            longest[positions[is_token]], lengths[positions[is_token]] = (
                self.trie_tokens[nodes[is_token]],
                depth,
            )

        tokens = np.full(len(symbols), -1)
        positions = starts
        while len(positions):
            tokens[positions] = longest[positions]
            next_positions = positions + lengths[positions]
            positions = next_positions[next_positions < word_ends[positions]]
        return tokens

    def compatible(
        self, lefts: np.ndarray, rights: np.ndarray, limits: np.ndarray | None = None
    ) -> np.ndarray:
        """Check for each token pair that no merge ranked below the limit crosses its boundary.

        Merges at the boundary are undone in reverse order. The pair this exposes must not take
        priority over the merge just undone. On equal ranks, the leftmost merge applies first.
        """
        is_valid = np.ones(len(lefts), bool)
        pending = np.arange(len(lefts))
        limits = np.full(len(lefts), NO_MERGE) if limits is None else limits
        while len(pending):
            ranks = lookup_sorted(
                self.pairs, self.pair_ranks, lefts * self.size + rights, NO_MERGE
            )
            is_valid[pending[ranks < limits]] = False
            left_ranks = self.births[lefts]
            right_ranks = self.births[rights]
            is_active = (ranks >= limits) & (np.maximum(left_ranks, right_ranks) >= 0)
            undo_left = left_ranks > right_ranks
            limits = np.where(undo_left, left_ranks, right_ranks + 1)[is_active]
            lefts = np.where(undo_left, self.rights[lefts], lefts)[is_active]
            rights = np.where(undo_left, rights, self.lefts[rights])[is_active]
            pending = pending[is_active]
        return is_valid

    def merge(self, tokens: list[int]) -> list[int]:
        """Apply exact BPE merges to a word's symbols in place, by rank and then left to right.

        Each token is stored at the position of its first symbol; other positions are set to -1.
        """
        size = self.size
        get_rank = self.rank_of.get
        n = len(tokens)
        next_pos = list(range(1, n + 1))
        prev_pos = list(range(-1, n))
        ranks = [
            get_rank(left * size + right) for left, right in zip(tokens, tokens[1:])
        ] + [None]
        heap = [rank * n + pos for pos, rank in enumerate(ranks) if rank is not None]
        heapify(heap)
        while heap:
            rank, pos = divmod(heappop(heap), n)
            if ranks[pos] != rank:
                continue
            removed = next_pos[pos]
            tokens[pos], tokens[removed], ranks[pos], ranks[removed] = (
                self.made_by[rank],
                -1,
                None,
                None,
            )
            next_pos[pos] = next_pos[removed]
            prev_pos[next_pos[pos]] = pos
            for left in (prev_pos[pos], pos):
                if left >= 0 and next_pos[left] < n:
                    rank = ranks[left] = get_rank(
                        tokens[left] * size + tokens[next_pos[left]]
                    )
                    if rank is not None:
                        heappush(heap, rank * n + left)
        return tokens


def build_merge_table(
    vocab: Mapping[str, int], merges: Sequence[Sequence[str]]
) -> MergeTable:
    """Build a merge table. Each merge must create a new token from previously defined tokens."""
    size = max(vocab.values()) + 1
    triples = [
        (vocab[left], vocab[right], vocab[left + right]) for left, right in merges
    ]
    left, right, merged = np.array(triples, np.int64).reshape(-1, 3).T
    ranks = np.arange(len(merged))
    token_ranks, lefts, rights = np.full((3, size), -1)
    token_ranks[merged], lefts[merged], rights[merged] = ranks, left, right
    if (token_ranks[merged] != ranks).any() or (
        np.maximum(token_ranks[left], token_ranks[right]) >= ranks
    ).any():
        raise ValueError("every merge must make a new token from earlier ones")

    pairs = left * size + right
    order = np.argsort(pairs)
    rank_by_pair = dict(zip(pairs.tolist(), ranks.tolist()))
    table = MergeTable(
        size,
        token_ranks,
        lefts,
        rights,
        pairs[order],
        order,
        rank_by_pair,
        merged.tolist(),
    )

    # Only tokens that encode to themselves are eligible for greedy matching.
    token_symbols = {
        symbol: (symbol,) for symbol in np.flatnonzero(token_ranks < 0).tolist()
    }
    for (first, second, token), is_reachable in zip(
        triples, table.compatible(left, right, ranks)
    ):
        if is_reachable and first in token_symbols and second in token_symbols:
            token_symbols[token] = token_symbols[first] + token_symbols[second]
    return table._replace(**_build_trie(token_symbols, size))


def _build_trie(
    token_symbols: Mapping[int, tuple[int, ...]], size: int
) -> dict[str, np.ndarray]:
    transitions, token_by_node = {}, {}
    for token, (node, *rest) in token_symbols.items():
        for symbol in rest:
            node = transitions.setdefault(node * size + symbol, size + len(transitions))
        token_by_node[node] = token
    tokens = np.full(size + len(transitions), -1)
    tokens[list(token_by_node)] = list(token_by_node.values())
    edges, nodes = (
        np.array(sorted(transitions.items()), np.int64).reshape(-1, 2).T.copy()
    )
    return {"trie_edges": edges, "trie_targets": nodes, "trie_tokens": tokens}
