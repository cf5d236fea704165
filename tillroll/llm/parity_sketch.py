"""Parity sketches for sets of word shingles.

Each shingle flips the sketch bit indexed by its hash. Shingles shared by two sets cancel out, so
the Hamming distance between sketches is a lower bound on the size of the sets' symmetric
difference. The bound still holds when sketches are folded to fewer bits. If sketches are split into
partitions, a symmetric difference of size d affects at most d of them, so by the pigeonhole
principle at least one of any d + 1 partitions is identical.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from xxhash import xxh3_64_intdigest

from tillroll.llm.columnar import HASH_MULTIPLIER, mix64, run_starts

# Extra partitions beyond the pigeonhole minimum let a set skip its most frequent join keys.
PARTS_PER_DIFFERENCE = 1.5
EXTRA_PARTS = 16


@dataclass(frozen=True)
class JaccardSimilarity:
    """Shingle size and similarity threshold for near-duplicate texts.

    Two texts match if their sets of ``words``-word shingles have a Jaccard similarity of at least
    ``percent`` percent.
    """

    words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError("words must be positive and percent between 1 and 100")

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        """Return the text's set of word shingles, lowercasing ASCII letters only.

        A non-blank text with fewer words than the shingle size yields a single shingle.
        """
        words = text.lower().split()
        return set(
            zip(*(words[offset:] for offset in range(min(self.words, len(words)))))
        )

    def hashes(self, text: bytes) -> np.ndarray:
        """Return sorted, distinct 64-bit shingle hashes: the set bits of the unfolded sketch."""
        words = text.lower().split()
        word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
        hashes = word_hashes
        for offset in range(1, min(self.words, len(words))):
            hashes = hashes[:-1] * HASH_MULTIPLIER + word_hashes[offset:]
        hashes = np.sort(mix64(hashes))
        return hashes[run_starts(hashes)]

    def allows(
        self, diff_size: np.ndarray | int, total_size: np.ndarray | int
    ) -> np.ndarray | bool:
        """Return whether two sets match, given their symmetric difference size and summed sizes."""
        return diff_size * (100 + self.percent) <= total_size * (100 - self.percent)

    def reach(self, size: int) -> int:
        """Return the maximum symmetric difference between a set of this size and any match."""
        return size * (100 - self.percent) // self.percent

    def part_keys(self, hashes: np.ndarray) -> list[np.ndarray]:
        """Return the join keys of a set's partitions for each size band where it could match.

        Bands double in size, and a pair is joined in the band of its larger set. Under any
        consistent key ordering, matching sets share a key among the first ``reach + 1`` of each.
        """
        if not len(hashes):
            return []
        max_match_size = len(hashes) * 100 // self.percent
        bands = range(len(hashes).bit_length(), max_match_size.bit_length() + 1)
        return [self._band_keys(hashes, band) for band in bands]

    def _band_keys(self, hashes: np.ndarray, band: int) -> np.ndarray:
        """Compute a join key for each non-empty partition by XORing the indices of its set bits."""
        n_partitions = (
            math.ceil(PARTS_PER_DIFFERENCE * self.reach(1 << band)) + EXTRA_PARTS
        )
        partition_ids = (hashes >> np.uint64(32)) * np.uint64(
            n_partitions
        ) >> np.uint64(32)
        keys = np.bitwise_xor.reduceat(hashes, run_starts(partition_ids))
        if len(keys) <= self.reach(len(hashes)):
            # Matching sets with so few keys could differ in all of them, so add a shared key.
            keys = np.append(keys, np.uint64(0))
        return keys + np.uint64(band)


def build_parity_sketches(hash_sets: list[np.ndarray], n_words: int) -> np.ndarray:
    """Build one sketch of ``n_words`` 64-bit words for each set of hashes."""
    n_bits = 64 * n_words
    flip_counts = (
        np.bincount(hashes.view(np.int64) % n_bits, minlength=n_bits)
        for hashes in hash_sets
    )
    return np.stack([np.packbits(counts & 1) for counts in flip_counts]).view(np.uint64)


def hamming_distances(sketch: np.ndarray, other_sketches: np.ndarray) -> np.ndarray:
    """Return the Hamming distance from a folded sketch to each of ``other_sketches``."""
    return np.bitwise_count(other_sketches ^ sketch).sum(axis=1, dtype=np.int64)
