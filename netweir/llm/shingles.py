"""Word shingle sets, and compact signatures for pruning dissimilar pairs before exact comparison."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from netweir.llm.batches import EncodedWords

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_MIN_BITMAP_BITS = 1024
_BITS_PER_DIFFERENCE = 8


class ShingleFrequencies(NamedTuple):
    """Frequent shingles in ascending hash order, each with a positive frequency level. All others have level 0."""

    shingles: np.ndarray
    levels: np.ndarray

    def rarest(self, shingles: np.ndarray, count: int) -> np.ndarray:
        """Return the `count` rarest shingles of a sorted set, ordered by frequency level and then by hash."""
        if not self.shingles.size:
            return shingles[:count]
        indices = np.searchsorted(self.shingles[:-1], shingles)
        return shingles[
            np.argsort(
                self.levels[indices] * (self.shingles[indices] == shingles),
                kind="stable",
            )[:count]
        ]


@dataclass(frozen=True)
class JaccardSimilarity:
    """Jaccard similarity over shingles of `words` words. Texts are similar if it is at least `percent` percent."""

    words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "a shingle needs a word, and percent must be from 1 to 100"
            )

    def sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield each text's shingles as sorted, distinct 64-bit hashes.

        ASCII letters are lowercased. A text with words, but fewer than the shingle size, yields one shingle.
        """
        words = EncodedWords(pc.ascii_lower(texts))
        vocabulary = words.vocabulary.cast(pa.binary()).to_pylist()
        word_hashes = np.fromiter(
            map(xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        )[words.codes]
        for start, stop in pairwise(words.offsets.tolist()):
            max_shift = max(min(self.words, stop - start) - 1, 0)
            shingles = word_hashes[start : stop - max_shift].copy()
            for shift in range(1, max_shift + 1):
                shingles *= _HASH_MULTIPLIER
                shingles += word_hashes[start + shift : stop - max_shift + shift]
            shingles.sort()
            yield np.append(shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]])

    def is_enough(
        self, overlap: np.ndarray | int, total_size: np.ndarray | int
    ) -> np.ndarray | bool:
        return 100 * overlap >= self.percent * (total_size - overlap)

    def jaccard(self, left: np.ndarray, right: np.ndarray) -> float | None:
        """Return the exact Jaccard similarity of two sorted, non-empty sets, or None if it is below the threshold."""
        overlap = np.count_nonzero(right[np.searchsorted(right[:-1], left)] == left)
        total_size = left.size + right.size
        return (
            overlap / (total_size - overlap)
            if self.is_enough(overlap, total_size)
            else None
        )

    def tiles(
        self, shingles: np.ndarray, frequencies: ShingleFrequencies
    ) -> np.ndarray:
        """Return a set's blocking keys (tiles), one row per size band that can hold a match of equal or smaller size.

        Each key combines a size band and a shingle. By the prefix filter (Bayardo, Ma and Srikant, 2007), similar
        sets share at least one of their rarest shingles, so they share a key in the smaller set's band.
        """
        min_match_size = -(-shingles.size * self.percent // 100)
        prefix = frequencies.rarest(shingles, shingles.size - min_match_size + 1)
        band_ratio = max(1.5, (100 / self.percent) ** 4)
        bands = {
            int(math.log(max(size, 1), band_ratio))
            for size in (min_match_size, shingles.size)
        }
        return (
            np.array(sorted(bands), np.uint64)[:, None] * _HASH_MULTIPLIER ^ prefix
        ).view(np.int64)

    def bitmap(self, shingles: np.ndarray) -> bytes:
        """Build an XOR bitmap signature in which each shingle flips one bit.

        The length is a power of two, well above the number of shingles by which similar sets can differ.
        """
        max_differences = shingles.size * (100 - self.percent) // self.percent
        num_bits = max(
            _MIN_BITMAP_BITS, 1 << (_BITS_PER_DIFFERENCE * max_differences).bit_length()
        )
        return np.packbits(
            np.bincount(shingles.view(np.int64) >> 8 & num_bits - 1, minlength=num_bits)
            & 1
        ).tobytes()


def fold_bitmaps(bitmaps: Sequence[bytes]) -> np.ndarray:
    """XOR-fold all bitmaps to the length of the shortest, returning one row of 64-bit words per bitmap."""
    num_words = min(map(len, bitmaps)) // 8
    chunk_counts = [len(bitmap) // 8 // num_words for bitmap in bitmaps]
    chunks = np.frombuffer(b"".join(bitmaps), np.uint64).reshape(-1, num_words)
    return np.bitwise_xor.reduceat(chunks, np.cumsum([0, *chunk_counts[:-1]]))


def overlap_upper_bound(
    bitmaps: np.ndarray, sizes: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return an upper bound on the intersection size of each `left` set with each `right` set.

    Uses the bitmap filter (Sandes, Teodoro and Melo, 2020): each bit that differs between two bitmaps implies
    at least one shingle in the symmetric difference of their sets.
    """
    hamming_distances = np.bitwise_count(bitmaps[left, None] ^ bitmaps[right]).sum(
        axis=2, dtype=np.int64
    )
    left_sizes = sizes[left, None]
    right_sizes = sizes[right]
    return np.minimum(
        (left_sizes + right_sizes - hamming_distances) // 2,
        np.minimum(left_sizes, right_sizes),
    )
