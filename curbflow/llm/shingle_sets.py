"""Word shingle sets for a batch of texts, and the digests and sketches used to compare them."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from curbflow.llm.arrays import (
    binary_array,
    flatten_binary,
    iter_group_indices,
    lengths_to_offsets,
    ranges,
)
from curbflow.llm.words import WordBuffer, mix64

_HASHES_IN_CACHE = 2**15


@dataclass(frozen=True)
class ShingleSets:
    """Each text's distinct shingles, stored as sorted 64-bit `hashes` delimited by `offsets`."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_words: int) -> ShingleSets:
        """Build shingle sets with A-Z lowercased. A text with fewer than `shingle_words` words
        yields one shingle, and a text with no words yields an empty set."""
        words = WordBuffer.of(texts, fold_case=True)
        word_hashes = words.hashes()
        word_counts = words.per_text
        shingle_counts = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
        shingle_starts = ranges(lengths_to_offsets(word_counts)[:-1], shingle_counts)
        hashes = word_hashes[shingle_starts]
        offsets = lengths_to_offsets(shingle_counts)
        for step in range(1, shingle_words):
            next_hashes = word_hashes.take(shingle_starts + step, mode="clip")
            next_hashes[offsets[:-1][(word_counts > 0) & (word_counts <= step)]] = 0
            hashes = mix64(hashes) + next_hashes
        hashes = mix64(hashes)
        for start, end in pairwise(offsets.tolist()):
            hashes[start:end].sort()
        is_new = np.ones(len(hashes) + 1, bool)
        is_new[1:-1] = hashes[1:] != hashes[:-1]
        is_new[offsets] = True
        unique_idx = np.flatnonzero(is_new)
        return cls(hashes[unique_idx[:-1]], np.searchsorted(unique_idx, offsets))

    @classmethod
    def unpacked(cls, column: pa.Array) -> ShingleSets:
        data, offsets = flatten_binary(column)
        return cls(data.view(np.uint64), offsets // 8)

    def packed(self) -> pa.Array:
        return binary_array(self.hashes, self.offsets * 8)

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def digests(self) -> pa.Array:
        """Return a 16-byte digest per set. Equal sets have equal digests."""
        prefix_sums = np.zeros((len(self.hashes) + 1, 2), np.uint64)
        np.cumsum(self.hashes, out=prefix_sums[1:, 0])
        np.cumsum(mix64(self.hashes.copy()), out=prefix_sums[1:, 1])
        return binary_array(
            np.diff(prefix_sums[self.offsets], axis=0),
            np.arange(len(self.offsets)) * 16,
        )

    def minhashes(self, num_permutations: int) -> np.ndarray:
        """Return one MinHash signature row per set, with all zeros for an empty set."""
        multipliers = (
            mix64(np.arange(1, num_permutations + 1, dtype=np.uint64)) | 1
        ).astype(np.uint32)
        values = self.hashes.astype(np.uint32)
        nonempty = np.flatnonzero(self.sizes)
        signatures = np.zeros((len(self.sizes), num_permutations), np.uint32)
        for _, idx in iter_group_indices(self.offsets[nonempty] // _HASHES_IN_CACHE):
            starts = self.offsets[nonempty[idx]]
            chunk, starts = (
                values[starts[0] : self.offsets[nonempty[idx[-1]] + 1]],
                starts - starts[0],
            )
            signatures[nonempty[idx]] = np.array(
                [np.minimum.reduceat(chunk * x, starts) for x in multipliers]
            ).T
        return signatures

    def parities(self) -> pa.Array:
        """Return a parity bitmap per set, sized at 2-4 bits per shingle. Each shingle flips one bit."""
        widths = 1 << np.ceil(np.log2(np.maximum(self.sizes / 32, 1))).astype(np.int64)
        starts = lengths_to_offsets(widths * 64)
        bit_idx = self.hashes.view(np.int64) & np.repeat(widths * 64 - 1, self.sizes)
        flip_counts = np.bincount(
            bit_idx + np.repeat(starts[:-1], self.sizes), minlength=starts[-1]
        )
        return binary_array(np.packbits(flip_counts.astype(np.uint8) & 1), starts // 8)

    def shared_with(self, other: ShingleSets) -> np.ndarray:
        """Return the size of each set's intersection with the set at the same index in `other`."""
        pairs = zip(
            *(np.split(sets.hashes, sets.offsets[1:])[:-1] for sets in (self, other))
        )
        return np.array(
            [len(np.intersect1d(*pair, assume_unique=True)) for pair in pairs], int
        )


class ParityBitmaps:
    """Bitmaps whose Hamming distance is at most the size of their sets' symmetric difference
    (Sandes et al., 2017).

    Widths are powers of two, so the wider bitmap can be XOR-folded exactly to the narrower width.
    """

    def __init__(self, column: pa.Array):
        data, offsets = flatten_binary(column)
        self._words = data.view(np.uint64)
        self._starts = offsets[:-1] // 8
        self.widths = np.diff(offsets) // 8

    def differing_bits(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each row pair's Hamming distance, a lower bound on its symmetric difference size."""
        distances = np.empty(len(left), np.int64)
        for width, idx in iter_group_indices(
            np.minimum(self.widths[left], self.widths[right])
        ):
            left_rows = left[idx]
            right_rows = right[idx]
            is_used = np.zeros(len(self.widths), bool)
            is_used[left_rows] = is_used[right_rows] = True
            folded = self._folded(np.flatnonzero(is_used), width)
            folded_idx = np.cumsum(is_used) - 1
            diff_bits = folded.take(folded_idx[left_rows], axis=0)
            diff_bits ^= folded.take(folded_idx[right_rows], axis=0)
            distances[idx] = np.einsum(
                "ij->i", np.bitwise_count(diff_bits), dtype=np.int64
            )
        return distances

    def _folded(self, rows: np.ndarray, width: int) -> np.ndarray:
        chunks = self._words[ranges(self._starts[rows], self.widths[rows])].reshape(
            -1, width
        )
        return np.bitwise_xor.reduceat(
            chunks, lengths_to_offsets(self.widths[rows] // width)[:-1]
        )
