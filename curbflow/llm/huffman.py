"""Canonical, length-limited Huffman codes for token ids, with vectorised encoding and decoding."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from curbflow.llm.arrays import lengths_to_offsets, positions_in_runs

# The decoder reads a byte-aligned 32-bit window, of which up to 7 bits precede the current code.
MAX_CODE_BITS = 25

_LENGTH_BITS = 5


def limited_code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute optimal code lengths of at most `max_bits`.

    Uses package-merge (Larmore and Hirschberg, 1990). Ids that never occur get length 0.
    """
    used_ids = np.flatnonzero(counts)
    used_ids = used_ids[np.argsort(counts[used_ids], kind="stable")]
    if not 1 <= max_bits <= MAX_CODE_BITS or len(used_ids) > 2**max_bits:
        raise ValueError(
            f"{len(used_ids)} ids can't have codes of up to {max_bits} bits."
        )
    weights = merged = counts[used_ids].astype(np.int64)
    leaf_masks = [np.ones(len(used_ids), bool)]
    for _ in range(max_bits - 1):
        items = np.concatenate([weights, merged[:-1:2] + merged[1::2]])
        order = np.argsort(items, kind="stable")
        merged = items[order]
        leaf_masks.append(order < len(used_ids))
    lengths = np.zeros(len(counts), np.uint8)
    n_selected = max(2 * len(used_ids) - 2, len(used_ids))
    for is_leaf in reversed(leaf_masks):
        n_leaves = int(is_leaf[:n_selected].sum())
        lengths[used_ids[:n_leaves]] += 1
        n_selected = 2 * (n_selected - n_leaves)
    return lengths


@dataclass(frozen=True)
class HuffmanCode:
    """A canonical Huffman code. Codes are assigned by length, then id, so `lengths` defines them.

    Each document is byte-aligned and split into blocks of `block_ids` ids. A checkpoint is a
    block's bit offset within its document, which lets every block be decoded independently.
    """

    lengths: np.ndarray
    block_ids: int

    def encode(self, ids: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, ...]:
        """Encode documents of `counts` ids each. Return the bytes, byte offsets and checkpoints."""
        lengths = self.lengths[ids]
        id_offsets = lengths_to_offsets(counts)
        cum_bits = lengths_to_offsets(lengths)
        byte_offsets = lengths_to_offsets((np.diff(cum_bits[id_offsets]) + 7) // 8)
        bit_pos = cum_bits[:-1] + np.repeat(
            8 * byte_offsets[:-1] - cum_bits[id_offsets[:-1]], counts
        )

        # Shift each code into the 64-bit span that starts at its 32-bit word. Codes never overlap.
        shifted_codes = self._left_aligned[ids] >> (bit_pos & 31).view(np.uint64)
        spans = np.zeros(byte_offsets[-1] // 4 + 2, np.uint64)
        np.add.at(spans, bit_pos >> 5, shifted_codes)
        words = (spans >> 32).astype(np.uint32)
        words[1:] |= spans[:-1].astype(np.uint32)

        n_blocks = self.block_counts(counts)
        block_starts = (
            np.repeat(id_offsets[:-1], n_blocks)
            + positions_in_runs(n_blocks) * self.block_ids
        )
        checkpoints = bit_pos[block_starts] - np.repeat(8 * byte_offsets[:-1], n_blocks)
        return words.astype(">u4").view(np.uint8), byte_offsets, checkpoints

    def decode(
        self,
        data: np.ndarray,
        byte_offsets: np.ndarray,
        checkpoints: np.ndarray,
        counts: np.ndarray,
    ) -> np.ndarray:
        """Decode the output of `encode`, vectorised across blocks, with one table lookup per id."""
        n_blocks = self.block_counts(counts)
        bit_pos = checkpoints + np.repeat(8 * byte_offsets[:-1], n_blocks)
        block_sizes = np.minimum(
            np.repeat(counts, n_blocks) - positions_in_runs(n_blocks) * self.block_ids,
            self.block_ids,
        )
        n_steps = int(block_sizes.max(initial=0))

        # Short blocks read past their end, and the extra ids are discarded.
        padded = np.concatenate([data, np.zeros(4 * n_steps + 4, np.uint8)])
        windows = np.ndarray(len(padded) - 3, ">u4", padded, strides=(1,)).astype(
            np.uint32
        )
        entries = np.empty((n_steps, len(bit_pos)), np.uint32)
        for step_entries in entries:
            lookahead = windows[bit_pos >> 3] << (bit_pos & 7).astype(np.uint32)
            np.take(
                self._table,
                lookahead >> (32 - self._longest),
                out=step_entries,
                mode="clip",
            )
            bit_pos += step_entries & (2**_LENGTH_BITS - 1)
        return entries.T[np.arange(n_steps) < block_sizes[:, None]] >> _LENGTH_BITS

    def block_counts(self, counts: np.ndarray) -> np.ndarray:
        return -(-counts // self.block_ids)

    @cached_property
    def _longest(self) -> int:
        return int(self.lengths.max(initial=1))

    @cached_property
    def _canonical(self) -> tuple[np.ndarray, np.ndarray]:
        """The ids in canonical order, and the number of decoding table slots each one occupies."""
        used_ids = np.flatnonzero(self.lengths)
        ids = used_ids[np.argsort(self.lengths[used_ids], kind="stable")]
        return ids, 2 ** (self._longest - self.lengths[ids].astype(np.int64))

    @cached_property
    def _left_aligned(self) -> np.ndarray:
        ids, n_slots = self._canonical
        codes = np.zeros(len(self.lengths), np.uint64)
        codes[ids] = lengths_to_offsets(n_slots)[:-1].astype(np.uint64) << (
            64 - self._longest
        )
        return codes

    @cached_property
    def _table(self) -> np.ndarray:
        """The decoding table, which maps lookahead bits to the next id and its code length."""
        ids, n_slots = self._canonical
        return np.repeat(
            (ids << _LENGTH_BITS | self.lengths[ids]).astype(np.uint32), n_slots
        )
