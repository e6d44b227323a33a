"""Vectorized splitting of text batches into words on ASCII whitespace."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import repeat
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh64_intdigest

from curbflow.llm.arrays import flatten_binary

# Matches the seed of Spark's built-in `xxhash64`.
SEED = 42

_SPACE = ord(" ")
_KEEP_CASE_TABLE = bytes.maketrans(b"\t\n\v\f\r", b" " * 5)
_FOLD_CASE_TABLE = _KEEP_CASE_TABLE.translate(
    bytes.maketrans(ascii_uppercase.encode(), ascii_lowercase.encode())
)

# Masks for the first 0 to 8 bytes of a little-endian integer.
_BYTE_PREFIX_MASKS = np.array(
    [2 ** (8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64
)
_SHORT_WORD_BYTES = 64


@dataclass(frozen=True)
class WordBuffer:
    """A contiguous buffer of all words in a batch, each followed by a single space."""

    buffer: bytes
    offsets: np.ndarray
    per_text: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, fold_case: bool, closing: bytes = b"") -> WordBuffer:
        """Split texts into words.

        `fold_case` lowercases A-Z. `closing` is an end-of-text word appended to every text.
        """
        texts = texts.cast(pa.binary())
        data, text_offsets = flatten_binary(
            pc.binary_join_element_wise(texts, closing, b"", b" ")
        )
        data = np.frombuffer(
            data.tobytes().translate(
                _FOLD_CASE_TABLE if fold_case else _KEEP_CASE_TABLE
            ),
            "u1",
        )
        in_word = data != _SPACE
        ends_word = ~in_word
        ends_word[0] = False
        ends_word[1:] &= in_word[:-1]
        compacted = data[in_word | ends_word]
        offsets = np.concatenate([[0], np.flatnonzero(compacted == _SPACE) + 1])
        words_per_text = np.diff(
            np.searchsorted(np.flatnonzero(ends_word), text_offsets)
        )
        return cls(compacted.tobytes(), offsets, words_per_text)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word. Short words are hashed in vectorized 8-byte steps."""
        starts = self.offsets[:-1]
        lengths = np.diff(self.offsets)
        windows = np.ndarray(
            len(self.buffer), "<u8", self.buffer + bytes(7), strides=(1,)
        )
        hashes = mix64(windows[starts] & _BYTE_PREFIX_MASKS.take(lengths, mode="clip"))
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _SHORT_WORD_BYTES, 8):
            remaining = lengths[pending] - offset
            chunks = windows[starts[pending] + offset] & _BYTE_PREFIX_MASKS.take(
                remaining, mode="clip"
            )
            hashes[pending] = mix64(hashes[pending] ^ chunks)
            pending = pending[remaining > 8]
        hashes[pending] = hash_spans(
            self.buffer, starts[pending], starts[pending] + lengths[pending]
        )
        return hashes


def hash_spans(buffer: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return the unsigned XXH64 hash of each `buffer[start:end]`."""
    spans = map(buffer.__getitem__, map(slice, memoryview(starts), memoryview(ends)))
    return np.fromiter(
        map(xxh64_intdigest, spans, repeat(SEED)), np.uint64, len(starts)
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer in place. It is bijective, so it introduces no collisions."""
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> shift
        values *= np.uint64(factor)
    values ^= values >> 31
    return values
