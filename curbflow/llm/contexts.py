"""Hashed word tokenization and n-gram contexts for language modeling over batches of texts."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from curbflow.llm.arrays import lengths_to_offsets, positions_in_runs, index_in_sorted
from curbflow.llm.words import WordBuffer

# These sentinel bytes never occur in UTF-8, so they cannot appear as real words.
_END, _REPEAT = b"\xff", b"\xfe"

_MAX_CONTEXTS = 2**22


class Tokens(NamedTuple):
    """Dictionary-encoded tokens. `index` points into `vocabulary`, the sorted distinct hashes."""

    vocabulary: np.ndarray
    index: np.ndarray
    per_text: np.ndarray


@dataclass(frozen=True)
class WordTokenizer:
    """Tokenize each text into words followed by an end marker, hashed to `word_bits` bits each.

    With `hide_repeats`, a word equal to the previous one is replaced with a sentinel token.
    """

    fold_case: bool = True
    hide_repeats: bool = False
    word_bits: int = 63

    def tokens(self, texts: pa.Array) -> Tokens:
        words = WordBuffer.of(texts, self.fold_case, closing=_END)
        hashes = words.hashes()
        if self.hide_repeats:
            is_repeat = (hashes == np.roll(hashes, 1)) & (hashes != hashes[-1])
            hashes[is_repeat] = WordBuffer.of(pa.array([_REPEAT]), False).hashes()
        hashes >>= 64 - self.word_bits
        encoded = pa.array(hashes.view(np.int64)).dictionary_encode()
        vocabulary, inverse = np.unique(
            encoded.dictionary.to_numpy(), return_inverse=True
        )
        return Tokens(
            vocabulary, inverse.take(encoded.indices.to_numpy()), words.per_text
        )


@dataclass(frozen=True)
class ContextTree:
    """An implicit context tree with arithmetically computed IDs. The root, 0, is the empty context.

    A token's context is its k previous tokens, for the largest k at which they are all among the
    `widths[k - 1]` most `frequent` ones. A context's parent drops its oldest token. The end marker
    also serves as the start-of-text marker. The widths bound the tree size, and therefore all
    per-context state, but do not limit which words can follow a context.
    """

    frequent: np.ndarray
    widths: tuple[int, ...]

    def __post_init__(self):
        if (
            list(self.widths) != sorted(self.widths, reverse=True)
            or self.size > _MAX_CONTEXTS
        ):
            raise ValueError(
                f"Widths must not rise, nor give over {_MAX_CONTEXTS} contexts."
            )

    @property
    def size(self) -> int:
        return int(self._firsts[-1])

    @property
    def order(self) -> int:
        return len(self.widths) + 1

    @cached_property
    def depth(self) -> np.ndarray:
        return np.repeat(np.arange(self.order, dtype=np.int8), np.diff(self._firsts))

    @cached_property
    def parent(self) -> np.ndarray:
        parents = [np.zeros(1, np.int64)]
        for depth, width in enumerate(self.widths, 1):
            ranks = np.indices((width,) * depth).reshape(depth, -1)
            parents.append(self._number(ranks[:-1]) + np.zeros(width**depth, np.int64))
        return np.concatenate(parents)

    def of(self, tokens: Tokens) -> np.ndarray:
        """Return the context ID of each token."""
        hash_order = np.argsort(self.frequent)
        matches = index_in_sorted(self.frequent[hash_order], tokens.vocabulary)
        rank = np.append(hash_order, _MAX_CONTEXTS)[matches][tokens.index]
        position = positions_in_runs(tokens.per_text)
        context = np.zeros(len(rank), np.int64)
        history = []
        for depth, width in enumerate(self.widths, 1):
            history.append(np.roll(rank, depth))
            has_context = (position >= depth - 1) & (np.maximum.reduce(history) < width)
            context = np.where(has_context, self._number(history), context)
        return context

    @cached_property
    def _firsts(self) -> np.ndarray:
        return lengths_to_offsets(
            [1, *(width**depth for depth, width in enumerate(self.widths, 1))]
        )

    def _number(self, ranks_latest_first: list[np.ndarray] | np.ndarray) -> np.ndarray:
        offset, depth = 0, len(ranks_latest_first)
        for rank in ranks_latest_first:
            offset = offset * self.widths[depth - 1] + rank
        return self._firsts[depth] + offset
