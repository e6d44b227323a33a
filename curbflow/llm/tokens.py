"""Tokenize documents using a vocabulary file from the `tokenizers` library.

Most words in a corpus repeat, and common tokenizers never merge across the end of a word. Texts are
therefore split at word boundaries, and only pieces missing from the worker's cache are tokenized.
Output ids are packed into a single binary value of little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain
from pathlib import Path
from string import punctuation
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from curbflow.llm.arrays import (
    binary_array,
    flatten_binary,
    lengths_to_offsets,
    slice_batches,
)
from curbflow.llm.corpus import Batches, select_id_and_text, map_batches, worker_cache

ID_TYPE = np.dtype("<u4")

_SLICE_BYTES = 2 * 2**20
_MAX_CACHED_PIECES = 1_000_000
_MAX_CACHED_PIECE_LENGTH = 64
_WORDS_PER_BATCH = 48
_SEPARATOR = "7"
_NOT_ATTEMPTED = -1
_WORD_BOUNDARY_TABLE = bytes(chr(byte) in f" \n{punctuation}" for byte in range(256))

# If splitting this text changes its token ids, fall back to tokenizing whole texts.
_PROBE_TEXT = "Of the  café's 12 345, in a\n\n way.\n It 's (not) re-made... 東京, \u00a0 e \u0301\tend "


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class EncodedBatch(NamedTuple):
    """Concatenated token ids for a few megabytes of documents, with per-document offsets."""

    doc_ids: pa.Array
    ids: np.ndarray
    offsets: np.ndarray


def map_encoded(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    work: Callable[[Iterator[EncodedBatch]], Batches],
    schema: str,
) -> DataFrame:
    """Tokenize each row's full text, append `end_id`, and apply `work` to each partition.

    A null or empty text produces only the end id. Special tokens that appear in a text are treated
    as ordinary text. The vocabulary file is broadcast, so executors don't need a local copy.
    """
    definition = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text("utf-8")
    )
    tokenize_partition = partial(_tokenize_batches, definition, end_id, work)
    return map_batches(
        select_id_and_text(docs), tokenize_partition, schema, keeps_cache=True
    )


def build_ids_column(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return binary_array(ids.astype(ID_TYPE, copy=False), offsets * ID_TYPE.itemsize)


class CachingTokenizer:
    """Tokenizer wrapper that caches ids per piece. Output matches tokenizing whole texts."""

    def __init__(self, definition: str):
        # Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._tokenizer.encode_special_tokens = True
        self._known: dict[bytes, bytes] = {}
        self._stays_letter = np.full(2**16, _NOT_ATTEMPTED, np.int8)
        self._separator = self._ids([_SEPARATOR])[0]
        self._cuts_safely = len(self._separator) == 1
        piecewise_ids, _ = self.encode(pa.array([_PROBE_TEXT.encode()]))
        self._cuts_safely &= piecewise_ids.tolist() == self._ids([_PROBE_TEXT])[0]
        self._known.clear()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offset of each text."""
        data, text_offsets = flatten_binary(texts)
        is_boundary = (
            self._cut_marks(data)
            if self._cuts_safely
            else np.zeros(len(data) + 1, bool)
        )
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        pieces = binary_array(data, boundaries).dictionary_encode()
        ids, offsets = flatten_binary(
            self._ids_of(pieces.dictionary).take(pieces.indices)
        )
        return (
            ids.view(ID_TYPE),
            offsets[np.searchsorted(boundaries, text_offsets)] // ID_TYPE.itemsize,
        )

    def _cut_marks(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of split points: whitespace after visible ASCII, and whitespace or
        punctuation after a letter."""
        is_boundary = np.zeros(len(data) + 1, bool)
        candidates = (
            np.flatnonzero(
                np.frombuffer(data.tobytes().translate(_WORD_BOUNDARY_TABLE), bool)[3:]
            )
            + 3
        )
        prev_codes = _code_points_before(data, candidates)
        for code in np.unique(
            prev_codes[self._stays_letter[prev_codes] == _NOT_ATTEMPTED]
        ):
            self._stays_letter[code] = self._is_letter_when_normalised(chr(code))
        is_visible = (prev_codes > 0x20) & (prev_codes < 0x7F)
        is_boundary[candidates] = (self._stays_letter[prev_codes] > 0) | (
            data[candidates] <= 0x20
        ) & is_visible
        return is_boundary

    def _is_letter_when_normalised(self, character: str) -> bool:
        """Check that a normalized letter still ends in a letter and splits from punctuation.

        For example, lowercasing U+0130 leaves a combining dot that merges with the punctuation
        after it.
        """
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        if not character.isalpha() or pre_tokenizer is None:
            return False
        normalized = (
            character if normalizer is None else normalizer.normalize_str(character)
        )
        starts = [
            start for _, (start, _) in pre_tokenizer.pre_tokenize_str(f"{normalized}.")
        ]
        return normalized[-1:].isalpha() and len(normalized) in starts

    def _ids_of(self, unique_pieces: pa.Array) -> pa.Array:
        if len(self._known) > _MAX_CACHED_PIECES:
            self._known.clear()
        pieces = unique_pieces.to_numpy(zero_copy_only=False)
        piece_ids = np.fromiter(map(self._known.get, pieces), object, len(pieces))
        misses = np.flatnonzero(np.equal(piece_ids, None))
        texts = [piece.decode(errors="replace") for piece in pieces[misses]]
        is_word = [self._cuts_safely and text.lstrip(" \n").isalpha() for text in texts]
        for select_words, tokenize in (
            (True, self._words_together),
            (False, self._one_by_one),
        ):
            selected = [
                text
                for text, word_flag in zip(texts, is_word)
                if word_flag == select_words
            ]
            piece_ids[misses[np.equal(is_word, select_words)]] = tokenize(selected)
        cacheable = misses[
            pc.binary_length(unique_pieces).to_numpy()[misses]
            <= _MAX_CACHED_PIECE_LENGTH
        ]
        self._known.update(zip(pieces[cacheable], piece_ids[cacheable]))
        return pa.array(piece_ids, pa.large_binary())

    def _words_together(self, words: list[str]) -> np.ndarray:
        """Tokenize words in batches joined by a digit separator, halving the cost per word."""
        starts = range(0, len(words), _WORDS_PER_BATCH)
        texts = [
            _SEPARATOR.join([*words[start : start + _WORDS_PER_BATCH], ""])
            for start in starts
        ]
        ids = np.fromiter(chain.from_iterable(self._ids(texts)), ID_TYPE)
        ends = np.flatnonzero(np.isin(ids, self._separator))
        if len(ends) != len(words):
            return self._one_by_one(words)
        return _ids_to_bytes(
            np.delete(ids, ends), np.append(0, ends - np.arange(len(ends)))
        )

    def _one_by_one(self, texts: list[str]) -> np.ndarray:
        ids = self._ids(texts)
        flat_ids = np.fromiter(chain.from_iterable(ids), ID_TYPE)
        return _ids_to_bytes(
            flat_ids, lengths_to_offsets([len(text_ids) for text_ids in ids])
        )

    def _ids(self, texts: list[str]) -> list[list[int]]:
        encode = partial(self._tokenizer.encode_batch_fast, add_special_tokens=False)
        return [encoding.ids for text in texts for encoding in encode([text])]


def _ids_to_bytes(ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return build_ids_column(ids, offsets).to_numpy(zero_copy_only=False)


def _code_points_before(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the code point before each UTF-8 byte offset, or 0 for four-byte characters."""
    codes = data[offsets - 1].astype(np.uint16)
    multibyte = np.flatnonzero(codes >= 0x80)
    second_last, third_last = (
        data[offsets[multibyte] - lag].astype(np.uint16) for lag in (2, 3)
    )
    low_bits = (second_last & 0x3F) << 6 | codes[multibyte] & 0x3F
    codes[multibyte] = np.select(
        [second_last >= 0xC0, third_last >> 4 == 0xE],
        [low_bits, third_last << 12 | low_bits],
    )
    return codes


def _tokenize_batches(
    definition: Broadcast[str],
    end_id: int,
    work: Callable[[Iterator[EncodedBatch]], Batches],
    batches: Batches,
) -> Batches:
    if definition.value not in worker_cache:
        worker_cache.clear()
        worker_cache[definition.value] = CachingTokenizer(definition.value)
    tokenizer = worker_cache[definition.value]

    def encode_batch(batch: pa.RecordBatch) -> EncodedBatch:
        ids, offsets = tokenizer.encode(batch["text"])
        shifted_offsets = offsets + np.arange(len(offsets))
        return EncodedBatch(
            batch["doc_id"], np.insert(ids, offsets[1:], end_id), shifted_offsets
        )

    return work(map(encode_batch, slice_batches(batches, "text", _SLICE_BYTES)))
