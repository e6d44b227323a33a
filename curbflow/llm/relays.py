"""A multi-stage shuffle that routes tokens from small input splits to many lanes (partitions).

Writing from each split to every lane gets more expensive as the lane count grows with the corpus.
Instead, each split writes to a bounded number of lane groups. Relay tasks merge the chunks that
many splits send to one group and forward them in the same way, until each group has at most
`FAN_OUT` lanes.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from curbflow.llm.arrays import distinct, iter_group_indices, squeeze, unsqueeze
from curbflow.llm.corpus import Batches, map_batches
from curbflow.llm.ngrams import iter_rows

FAN_OUT = 128

_RELAY_SCHEMA = pa.schema(
    {"group": pa.int32(), "task": pa.int32(), "arrays": pa.list_(pa.list_(pa.binary()))}
)


class Load(NamedTuple):
    """A chunk of tokens and their destination lanes.

    Each row of `tokens` holds three indices into `codes`, a context, and an index into `doc_ids`.
    """

    codes: np.ndarray
    doc_ids: np.ndarray
    tokens: np.ndarray
    lane: np.ndarray

    @classmethod
    def joined(cls, packed_chunks: list[list[list[bytes]]]) -> Load:
        chunks = [[*map(unsqueeze, arrays)] for arrays in packed_chunks]
        codes, doc_ids = (
            distinct(np.concatenate([chunk[i] for chunk in chunks])) for i in (0, 1)
        )
        rows = []
        for chunk_codes, chunk_doc_ids, *word_idx, context, doc_idx, _ in chunks:
            word_remap = np.searchsorted(codes, chunk_codes)
            doc_remap = np.searchsorted(doc_ids, chunk_doc_ids)
            rows.append(
                np.stack(
                    [*word_remap.take(word_idx), context, doc_remap[doc_idx]],
                    1,
                    dtype="i4",
                )
            )
        return cls(
            codes,
            doc_ids,
            np.concatenate(rows),
            np.concatenate([x[-1] for x in chunks]),
        )

    def packed(self, indices: np.ndarray) -> list[list[bytes]]:
        """Serialize the tokens at `indices` with only the document ids and codes they reference.

        The first code is always included.
        """
        *word_idx, context, doc_idx = self.tokens.take(indices, axis=0).T
        used_words = distinct(np.append(word_idx, 0))
        used_docs = distinct(doc_idx)
        columns = [
            *np.searchsorted(used_words, word_idx),
            context,
            np.searchsorted(used_docs, doc_idx),
        ]
        return [
            *map(
                squeeze,
                [
                    self.codes[used_words],
                    self.doc_ids[used_docs],
                    *columns,
                    self.lane[indices],
                ],
            )
        ]


ChunkReader = Callable[[Batches], Iterator[Load]]


def limit_fan_out(
    df: DataFrame, loads: ChunkReader, lanes: int, load_tokens: int
) -> tuple[DataFrame, ChunkReader]:
    """Add shuffle stages until each chunk targets at most `FAN_OUT` lanes.

    Returns the resulting DataFrame and a reader that decodes it into chunks of the same tokens.
    """
    stride = 1
    while stride * FAN_OUT < lanes:
        stride *= FAN_OUT
    while stride > 1:
        routed = map_batches(
            df,
            partial(_route_to_relays, loads, stride, lanes),
            from_arrow_schema(_RELAY_SCHEMA),
        )
        df = routed.repartitionById(lanes, "task")
        loads = partial(_merge_relayed_chunks, load_tokens)
        stride //= FAN_OUT
    return df, loads


def _route_to_relays(
    loads: ChunkReader, stride: int, lanes: int, batches: Batches
) -> Batches:
    """Split each chunk by lane group and assign each part to one of the group's relay tasks.

    A group has as many relays as lanes. Routing by content hash keeps task retries deterministic.
    """
    for chunk in loads(batches):
        rows = []
        for group, indices in iter_group_indices(chunk.lane // stride):
            arrays = chunk.packed(indices)
            first_lane = group * stride
            relay_offset = zlib.crc32(b"".join(arrays[0] + arrays[1])) % min(
                stride, lanes - first_lane
            )
            rows.append(
                {"group": group, "task": first_lane + relay_offset, "arrays": arrays}
            )
        yield pa.RecordBatch.from_pylist(rows, _RELAY_SCHEMA)


def _merge_relayed_chunks(load_tokens: int, batches: Batches) -> Iterator[Load]:
    for _, rows in groupby(iter_rows(batches), itemgetter("group")):
        buffer, n_tokens = [], 0
        for row in rows:
            buffer.append(row["arrays"])
            n_tokens += len(unsqueeze(row["arrays"][-1]))
            if n_tokens >= load_tokens:
                yield Load.joined(buffer)
                buffer, n_tokens = [], 0
        if buffer:
            yield Load.joined(buffer)
