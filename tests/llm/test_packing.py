from __future__ import annotations

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, when

from curbflow.llm import packing, queries
from curbflow.llm.complements import best_fit, plan_sequences
from curbflow.llm.tokens import tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    reference_token_ids,
    random_text,
    sample_rows,
    with_conflicting_columns,
)
from tests.support import collect_dicts, sample_data_dir, collect_sorted_tuples

BYTE_TOKENIZER = queries.PACKING_TOKENIZER


def reference_chunks(
    doc_id: int | None, text: str | None, capacity: int
) -> list[tuple]:
    ids = reference_token_ids(BYTE_TOKENIZER, text, 0)
    ends = list(range(len(ids) // 4, 0, -capacity))[::-1]
    spans = enumerate(zip([0, *ends], ends))
    return [
        (doc_id, i, start, end - start, ids[4 * start : 4 * end])
        for i, (start, end) in spans
    ]


def count_sequences(packed, capacity: int) -> int:
    """Count sequences, asserting they are numbered from 0, contiguous and within capacity."""
    lengths = defaultdict(int)
    for sequence_id, offset, length in collect_sorted_tuples(
        packed, "sequence_id", "offset", "length"
    ):
        assert offset == lengths[sequence_id]
        lengths[sequence_id] += length
    assert (
        list(lengths) == list(range(len(lengths)))
        and max(lengths.values(), default=0) <= capacity
    )
    return len(lengths)


def reference_best_fit(lengths: list[int], capacity: int) -> int:
    free_space = []
    for length in sorted(lengths, reverse=True):
        space = min(
            (space for space in free_space if space >= length), default=capacity
        )
        if space < capacity:
            free_space.remove(space)
        free_space.append(space - length)
    return len(free_space)


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.integers(1, 24), max_size=60))
def test_plan_assigns_each_chunk_exactly_once(lengths):
    counts = np.bincount(np.array(lengths, int), minlength=25)
    assigned = Counter()
    for chunk_counts, repeats in plan_sequences(counts):
        assert (
            repeats > 0
            and sum(length * count for length, count in chunk_counts.items()) <= 24
        )
        assigned.update(
            {length: count * repeats for length, count in chunk_counts.items()}
        )
    assert assigned == Counter(lengths)
    assert sum(pattern.repeats for pattern in best_fit(counts)) == reference_best_fit(
        lengths, 24
    )


@pytest.mark.parametrize(
    "lengths", [[44, 24, 32, 40, 34, 26], [30, 24, 23, 23, 29, 25, 24, 22]]
)
def test_pair_and_triple_complements_outperform_best_fit(lengths):
    counts = np.bincount(lengths, minlength=101) * 10**12
    assert sum(pattern.repeats for pattern in plan_sequences(counts)) == 2 * 10**12
    assert sum(pattern.repeats for pattern in best_fit(counts)) > 2 * 10**12


def test_packing_is_lossless_and_near_optimal_on_sample_data(spark):
    packed = queries.packed_pieces(spark, sample_data_dir("sf0.01"))
    chunks = [
        chunk
        for row in sample_rows("documents")
        for chunk in reference_chunks(row["doc_id"], row["text"], 2048)
    ]
    expected = sorted((*chunk[:4], zlib.crc32(chunk[4])) for chunk in chunks)
    assert (
        collect_sorted_tuples(packed, "doc_id", "piece", "start", "length", "ids_crc32")
        == expected
    )
    lengths = [chunk[3] for chunk in chunks]
    assert count_sequences(packed, 2048) <= 1.005 * math.ceil(sum(lengths) / 2048)


def test_edge_case_rows_are_packed_into_assigned_sequences(spark):
    rows = [
        (None, "no id"),
        *enumerate(EDGE_CASE_TEXTS),
        *[(20, "twice")] * 2,
        (21, random_text(1, 20_000)),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    chunks = packing.chunk_documents(docs, tokenizer_path(BYTE_TOKENIZER), 0, 16)
    packed = packing.pack(with_conflicting_columns(chunks), 16)
    expected = [chunk for row in rows for chunk in reference_chunks(*row, 16)]
    assert Counter(collect_sorted_tuples(packed, *chunks.columns)) == Counter(expected)
    assert collect_sorted_tuples(packed.select("rank", "lot", "row").distinct()) == [
        ("extra",) * 3
    ]
    sequences = {
        row["sequence_id"]: row["ids"]
        for row in collect_dicts(packing.assemble_sequences(packed))
    }
    assert len(sequences) == count_sequences(packed, 16)
    for sequence_id, offset, ids in collect_sorted_tuples(
        packed, "sequence_id", "offset", "ids"
    ):
        assert sequences[sequence_id][4 * offset :].startswith(ids)


def test_skewed_and_oversized_chunk_lengths(spark):
    length = when(col("id") % 10 == 0, 1).otherwise(3).alias("length")
    chunks = spark.range(5000).select(
        col("id").alias("doc_id"), lit(0).alias("piece"), length
    )
    assert count_sequences(packing.pack(chunks, 10), 10) == 1500
    with pytest.raises(ValueError, match="length 3"):
        packing.pack(chunks, 2)


def test_empty_input(spark):
    chunks = packing.chunk_documents(
        documents(spark, []), tokenizer_path(BYTE_TOKENIZER), 0
    )
    assert packing.assemble_sequences(packing.pack(chunks)).count() == 0
