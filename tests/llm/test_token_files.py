from __future__ import annotations

import heapq
import itertools
import zlib
from pathlib import Path
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from tokenizers import Tokenizer, models, pre_tokenizers

from curbflow.llm import queries
from curbflow.llm.huffman import HuffmanCode, limited_code_lengths
from curbflow.llm.token_files import read_token_files, write_token_files
from curbflow.llm.tokens import CachingTokenizer, tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    reference_token_ids,
    random_text,
    sample_rows,
    with_conflicting_columns,
)
from tests.support import sample_data_dir, collect_sorted_tuples

WORD_TOKENIZER = queries.STORAGE_TOKENIZER
EDGE_CASE_TEXT_STRATEGY = st.text(
    st.sampled_from(" \n\t\r\x1c\x85\xa0 　́'sdaZ1.éèΣ東\U0001f600")
)
ANY_TEXT_STRATEGY = st.text(
    st.characters(codec="utf-8") | st.sampled_from(f" \nİa{punctuation}")
)


def find_encoding_mismatches(
    tokenizer: CachingTokenizer, name: str, texts: list[str]
) -> list[str]:
    ids, offsets = tokenizer.encode(pa.array([text.encode() for text in texts]))
    encodings = (ids[start:end].tobytes() for start, end in itertools.pairwise(offsets))
    return [
        text
        for text, actual in zip(texts, encodings)
        if actual != reference_token_ids(name, text, 0)[:-4]
    ]


@pytest.mark.parametrize("name", [WORD_TOKENIZER, queries.PACKING_TOKENIZER])
def test_caching_tokenizer_matches_full_text_encoding(name):
    tokenizer = CachingTokenizer(Path(tokenizer_path(name)).read_text())

    @settings(max_examples=1000, deadline=None, database=None)
    @given(
        st.lists(EDGE_CASE_TEXT_STRATEGY | ANY_TEXT_STRATEGY, min_size=1, max_size=4)
    )
    def assert_encodings_match(texts):
        assert find_encoding_mismatches(tokenizer, name, texts) == []

    assert_encodings_match()


@pytest.mark.parametrize("name", [WORD_TOKENIZER, queries.PACKING_TOKENIZER])
def test_all_letter_separator_pairs_match_full_text_encoding(name):
    letters = filter(str.isalpha, map(chr, range(2**16)))
    texts = [
        "TAKSİ.",
        "KAYSERİ, 2025",
        *(x.join(f"ab \n{punctuation}s") for x in letters),
    ]
    tokenizer = CachingTokenizer(Path(tokenizer_path(name)).read_text())
    assert find_encoding_mismatches(tokenizer, name, texts) == []


def test_falls_back_to_full_text_when_tokens_span_spaces():
    tokenizer = Tokenizer(models.WordLevel({"?": 0, "a b": 1}, "?"))
    tokenizer.pre_tokenizer = pre_tokenizers.Split(";", "removed")
    assert CachingTokenizer(tokenizer.to_str()).encode(pa.array([b"a b;c"]))[
        0
    ].tolist() == [1, 0]


def test_code_lengths_match_huffman_cost_under_loose_limit():
    counts = np.random.default_rng(1).zipf(1.5, 300).clip(max=5000)
    heap, cost = sorted(counts.tolist()), 0
    while len(heap) > 1:
        cost += (merged_weight := heapq.heappop(heap) + heapq.heappop(heap))
        heapq.heappush(heap, merged_weight)
    assert counts @ limited_code_lengths(counts, 25) == cost


def test_code_lengths_are_optimal_under_tight_limit():
    counts = np.array([1, 1, 2, 3, 5, 80, 1300])
    valid_codes = (
        x
        for x in itertools.product(range(1, 5), repeat=7)
        if sum(2.0**-n for n in x) <= 1
    )
    lengths = limited_code_lengths(counts, 4)
    assert lengths.max() == 4 and counts @ lengths == min(
        counts @ code for code in valid_codes
    )
    with pytest.raises(ValueError):
        limited_code_lengths(counts, 2)


def test_codes_are_canonical_and_blocks_decode_independently():
    code = HuffmanCode(np.array([2, 1, 3, 3], np.uint8), block_ids=2)
    data, offsets, checkpoints = code.encode(np.array([0, 1, 2, 3, 1]), np.array([5]))
    assert "".join(f"{byte:08b}" for byte in data[: offsets[1]]) == "1001101110000000"
    assert checkpoints.tolist() == [0, 3, 9]
    assert code.decode(data, offsets, checkpoints[1:2], np.array([2])).tolist() == [
        2,
        3,
    ]


def test_sample_data_round_trip(spark, tmp_path):
    expected, token_offset = [], 0
    for row in sorted(sample_rows("documents"), key=lambda row: row["doc_id"]):
        ids = reference_token_ids(WORD_TOKENIZER, row["text"], 2)
        expected.append((row["doc_id"], token_offset, len(ids) // 4, zlib.crc32(ids)))
        token_offset += len(ids) // 4
    assert (
        collect_sorted_tuples(
            queries.stored_tokens(spark, sample_data_dir("sf0.01"), str(tmp_path))
        )
        == expected
    )
    files = sorted((tmp_path / "tokens/documents").glob("part-*"))
    stored_doc_ids = [
        id_ for file in files for id_ in pq.read_table(file)["doc_id"].to_pylist()
    ]
    assert len(files) > 1 and stored_doc_ids == [row[0] for row in expected]
    assert sum(file.stat().st_size for file in files) < 1.4 * token_offset


@pytest.mark.parametrize("end_id", [2, 70_000])
def test_edge_case_rows_round_trip(spark, tmp_path, end_id):
    rows = [
        (None, "no id"),
        *enumerate(EDGE_CASE_TEXTS, -3),
        (40, "twice"),
        (40, "twice"),
        (2**62, random_text(1, 200_000)),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    output_dir = f"{tmp_path}/odd"
    write_token_files(
        docs,
        output_dir,
        tokenizer_path(WORD_TOKENIZER),
        end_id,
        max_code_bits=12,
        block_ids=7,
    )
    ids = [reference_token_ids(WORD_TOKENIZER, text, end_id) for _, text in rows]
    token_offsets = itertools.accumulate((len(x) // 4 for x in ids), initial=0)
    actual = collect_sorted_tuples(
        read_token_files(spark, output_dir), "doc_id", "start", "ids"
    )
    assert actual == [(row[0], *rest) for row, *rest in zip(rows, token_offsets, ids)]
    assert collect_sorted_tuples(
        read_token_files(spark, output_dir, col("doc_id") == 0), "ids"
    ) == [(ids[4],)]
    with pytest.raises(FileExistsError):
        write_token_files(docs, output_dir, tokenizer_path(WORD_TOKENIZER), end_id)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_empty_input_and_empty_documents_round_trip(spark, tmp_path, rows):
    write_token_files(
        documents(spark, rows), f"{tmp_path}/few", tokenizer_path(WORD_TOKENIZER), 2
    )
    actual = collect_sorted_tuples(read_token_files(spark, f"{tmp_path}/few"))
    assert actual == [(id_, id_ - 1, 1, b"\x02\0\0\0") for id_, _ in rows]
