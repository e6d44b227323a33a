from __future__ import annotations

import pytest
from pyspark.sql.functions import col, lit, replace
from xxhash import xxh64_intdigest

from curbflow.llm.corpus import read_corpus_table
from curbflow.llm.fingerprints import (
    DEFAULT_WIDTH,
    compare_versions,
    fingerprint,
    diff_fingerprints,
)
from tests.llm.support import EDGE_CASE_TEXTS, with_conflicting_columns, without_python
from tests.support import collect_dicts, sample_data_dir


def digests(text: str | None) -> set[int]:
    unique_lines = {line.strip(" \t\v\f\r") for line in (text or "").split("\n")} - {""}
    return {
        (xxh64_intdigest(line.encode(), 42) + 2**63) % 2**64 - 2**63
        for line in unique_lines
    }


def lines(numbers) -> str:
    return "\n".join(f"paragraph {number}" for number in numbers)


def assert_fingerprints_match_texts(row: dict) -> None:
    old = digests(row["old"])
    new = digests(row["new"])
    diff = row["found"]
    assert (diff["removed"], diff["added"]) == (sorted(old - new), sorted(new - old))
    assert diff["likeness"] == pytest.approx(
        len(old & new) / len(old | new) if old | new else 1
    )
    assert (diff["old_fingerprint"] == diff["new_fingerprint"]) == (old == new)


def compare_pairs(spark, pairs) -> list[dict]:
    df = with_conflicting_columns(
        spark.createDataFrame(pairs, "old string, new string")
    )
    results = collect_dicts(compare_versions(df, "old", {"found": "new"}))
    assert len(results) == len(pairs) and all(row["row"] == "extra" for row in results)
    return results


def test_recovers_line_diffs_on_sample_data(spark):
    docs = read_corpus_table(spark, sample_data_dir("sf0.01"), "documents")
    df = docs.select(
        col("text").alias("old"), replace("text", lit(" that ")).alias("new")
    )
    with without_python(spark):
        results = collect_dicts(compare_versions(df, "old", {"found": "new"}))
    for row in results:
        assert_fingerprints_match_texts(row)


def test_edge_case_texts(spark):
    texts = [*EDGE_CASE_TEXTS, "a\nb", "b\r\n\n a\na", "a\nc"]
    for row in compare_pairs(spark, [(old, new) for old in texts for new in texts]):
        assert_fingerprints_match_texts(row)


def test_width_scales_with_diff_size_not_text_length(spark):
    long_text = lines(range(30_000))
    small_diff, large_diff = compare_pairs(
        spark,
        [(long_text, lines(range(3, 30_002))), (long_text, lines(range(5000, 31_000)))],
    )
    assert_fingerprints_match_texts(small_diff)
    assert_fingerprints_match_texts(large_diff)
    assert (
        small_diff["found"]["width"] == DEFAULT_WIDTH
        and len(small_diff["found"]["old_fingerprint"]) < 2000
    )
    assert 2000 < large_diff["found"]["width"] <= 16_384


def test_stored_fingerprints_decode_only_small_diffs(spark):
    pairs = [
        (lines(range(500)), lines(range(2, 501))),
        (None, "a"),
        (lines(range(500)), ""),
    ]
    df = spark.createDataFrame(pairs, "old string, new string")
    fingerprints = df.select(
        fingerprint(col("old")).alias("old"), fingerprint(col("new")).alias("new")
    )
    diffs = [
        diff
        for (diff,) in fingerprints.select(
            diff_fingerprints(col("old"), col("new"))
        ).collect()
    ]
    for (old, new), diff in zip(pairs[:2], diffs):
        removed = dict.fromkeys(digests(old) - digests(new), 1)
        assert dict(diff) == removed | dict.fromkeys(digests(new) - digests(old), -1)
    assert diffs[2] is None


def test_empty_input(spark):
    assert compare_pairs(spark, []) == []
