from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql.functions import col, explode, lit, shiftleft
from xxhash import xxh64_intdigest

from curbflow.llm import queries, simhash
from curbflow.llm.components import connected_components
from curbflow.llm.gray_index import GrayIndex
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    executed_plans,
    random_text,
    sample_rows,
    with_conflicting_columns,
    split_words,
)
from tests.support import sample_data_dir, collect_sorted_tuples


def reference_fingerprint(text: str | None) -> int:
    words = split_words(text)
    shingles = (
        [words[i : i + 4] for i in range(max(len(words) - 3, 1))] if words else []
    )
    hashes = np.array(
        [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles], "u8"
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> bit & 1).sum()) > len(hashes)
    )


def reference_components(fingerprints: list[int], distance: int) -> list[int]:
    """Label each fingerprint with the lowest index in its connected component, by brute force."""
    values = np.array(fingerprints, "u8")
    adjacency = np.bitwise_count(values[:, None] ^ values) <= distance
    labels = np.arange(len(fingerprints))
    prev_labels = None
    while not np.array_equal(labels, prev_labels):
        labels, prev_labels = (
            np.where(adjacency, labels, len(fingerprints)).min(axis=1),
            labels,
        )
    return labels.tolist()


def expected_groups(texts: list[str | None]) -> list[tuple]:
    fingerprints = [reference_fingerprint(text) for text in texts]
    return list(
        zip(
            range(len(texts)),
            (f"{x:016x}" for x in fingerprints),
            reference_components(fingerprints, 4),
        )
    )


def clustered_fingerprints() -> list[int]:
    """Generate a dense cluster, a long chain, and non-duplicates that share many bits."""
    rng = random.Random(1)
    centre, chain_node = rng.getrandbits(64), rng.getrandbits(64)
    fingerprints = {
        centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 7)))
        for _ in range(400)
    }
    fingerprints |= {
        chain_node := chain_node ^ sum(1 << bit for bit in rng.sample(range(64), 4))
        for _ in range(60)
    }
    fingerprints |= {rng.getrandbits(30) for _ in range(200)} | {
        0,
        2**64 - 1,
        2**64 - 2,
    }
    return sorted(fingerprints)


def test_sample_data_matches_brute_force(spark):
    texts = [
        row["text"]
        for row in sorted(sample_rows("documents"), key=lambda row: row["doc_id"])
    ]
    assert collect_sorted_tuples(
        queries.near_duplicates(spark, sample_data_dir("sf0.01"))
    ) == expected_groups(texts)


def test_edge_case_and_very_long_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "two words",
        random_text(1, 300_000),
        random_text(1, 300_000) + " more",
    ]
    docs = with_conflicting_columns(documents(spark, enumerate(texts)))
    actual = collect_sorted_tuples(simhash.near_duplicate_groups(docs))
    assert [
        (id_, f"{x % 2**64:016x}", group) for id_, x, group in actual
    ] == expected_groups(texts)


@pytest.mark.parametrize(
    "distance, max_bucket", [(4, 4096), (4, 100), (0, 1), (7, 4096)]
)
def test_edges_yield_same_components_as_brute_force(spark, distance, max_bucket):
    fingerprints = clustered_fingerprints()
    signed = np.array(fingerprints, "u8").view("i8").tolist()
    df = spark.range(1).select(
        explode(lit(signed).cast("array<long>")).alias("fingerprint")
    )
    roots = dict(
        collect_sorted_tuples(
            connected_components(
                simhash.find_near_duplicate_edges(df, distance, max_bucket)
            )
        )
    )
    first_index_by_root = {}
    actual = [
        first_index_by_root.setdefault(roots.get(x, x), i) for i, x in enumerate(signed)
    ]
    assert actual == reference_components(fingerprints, distance)


def test_gray_index_finds_all_close_pairs_within_each_bucket():
    values = np.array(clustered_fingerprints(), "u8")
    bucket_sizes = np.array([len(values) - 100, 100])
    actual = {
        pair
        for batch in GrayIndex(values, bucket_sizes).close_pairs(4)
        for pair in zip(*batch)
    }
    bucket_ids = np.repeat([0, 1], bucket_sizes)
    adjacency = (np.bitwise_count(values[:, None] ^ values) <= 4) & (
        bucket_ids[:, None] == bucket_ids
    )
    assert actual == set(zip(*np.nonzero(np.triu(adjacency, 1))))


def test_gray_rank_orders_codes_one_bit_apart(spark):
    codes = spark.range(256).select(shiftleft("id", 56).alias("code"))
    ordered = [
        code % 2**64
        for (code,) in codes.orderBy(simhash.gray_rank(col("code"))).collect()
    ]
    assert ordered[0] == 0
    assert {(a ^ b).bit_count() for a, b in zip(ordered, ordered[1:])} == {1}


def test_deduplication_keeps_one_row_per_group(spark):
    text = random_text(1, 3000)
    other_text = random_text(2, 3000)
    rows = [
        (5, text),
        (3, text.upper()),
        (3, text.upper()),
        (9, text + " tail"),
        (None, text),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*rows, (7, other_text, None, None), (8, None), (2, "")])
    )
    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_tuples(deduplicated_df, "doc_id", "root") == [
        (2, "extra"),
        (3, "extra"),
        (7, "extra"),
    ]


def test_empty_input(spark):
    assert simhash.drop_near_duplicates(documents(spark, [])).count() == 0


def test_joins_handle_skewed_fingerprints_and_components(spark, small_pieces):
    skew_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    duplicates = spark.range(60_000).select(
        col("id").alias("doc_id"), lit("same").alias("text")
    )
    near_duplicates = documents(
        spark, [(-1, random_text(1, 5000)), (-2, random_text(1, 5100))]
    )["doc_id", "text"]
    star_edges = spark.range(1, 60_000).select(
        col("id").alias("src"), (col("id") * 0).alias("dst")
    )
    try:
        for name, value in skew_conf.items():
            spark.conf.set(name, value)
        with executed_plans(spark) as dedup_plans:
            actual = collect_sorted_tuples(
                simhash.near_duplicate_groups(duplicates.union(near_duplicates)),
                "component_id",
            )
        assert actual == [(-2,)] * 2 + [(0,)] * 60_000
        with executed_plans(spark) as component_plans:
            assert connected_components(star_edges).count() == 59_999
    finally:
        for name in skew_conf:
            spark.conf.unset(name)
    for join_key in ("fingerprint", "root"):
        assert any(
            re.search(rf"hashpartitioning\(coalesce\({join_key}#.*_salt", plan)
            for plan in dedup_plans
        )
    assert any("SortMergeJoin(skew=true)" in plan for plan in component_plans)
