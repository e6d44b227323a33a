"""Tests for the conversation prefix trie. All chat turns are synthetic."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from curbflow.llm import centroids
from curbflow.llm.prefix_trie import PrefixTrie
from tests.llm.support import EDGE_CASE_TEXTS, sample_rows, with_conflicting_columns
from tests.support import collect_sorted_tuples

COLUMNS = (
    "conv_id depth parent_conv_id n_convs n_children n_leaves saved_tokens ends_sha256"
).split()


def turns_frame(spark, rows):
    return spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )


def group_ordered_turns(rows) -> dict[int, list[tuple]]:
    turns_by_conv = defaultdict(list)
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            turns_by_conv[conv_id].append(
                (turn is not None, turn or 0, role or "", text or "")
            )
    return {
        conv_id: [turn[2:] for turn in sorted(turns)]
        for conv_id, turns in turns_by_conv.items()
    }


def reference_trie(conversations: dict[int, list[tuple]]) -> list[tuple]:
    node_ids, nodes = {}, []
    for conv_id, turns in sorted(conversations.items()):
        node_id = None
        for depth, turn in enumerate([("", ""), *turns]):
            parent = node_id
            node_id = node_ids.setdefault((node_id, turn), len(nodes))
            if node_id == len(nodes):
                nodes.append({"parent": parent, "depth": depth, "chars": len(turn[1])})
                nodes[node_id] |= {
                    "members": [],
                    "ends": [],
                    "children": 0,
                    "leaves": 0,
                    "saved": 0,
                }
            nodes[node_id]["members"].append(conv_id)
        nodes[node_id]["ends"].append(str(conv_id))
    results = []
    for node in reversed(nodes):
        n_leaves = node["leaves"] or 1
        conv_ids = node["members"]
        saved_tokens = node["saved"] + (len(conv_ids) - 1) * node["chars"]
        parent_conv_id = None
        if node["parent"] is not None:
            parent = nodes[node["parent"]]
            parent_conv_id = parent["members"][0]
            for name, amount in (
                ("children", 1),
                ("leaves", n_leaves),
                ("saved", saved_tokens),
            ):
                parent[name] += amount
        digest = hashlib.sha256(",".join(node["ends"]).encode()).hexdigest()
        node_fields = (
            conv_ids[0],
            node["depth"],
            parent_conv_id,
            len(conv_ids),
            node["children"],
        )
        results.append((*node_fields, n_leaves, saved_tokens, digest))
    return sorted(results)


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(st.tuples(st.integers(1, 6), st.integers(-(2**50), 2**50)), max_size=60)
)
def test_forest_totals_match_naive_ancestor_traversal(nodes):
    parent = np.array(
        [max(i - offset, -1) for i, (offset, _) in enumerate(nodes)], np.int64
    )
    weights = np.array([(weight, 1) for _, weight in nodes], np.int64).reshape(-1, 2)
    expected = np.zeros_like(weights)
    for start in range(len(nodes)):
        node_id = start
        while node_id >= 0:
            expected[node_id] += weights[start]
            node_id = parent[node_id]
    assert (centroids.forest_totals(parent, weights) == expected).all()


def test_matches_reference_trie_on_sample_data(spark):
    rows = [tuple(row.values()) for row in sample_rows("conversations", "sf0.1")]
    actual = PrefixTrie.build(turns_frame(spark, rows)).with_ending_digests()
    assert collect_sorted_tuples(actual, *COLUMNS) == reference_trie(
        group_ordered_turns(rows)
    )


def test_deep_branching_trie_is_decomposed_in_few_rounds(
    spark, small_pieces, monkeypatch
):
    rng = random.Random(1)
    long_conv = [f"turn {number % 7}" for number in range(300)]
    convs = [
        long_conv,
        *(long_conv[: rng.randrange(300)] + rng.choices("ab", k=3) for _ in range(30)),
    ]
    convs = [["hello", "hi"]] * 60 + convs[::-1]
    rows = [
        (conv_id, turn, "user", text)
        for conv_id, conv in enumerate(convs)
        for turn, text in enumerate(conv)
    ]
    split_calls, original_split = [], centroids._split
    monkeypatch.setattr(
        centroids,
        "_split",
        lambda *args: split_calls.append(1) or original_split(*args),
    )
    trie = PrefixTrie.build(turns_frame(spark, rows), task_nodes=50)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "100")
    try:
        assert collect_sorted_tuples(
            trie.with_ending_digests(), *COLUMNS
        ) == reference_trie(group_ordered_turns(rows))
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    assert len(split_calls) == 3


def test_edge_case_rows(spark):
    rows = [
        (conv_id, None, None, text) for conv_id, text in enumerate(EDGE_CASE_TEXTS, -4)
    ]
    rows += [(10, 1, "user", text) for text in EDGE_CASE_TEXTS] + [
        (10, None, "z", "z"),
        (10, -5, "", ""),
    ]
    rows += [(9, i, *turn) for i, turn in enumerate(group_ordered_turns(rows)[10][:9])]
    rows += [(11, 0, "a", "b:c"), (12, 0, "a:b", "c"), (None, 0, "user", "of no one")]
    rows += [(conv_id, 2**62, "user", "é" * 500_000) for conv_id in (13, 13, 14)]
    rows += [(15, 0, "u", "a"), (15, 1, "u", "b"), (16, 0, "u", "b"), (16, 1, "u", "a")]
    turns = with_conflicting_columns(turns_frame(spark, rows))
    turns = turns.withColumns(
        dict.fromkeys(["node", "parent", "depth", "said"], lit(0))
    )
    conv_ids_df = spark.createDataFrame(
        [(100,), (20,), (20,), (9,), (None,)], "conv_id long"
    )
    actual = PrefixTrie.build(turns, conv_ids_df).with_ending_digests()
    assert collect_sorted_tuples(actual, *COLUMNS) == reference_trie(
        group_ordered_turns(rows) | {20: [], 100: []}
    )


def test_empty_input_and_invalid_task_nodes(spark):
    assert PrefixTrie.build(turns_frame(spark, [])).with_ending_digests().count() == 0
    with pytest.raises(ValueError):
        centroids.subtree_totals(spark.range(0), spark.range(0), ["id"], task_nodes=0)
