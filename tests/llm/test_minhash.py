from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from curbflow.llm import queries
from curbflow.llm.minhash import Banding, MinHashDedup
from curbflow.llm.shingle_sets import ParityBitmaps, ShingleSets
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    sample_rows,
    with_conflicting_columns,
    split_words,
)
from tests.support import sample_data_dir, collect_sorted_tuples


def shingles(text: str | None, size: int) -> set[tuple]:
    words = split_words(text)
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, bool(words)))
    }


def brute_force_similar_pairs(
    rows: list[tuple], shingle_size: int, threshold_pct: int = 80
) -> list[tuple]:
    sets, clusters = [shingles(text, shingle_size) for _, text in rows], list(
        range(len(rows))
    )
    for (i, a), (j, b) in combinations(enumerate(sets), 2):
        if a and 100 * min(len(a), len(b)) >= threshold_pct * max(len(a), len(b)):
            if clusters[i] != clusters[j] and 100 * len(a & b) >= threshold_pct * len(
                a | b
            ):
                clusters = [
                    clusters[i] if cluster == clusters[j] else cluster
                    for cluster in clusters
                ]
    min_doc_ids = {}
    for cluster, (doc_id, _) in zip(clusters, rows):
        if doc_id is not None:
            min_doc_ids[cluster] = min(doc_id, min_doc_ids.get(cluster, doc_id))
    results = [
        (
            doc_id,
            len(shingle_set),
            min_doc_ids.get(cluster),
            doc_id == min_doc_ids.get(cluster),
        )
        for (doc_id, _), shingle_set, cluster in zip(rows, sets, clusters)
    ]
    return sorted(
        results, key=lambda row: [(value is not None, value or 0) for value in row]
    )


def make_shingle_sets(texts: list[str | None], shingle_size: int) -> ShingleSets:
    return ShingleSets.of(
        pa.array([(text or "").encode() for text in texts]), shingle_size
    )


def numbered_words(start: int, end: int) -> str:
    return " ".join(f"n{number}" for number in range(start, end))


def test_matches_brute_force_on_sample_data(spark):
    rows = [(row["doc_id"], row["text"]) for row in sample_rows("documents")]
    actual = collect_sorted_tuples(
        queries.similar_documents(spark, sample_data_dir("sf0.01"))
    )
    assert actual == brute_force_similar_pairs(rows, 2)
    assert sum(is_kept for *_, is_kept in actual) < len({text for _, text in rows})


@pytest.mark.parametrize("size", [1, 2, 5])
def test_shingle_set_operations_and_symmetric_difference_bound(size):
    texts = [
        *EDGE_CASE_TEXTS,
        "ONE",
        "a b a b a b",
        "b a",
        *(random_text(1, n, 30) for n in (50, 70, 900)),
    ]
    left, right = np.array(list(combinations(range(len(texts)), 2))).T
    reference_pairs = [
        (shingles(texts[a], size), shingles(texts[b], size))
        for a, b in zip(left, right)
    ]
    sets = make_shingle_sets(texts, size)
    left_sets, right_sets = (
        ShingleSets.unpacked(sets.packed().take(indices)) for indices in (left, right)
    )
    assert left_sets.sizes.tolist() == [len(a) for a, _ in reference_pairs]
    assert left_sets.shared_with(right_sets).tolist() == [
        len(a & b) for a, b in reference_pairs
    ]
    digests = np.array(sets.digests())
    assert (digests[left] == digests[right]).tolist() == [
        a == b for a, b in reference_pairs
    ]
    lower_bounds = ParityBitmaps(sets.parities()).differing_bits(left, right)
    assert (
        lower_bounds <= [len(a ^ b) for a, b in reference_pairs]
    ).all() and lower_bounds.max() > 10


def test_lsh_collision_rate_matches_banding_probability():
    banding = Banding()
    starts = range(0, 600_000, 200)
    left, right = (
        banding.halves(
            make_shingle_sets(
                [numbered_words(n + shift, n + shift + 60) for n in starts], 1
            )
        )
        for shift in (0, 15)
    )
    assert (left == right).mean() == pytest.approx(0.6**banding.rows, abs=0.004)
    missed = (left == right).sum(axis=1) < 2
    assert missed.mean() == pytest.approx(banding.miss_chance(0.6), abs=0.025)
    assert (
        banding.miss_chance(0.8) < 1 / 86_000
        and banding.miss_chance(0.85) < 1 / 49_000_000
    )


def test_dense_clusters_chains_and_shared_passages_match_brute_force(
    spark, small_pieces
):
    rng = random.Random(3)
    words = numbered_words(0, 120).split()

    def make_near_duplicate(n_edits: int) -> str:
        edit_positions = set(rng.sample(range(120), n_edits))
        return " ".join(
            f"x{rng.random()}" if i in edit_positions else w
            for i, w in enumerate(words)
        )

    texts = [make_near_duplicate(rng.randrange(2, 8)) for _ in range(120)] + [
        make_near_duplicate(1)
    ] * 60
    texts += [numbered_words(start, start + 100) for start in range(1000, 1300, 10)]
    texts += [
        f"{numbered_words(2000, 2060)} {random_text(n, 4 + n, 5000)}" for n in range(40)
    ]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    dedup = MinHashDedup(2, tile_rows=16, first_proposals=1, crowded_half_key=8)
    assert collect_sorted_tuples(
        dedup.groups(documents(spark, rows))
    ) == brute_force_similar_pairs(rows, 2)


def test_edge_case_rows_and_threshold_boundary(spark):
    long_text = random_text(1, 200_000, 50_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "two\twords",
        "école İstanbul",
        long_text,
        f"{long_text} and more",
    ]
    texts += [
        numbered_words(*bounds)
        for bounds in [(0, 84), (0, 104), (200, 284), (200, 305)]
    ]
    rows = [*enumerate(texts, -5), (None, "ONE"), (None, "only here"), (None, None)]
    rows += [(50, f"{long_text} again")] * 2 + [(50, "another text")]
    docs = with_conflicting_columns(documents(spark, rows))
    docs = docs.withColumns(dict.fromkeys(["node", "size", "digest", "kept"], lit(0)))
    expected = brute_force_similar_pairs(rows, 5)
    assert collect_sorted_tuples(MinHashDedup().groups(docs)) == expected
    kept_ids = {doc_id for doc_id, *_, is_kept in expected if is_kept}
    deduplicated = MinHashDedup().drop_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert collect_sorted_tuples(deduplicated, "doc_id") == [
        row[:1] for row in expected if row[0] in kept_ids
    ]


def test_empty_input_and_invalid_banding(spark):
    assert MinHashDedup().groups(documents(spark, [])).count() == 0
    with pytest.raises(ValueError):
        MinHashDedup(banding=Banding(half_keys=1))
