from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from curbflow.llm import queries
from curbflow.llm.neighbours import EXACT, SearchParams, PermutationIndex, recall
from curbflow.llm.permutations import Segment, nearest_pivots
from tests.llm.support import sample_rows, with_conflicting_columns
from tests.support import INF, NAN, sample_data_dir, collect_sorted_tuples


def vectors_frame(spark, rows):
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table)


def brute_force_knn(
    vectors: dict[int, list[float]], query_ids, k: int = 5
) -> list[tuple]:
    ids = np.array(list(vectors))
    values = np.array(list(vectors.values()), np.float32).astype(float)
    unit_vectors = values / np.linalg.norm(values, axis=1)[:, None]
    neighbours = []
    for query_id in query_ids:
        scores = (unit_vectors * unit_vectors[ids == query_id]).sum(axis=1)
        top_k = [i for i in np.lexsort((ids, -scores)) if ids[i] != query_id][:k]
        neighbours += [
            (query_id, rank, ids[i], scores[i]) for rank, i in enumerate(top_k, 1)
        ]
    return neighbours


def assert_neighbours_equal(actual: list[tuple], expected: list[tuple]) -> None:
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3] for row in actual] == pytest.approx(
        [row[3] for row in expected], abs=1e-12
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_recall_on_sample_data(spark, scale):
    vectors = {
        row["vec_id"]: row["embedding"] for row in sample_rows("embeddings", scale)
    }
    expected = {
        (query_id, vec_id): score
        for query_id, _, vec_id, score in brute_force_knn(
            vectors, [x for x in vectors if x % 50 == 0]
        )
    }
    actual = collect_sorted_tuples(
        queries.nearest_neighbours(spark, sample_data_dir(scale)),
        "query_id",
        "vec_id",
        "score",
    )
    hits = [
        (score, expected[query_id, vec_id])
        for query_id, vec_id, score in actual
        if (query_id, vec_id) in expected
    ]
    assert len(actual) == len(expected) and len(hits) >= 0.93 * len(expected)
    assert max(abs(a - b) for a, b in hits) < 1e-12


def test_inverted_index_computes_spearman_footrule():
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(50, 6))
    pivots = rng.normal(size=(20, 6))
    permutations = nearest_pivots(vectors, pivots, 7)
    ranks = np.full((50, 20), 7)
    np.put_along_axis(ranks, permutations, np.arange(7), axis=1)
    actual = Segment.build(np.arange(50), vectors, pivots, 7).footrule(permutations[3])
    assert actual.tolist() == np.abs(ranks - ranks[3]).sum(axis=1).tolist()


def test_search_across_segments_and_blocks_with_duplicate_vectors(spark):
    values = np.random.default_rng(2).normal(size=(900, 8))
    values[::3] = values[0]
    vectors = dict(enumerate(values.tolist()))
    df = vectors_frame(spark, vectors.items())
    index = PermutationIndex.build(
        df, pivots=64, depth=16, segment_rows=200, region_rows=100
    )
    query_df = df.filter(col("vec_id") % 10 == 0)
    exact_df = index.search(query_df, effort=EXACT, block_rows=25)
    expected = brute_force_knn(vectors, range(0, 900, 10))
    assert_neighbours_equal(collect_sorted_tuples(exact_df), expected)
    approx_df = index.search(
        query_df, effort=SearchParams(regions=4, shortlist=25), block_rows=25
    )
    assert recall(approx_df, exact_df) > 0.9
    assert_neighbours_equal(
        collect_sorted_tuples(approx_df.filter(col("query_id") % 3 == 0)),
        [x for x in expected if x[0] % 3 == 0],
    )


def test_invalid_vectors_are_ignored(spark):
    valid = {1: [1.0, 0.0], 2: [3e38, 3e38], 3: [1e-40, 0.0], 4: [-1.0, 0.5]}
    invalid = [None, [], [0.0, 0.0], [1.0, None], [NAN, 1.0], [1.0, -INF]]
    rows = [*valid.items(), *enumerate(invalid, 10), (None, [1.0, 1.0]), (4, valid[4])]
    rows = with_conflicting_columns(vectors_frame(spark, rows))
    assert_neighbours_equal(
        collect_sorted_tuples(PermutationIndex.build(rows).search(rows)),
        brute_force_knn(valid, valid),
    )


def test_vectors_only_match_within_same_dimension(spark):
    rng = np.random.default_rng(3)
    dim_groups = [
        dict(enumerate(rng.normal(size=shape).tolist(), start_id))
        for start_id, shape in [(0, (400, 4)), (1000, (3, 7)), (2000, (1, 2))]
    ]
    df = vectors_frame(spark, [row for group in dim_groups for row in group.items()])
    query_df = df.filter(col("vec_id") >= 395).union(
        vectors_frame(spark, [(3000, [1.0] * 9)])
    )
    actual = PermutationIndex.build(df, pivots=16, depth=8).search(query_df)
    expected = brute_force_knn(dim_groups[0], range(395, 400)) + brute_force_knn(
        dim_groups[1], dim_groups[1]
    )
    assert_neighbours_equal(collect_sorted_tuples(actual), expected)


def test_probed_region_fraction_shrinks_as_index_grows(spark):
    probed_fractions = []
    for count in (1000, 8000):
        vectors = dict(
            enumerate(np.random.default_rng(4).normal(size=(count, 8)).tolist())
        )
        df = vectors_frame(spark, vectors.items())
        index = PermutationIndex.build(df, pivots=256, depth=32, region_rows=100)
        params = index.effort_for(k=5)
        probed_fractions.append(params.regions / len(index.sizes))
        actual = collect_sorted_tuples(
            index.search(df.filter("vec_id % 50 = 0"), 5, params), "query_id", "vec_id"
        )
        expected = {
            (query_id, vec_id)
            for query_id, _, vec_id, _ in brute_force_knn(vectors, range(0, count, 50))
        }
        assert len(expected.intersection(actual)) >= 0.93 * len(expected)
    assert probed_fractions[1] < min(probed_fractions[0] / 3, 0.15)


@pytest.mark.parametrize("rows", [[], [(1, [1.0])]])
def test_empty_or_single_vector_input_returns_no_neighbours(spark, rows):
    rows = vectors_frame(spark, rows)
    assert PermutationIndex.build(rows).search(rows).count() == 0
