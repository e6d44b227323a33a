"""Test the graph jobs against dense linear algebra and other brute-force references."""

from __future__ import annotations

import random

import numpy as np
import pytest

from curbflow import schemas
from curbflow.jobs import network as jobs
from curbflow.operators import graphs
from curbflow.operators.communities import detect_communities, modularity
from curbflow.plans import network
from tests.support import (
    frame,
    run_sql,
    sample_data_dir,
    to_pandas,
    trips_frame,
    collect_sorted_tuples,
)

EDGE_SCHEMA = schemas.struct_of(src=schemas.INT, dst=schemas.INT, weight=schemas.DOUBLE)


def edge_frame(spark, edges):
    return frame(
        spark, EDGE_SCHEMA, (dict(zip(EDGE_SCHEMA.names, edge)) for edge in edges)
    )


def adjacency_matrix(
    edges: list[tuple], fill_value: float = 0.0
) -> tuple[list[int], np.ndarray]:
    nodes = sorted({node for edge in edges for node in edge[:2]})
    matrix = np.full((len(nodes), len(nodes)), fill_value)
    for src, dst, weight in edges:
        matrix[nodes.index(src), nodes.index(dst)] = weight
    return nodes, matrix


def query_route_edges(data_dir: str, weight_expr: str, where: str) -> list[tuple]:
    endpoints = "start_location_id AS a, end_location_id AS b"
    sql = f"SELECT {endpoints}, {weight_expr} FROM trips WHERE {where} GROUP BY 1, 2"
    return [tuple(row.values()) for row in run_sql(data_dir, sql).to_pylist()]


def exact_pagerank(weights: np.ndarray) -> np.ndarray:
    n = len(weights)
    out_weights = weights.sum(axis=1, keepdims=True)
    transition = np.divide(
        weights, out_weights, out=np.full_like(weights, 1 / n), where=out_weights > 0
    )
    return np.linalg.solve(np.eye(n) - 0.85 * transition.T, np.full(n, 0.15 / n))


def reference_modularity(weights: np.ndarray, labels: list) -> float:
    same_community = np.array([[a == b for b in labels] for a in labels])
    degree, total = weights.sum(axis=1), weights.sum()
    return ((weights - np.outer(degree, degree) / total) * same_community).sum() / total


def test_location_rank_matches_exact_pagerank(spark, any_data):
    nodes, weights = adjacency_matrix(
        query_route_edges(any_data, "count(*)", "a IS NOT NULL AND b IS NOT NULL")
    )
    actual = to_pandas(jobs.location_rank(spark, any_data)).sort_values("location_id")
    assert actual.location_id.tolist() == nodes
    assert actual.out_trips.tolist() == weights.sum(axis=1).tolist()
    assert actual.in_trips.tolist() == weights.sum(axis=0).tolist()
    assert np.abs(actual.score - exact_pagerank(weights)).sum() < 1e-8


@pytest.mark.parametrize(
    "edges",
    [
        [(0, node, 1.0) for node in range(1, 30)],
        [(1, 2, 1.0), (2, 1, 1.0), (3, 1, 5.0), (4, 4, 1.0)],
    ],
    ids=["dead ends", "cycle and loop"],
)
def test_pagerank_converges_with_dangling_nodes_and_cycles(spark, edges):
    scores = [
        score
        for _, score in collect_sorted_tuples(
            graphs.pagerank(edge_frame(spark, edges)), "node", "score"
        )
    ]
    assert scores == pytest.approx(exact_pagerank(adjacency_matrix(edges)[1]), abs=1e-8)


def test_travel_times_match_floyd_warshall(spark, any_data):
    is_valid = "a <> b AND isfinite(duration_min) AND duration_min > 0"
    nodes, direct = adjacency_matrix(
        query_route_edges(any_data, "quantile_disc(duration_min, 0.5)", is_valid),
        np.inf,
    )
    shortest = direct.copy()
    for via in range(len(nodes)):
        shortest = np.minimum(shortest, shortest[:, [via]] + shortest[[via], :])
    pairs = [(a, b) for a, b in zip(*np.nonzero(np.isfinite(shortest))) if a != b]
    actual = collect_sorted_tuples(jobs.location_travel_times(spark, any_data))
    assert [row[:2] for row in actual] == [(nodes[a], nodes[b]) for a, b in pairs]
    assert np.allclose(
        [row[2] for row in actual], [shortest[pair] for pair in pairs], rtol=1e-12
    )
    assert [row[3] or np.inf for row in actual] == [direct[pair] for pair in pairs]


def test_shortest_paths_have_no_hop_limit(spark):
    edges = [(node, node + 1, 1.0) for node in range(14)] + [(0, 14, 99.0)]
    actual = collect_sorted_tuples(graphs.shortest_paths(edge_frame(spark, edges)))
    assert actual == [(a, b, b - a) for a in range(15) for b in range(a + 1, 15)]


def test_connected_components_on_long_chain_and_large_star(spark, small_pieces):
    chain = random.Random(1).sample(range(1000), 150)
    components = [chain, list(range(2000, 2100)), [5000, 5001]]
    edges = [(a, b, 1.0) for a, b in zip(chain, chain[1:])]
    edges += [(2000, leaf, 1.0) for leaf in components[1]] + [
        (5000, 5001, 1.0),
        (5001, 5000, 1.0),
    ]
    members: dict[int, list[int]] = {}
    for node, component in collect_sorted_tuples(
        graphs.connected_components(edge_frame(spark, edges))
    ):
        members.setdefault(component, []).append(node)
    assert sorted(members.values()) == sorted(map(sorted, components))


def test_ring_detection_is_transitive_and_separates_driver_and_passenger_ids(spark):
    def make_trips(driver: str, passenger: str, count: int) -> list[dict]:
        return [{"driver_id": driver, "passenger_id": passenger}] * count

    trips = (
        make_trips("B", "p", 3)
        + make_trips("A", "p", 3)
        + make_trips("B", "q", 3)
        + make_trips("C", "q", 12)
    )
    trips += (
        make_trips("Z", "A", 3)
        + make_trips("Y", "r", 3)
        + make_trips("X", "r", 13)
        + make_trips("W", "s", 2)
    )
    assert collect_sorted_tuples(network.detect_rings(trips_frame(spark, trips))) == [
        *[("driver", name, "A", 3, 2) for name in "ABC"],
        ("driver", "X", "X", 1, 1),
        ("driver", "Z", "Z", 1, 1),
        ("passenger", "A", "Z", 1, 1),
        *[("passenger", name, "A", 3, 2) for name in "pq"],
        ("passenger", "r", "X", 1, 1),
    ]


def area_modularities(spark, data_dir: str) -> tuple[float, float]:
    """Return the modularity of the detected service areas and of the district baseline."""
    locations = run_sql(data_dir, "FROM locations").to_pylist()
    districts = {row["location_id"]: row["district"] for row in locations}
    edges = [
        e
        for e in query_route_edges(data_dir, "count(*)", "a <> b")
        if e[0] in districts and e[1] in districts
    ]
    nodes, weights = adjacency_matrix(edges)
    weights += weights.T
    actual = to_pandas(jobs.service_areas(spark, data_dir)).sort_values("location_id")
    assert actual.location_id.tolist() == nodes
    assert actual.trip_ends.tolist() == weights.sum(axis=1).tolist()
    assert (
        actual.area_id == actual.groupby("area_id").location_id.transform("min")
    ).all()
    area_modularity = reference_modularity(weights, actual.area_id.tolist())
    assert np.allclose(actual.modularity, area_modularity, rtol=0, atol=1e-9)
    return area_modularity, reference_modularity(
        weights, [districts[node] for node in nodes]
    )


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.1"])
def test_service_area_modularity_is_comparable_to_district_baseline(spark, scale):
    area_modularity, district_modularity = area_modularities(
        spark, sample_data_dir(scale)
    )
    assert area_modularity >= 0.9 * district_modularity


def test_service_areas_handle_edge_case_trips(spark, awkward_data):
    area_modularity, district_modularity = area_modularities(spark, awkward_data)
    assert area_modularity >= district_modularity


def test_service_areas_find_separate_towns(spark):
    towns = [range(0, 5), range(10, 16), range(20, 24)]
    pairs = [(a, b) for town in towns for a in town for b in town] + [(0, 10), (11, 20)]
    trips_df = trips_frame(
        spark, (dict(zip(schemas.ROUTE_KEYS, pair)) for pair in pairs)
    )
    locations_df = frame(
        spark, schemas.LOCATION_SCHEMA, ({"location_id": n} for n in range(30))
    )
    areas = dict(
        collect_sorted_tuples(
            network.detect_service_areas(trips_df, locations_df),
            "location_id",
            "area_id",
        )
    )
    assert areas == {location: town[0] for town in towns for location in town}


def test_communities_merge_while_modularity_increases(spark):
    """In a ring of 30 triangles, merging neighbours gives small but positive modularity gains."""
    pairs = [
        (3 * n + a, (3 * n + b) % 90)
        for n in range(30)
        for a, b in ((0, 1), (0, 2), (1, 2), (2, 3))
    ]
    edges_df = graphs.symmetrize_edges(
        edge_frame(spark, [(*pair, 1.0) for pair in pairs])
    )
    assert modularity(edges_df, detect_communities(edges_df)) > 0.8
