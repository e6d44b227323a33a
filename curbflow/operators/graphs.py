"""Graph algorithms as iterative joins. Edges are rows of `src`, `dst` and optionally `weight`.

Each algorithm checkpoints its state to shared storage every few iterations, which truncates the
lineage and avoids recomputing from the start after an executor is lost.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from curbflow.operators.frames import union_all
from curbflow.operators.skew import skew_join
from curbflow.session import materialize, release_materialized, shuffle_partitions

_PAGERANK_CHECKPOINT_INTERVAL = 8


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return every edge in both directions."""
    directions = array(
        struct("src", "dst"), struct(col("dst").alias("src"), col("src").alias("dst"))
    )
    return edges.select(inline(directions), *edges.drop("src", "dst").columns)


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Return each `node` with its `out_weight`, `in_weight` and weighted PageRank `score`.

    Teleportation goes through a virtual hub node with a null id, so each iteration is one join and
    sum with no global aggregate. Self-loops would slow convergence, so they are excluded from the
    random walk, and each node's mass is then scaled by its expected holding time.
    """
    nodes = materialize(_with_exit_probability(edges, damping))
    num_nodes = max(nodes.count(), 1)
    node = col("node")
    exit_probability = col("leaves")
    hub = lit(None).cast(nodes.schema["node"].dataType)
    single_row = edges.sparkSession.range(1)
    edge_probability = damping * col("weight") / col("out_weight")
    teleport_probability = when(col("out_weight") > 0, 1 - damping).otherwise(1.0)
    transitions = materialize(
        edges.filter(col("src") != col("dst"))
        .join(nodes, col("src") == node)
        .select("src", "dst", (edge_probability / exit_probability).alias("chance"))
        .union(nodes.select(node, hub, teleport_probability / exit_probability))
        # The hub retains half its mass to prevent oscillation when there are many dangling nodes.
        .union(nodes.select(hub, node, lit(0.5 / num_nodes)))
        .union(single_row.select(hub, hub, lit(0.5)))
    )
    initial_mass = nodes.select(node, (exit_probability / num_nodes).alias("mass"))
    initial_mass = initial_mass.union(single_row.select(hub, lit(2 * (1 - damping))))
    stationary_mass = _propagate_until_converged(transitions, initial_mass, tolerance)
    ranks = nodes.join(stationary_mass, "node").withColumn(
        "stay", col("mass") / exit_probability
    )
    (total,) = ranks.agg(F.sum("stay")).first()
    return ranks.select(
        node, "out_weight", "in_weight", (col("stay") / total).alias("score")
    )


def _with_exit_probability(edges: DataFrame, damping: float) -> DataFrame:
    """Return each node's out and in weights, and `leaves`: 1 minus its self-loop probability."""
    weight = col("weight")
    loop_weight = when(col("src") == col("dst"), weight)
    endpoints = [
        edges.select(
            col("src").alias("node"), weight.alias("out"), loop_weight.alias("loop")
        ),
        edges.select(col("dst").alias("node"), weight.alias("in")),
    ]
    return (
        union_all(endpoints)
        .groupBy("node")
        .agg(
            coalesce(F.sum("out"), lit(0)).alias("out_weight"),
            coalesce(F.sum("in"), lit(0)).alias("in_weight"),
            coalesce(1 - damping * F.sum("loop") / F.sum("out"), lit(1.0)).alias(
                "leaves"
            ),
        )
    )


def _propagate_until_converged(
    transitions: DataFrame, mass: DataFrame, tolerance: float
) -> DataFrame:
    """Run power iteration on `mass` until the estimated remaining L1 error is below `tolerance`."""
    previous_delta = None
    while True:
        previous_mass = mass
        for _ in range(_PAGERANK_CHECKPOINT_INTERVAL):
            mass = (
                transitions.join(mass, col("src").eqNullSafe(col("node")))
                .groupBy(col("dst").alias("node"))
                .agg(F.sum(col("chance") * col("mass")).alias("mass"))
            )
        mass = materialize(mass)
        signed_mass = mass.union(previous_mass.select("node", -col("mass")))
        node_deltas = signed_mass.groupBy("node").agg(
            F.abs(F.sum("mass")).alias("moved")
        )
        (delta,) = node_deltas.agg(F.sum("moved")).first()
        release_materialized(previous_mass)
        # Deltas decay geometrically, so the last two give an estimate of the remaining error.
        decay_rate = min(delta / previous_delta, 0.9) if previous_delta else 0.9
        if not delta or delta * decay_rate / (1 - decay_rate) < tolerance:
            return mass
        previous_delta = delta


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return the shortest-path `weight` from each `src` to every other reachable node.

    Weights must be positive, with one edge per pair. All sources are processed together, and only
    the paths that improved in the previous iteration are extended.
    """
    hops = materialize(edges.select("src", "dst", "weight").toDF("dst", "to", "hop"))
    paths = edges.select("src", "dst", "weight", lit(True).alias("improved"))
    while True:
        # The join fans out, so spread even a small frontier over all partitions.
        frontier = paths.filter("improved").repartition(
            shuffle_partitions(edges.sparkSession), "src"
        )
        extended = frontier.join(hops, "dst").filter(col("to") != col("src"))
        extended = extended.select("src", "to", col("weight") + col("hop"))
        candidates = union_all(
            [extended.toDF("src", "dst", "new"), paths.select("src", "dst", "weight")]
        )
        old_weight = F.min("weight")
        new_weight = F.min("new")
        improved = coalesce(new_weight < old_weight, old_weight.isNull()).alias(
            "improved"
        )
        shortest = candidates.groupBy("src", "dst").agg(
            least(old_weight, new_weight).alias("weight"), improved
        )
        previous, paths = paths, materialize(shortest)
        release_materialized(previous)
        if paths.filter("improved").isEmpty():
            return paths.filter(col("src") != col("dst")).drop("improved")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` that has an edge to another with a `component`, the id of one member.

    Uses randomized contraction (Bögeholz, Brand and Todor, 2020). Each node is labelled with the
    lowest-hash id among itself and its neighbours, and nodes with the same label are merged. Each
    iteration shrinks the graph by a constant factor, so even a long chain takes O(log n) of them.
    """
    src, dst = col("src"), col("dst")
    edges = materialize(
        symmetrize_edges(edges.select(src, dst).filter(src != dst)).distinct()
    )
    label_mappings = []
    for iteration in count():
        ranked = [
            struct(
                xxhash64(lit(iteration), endpoint).alias("rank"), endpoint.alias("id")
            )
            for endpoint in (src, dst)
        ]
        representative = F.min(least(*ranked))["id"]
        labels = materialize(
            edges.groupBy(src.alias("node")).agg(representative.alias("component"))
        )
        label_mappings.append(labels)
        half_relabelled = materialize(_rename_and_reverse(edges, labels))
        previous = edges
        edges = materialize(
            _rename_and_reverse(half_relabelled, labels).filter(src != dst)
        )
        release_materialized(previous, half_relabelled)
        if edges.isEmpty():
            break

    # Later mappings are smaller, so compose them from last to first.
    components = label_mappings.pop()
    for labels in reversed(label_mappings):
        final_mapping = components.toDF("component", "_final")
        joined = skew_join(labels, final_mapping, ["component"], "left")
        final_label = coalesce("_final", "component").alias("component")
        previous = components
        components = materialize(joined.select("node", final_label))
        release_materialized(previous, labels)
    return components


def _rename_and_reverse(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Relabel each edge's `src` and reverse the edge. Applied twice, it relabels both endpoints."""
    relabelled = skew_join(edges, labels.toDF("src", "name"), ["src"])
    return relabelled.select("dst", "name").distinct().toDF("src", "dst")
