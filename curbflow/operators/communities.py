"""Community detection by the Louvain method (Blondel et al., 2008), with parallel node moves.

Edges are rows of `src`, `dst` and `weight`, listed in both directions.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, pmod, struct, when, xxhash64

from curbflow.session import materialize, release_materialized

# If all nodes moved in every iteration, neighbours could swap communities forever.
_MOVE_PROBABILITY = 0.85
_ROUNDING_TOLERANCE = 1e-9


def detect_communities(edges: DataFrame) -> DataFrame:
    """Assign each `node` to a `community` by greedy modularity optimisation.

    Nodes move to the neighbouring community with the highest gain while modularity improves.
    Each community is then contracted to one node, and this repeats until no move improves it.
    """
    (total_weight,) = edges.agg(F.sum("weight")).first()
    assignments = None
    for level in count():
        state, moved = _run_local_moves(edges, total_weight or 1, level)
        membership = state.select("node", "community")
        if not moved:
            return membership if assignments is None else assignments
        merged = membership
        if assignments is not None:
            merged = (
                assignments.toDF("member", "node")
                .join(membership, "node")
                .select("member", "community")
            )
        to_release = [state, assignments, edges] if level else [state]
        assignments = materialize(merged.toDF("node", "community"))
        edges = materialize(contract_graph(edges, membership))
        release_materialized(*to_release)


def contract_graph(edges: DataFrame, membership: DataFrame) -> DataFrame:
    """Contract each community to one node. Intra-community edges become a weighted self-loop."""
    return (
        edges.join(membership.toDF("src", "from"), "src")
        .join(membership.toDF("dst", "to"), "dst")
        .groupBy("from", "to")
        .agg(F.sum("weight"))
        .toDF("src", "dst", "weight")
    )


def modularity(edges: DataFrame, membership: DataFrame) -> float | None:
    """Return the fraction of edge weight within communities minus that expected at random."""
    weight = col("weight").cast("double")
    per_community = (
        contract_graph(edges, membership)
        .groupBy("src")
        .agg(
            F.sum(when(col("src") == col("dst"), weight).otherwise(0)).alias("inside"),
            F.sum(weight).alias("volume"),
        )
    )
    total_weight = F.sum("volume")
    expected = F.sum(F.pow("volume", 2)) / F.pow(total_weight, 2)
    return per_community.agg(F.sum("inside") / total_weight - expected).first()[0]


def _run_local_moves(
    edges: DataFrame, total_weight: float, level: int
) -> tuple[DataFrame, bool]:
    """Return one level's best state, with `node` and `community`, and whether any node moved."""

    def evaluate_state(state: DataFrame) -> tuple[DataFrame, float, int]:
        moves = materialize(_find_best_moves(edges, state, total_weight))
        movable_count = count_if(
            col("may_move") & (col("gain") > _ROUNDING_TOLERANCE * total_weight)
        )
        # The nodes' scores for their current communities sum to modularity, up to a constant.
        quality, num_movable = moves.agg(
            F.sum("own") / total_weight, movable_count
        ).first()
        return moves, quality, num_movable

    degrees = edges.groupBy(col("src").alias("node")).agg(
        F.sum("weight").cast("double").alias("degree")
    )
    best_state, quality, num_movable = evaluate_state(
        degrees.withColumn("community", col("node"))
    )
    move_probability, moved = _MOVE_PROBABILITY, False
    for iteration in count():
        # Individually improving moves can cancel out. If so, retry with fewer, down to just one.
        if not num_movable or move_probability * num_movable < 0.25:
            return best_state, moved
        random_draw = (
            pmod(xxhash64("node", lit(level), lit(iteration)), lit(2**30)) / 2**30
        )
        should_move = col("may_move") & (
            (random_draw < move_probability) | lit(num_movable == 1)
        )
        new_community = when(should_move, col("best")).otherwise(col("community"))
        new_state, new_quality, new_num_movable = evaluate_state(
            best_state.select("node", "degree", new_community.alias("community"))
        )
        if new_quality > quality + _ROUNDING_TOLERANCE:
            release_materialized(best_state)
            best_state, quality, num_movable, moved = (
                new_state,
                new_quality,
                new_num_movable,
                True,
            )
        else:
            release_materialized(new_state)
            if moved:
                return best_state, True
            move_probability /= 2


def _find_best_moves(
    edges: DataFrame, state: DataFrame, total_weight: float
) -> DataFrame:
    """Add each node's current community score (`own`), `best` community and `gain` from moving."""
    node, degree = col("node"), col("degree")
    volumes = state.groupBy(col("community").alias("option")).agg(
        F.sum(degree).alias("volume")
    )
    candidate_weights = (
        edges.filter(col("src") != col("dst"))
        .join(state.select(node.alias("dst"), col("community").alias("option")), "dst")
        .select(col("src").alias("node"), "option", "weight")
        .union(state.select(node, "community", lit(0)))
        .groupBy("node", "option")
        .agg(F.sum("weight").alias("weight"))
    )
    is_current = col("option") == col("community")
    volume_without_node = col("volume") - when(is_current, degree).otherwise(0)
    score = col("weight") - degree * volume_without_node / total_weight
    best = F.max(
        struct(score.alias("benefit"), is_current.alias("stays"), "option", "volume")
    )
    is_singleton = F.max(when(is_current, volume_without_node)) == 0
    # To prevent swaps, only the lower-degree node moves when two singletons select each other.
    has_lower_volume = struct(degree.alias("a"), node.alias("b")) < struct(
        best["volume"].alias("a"), best["option"].alias("b")
    )
    return (
        candidate_weights.join(state, "node")
        .join(volumes, "option")
        .groupBy("node", "degree", "community")
        .agg(
            best["option"].alias("best"),
            F.max(when(is_current, score)).alias("own"),
            (best["benefit"] - F.max(when(is_current, score))).alias("gain"),
            (~is_singleton | has_lower_volume).alias("may_move"),
        )
    )
