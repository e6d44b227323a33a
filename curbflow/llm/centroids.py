"""Subtree sums over an arbitrary forest, using centroid decomposition.

The nodes whose subtrees contain more than half of a component form a path, the *spine*, from the
component's root to its centroid. The centroid's subtree is contained in that of every spine node,
so its total is added to each of them. Removing the centroid leaves components of at most half the
size, which are processed recursively. Each node therefore contributes to each ancestor exactly
once, and the number of rounds is logarithmic in the tree size, regardless of depth.

Large components are split with joins. Once small enough, they are solved in batches within tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, max_by, when

from curbflow.llm.arrays import align_batches_to_groups
from curbflow.llm.corpus import Batches, map_batches
from curbflow.operators.frames import expand_range, union_all
from curbflow.operators.skew import skew_join
from curbflow.session import (
    run_concurrently,
    materialize,
    release_materialized,
    shuffle_partitions,
)

MAX_TASK_NODES = 2**16
_MIN_SPLIT_NODES = 1024


def subtree_totals(
    nodes: DataFrame,
    paths: DataFrame,
    weights: Sequence[str],
    task_nodes: int = MAX_TASK_NODES,
) -> DataFrame:
    """Sum each long-typed column in `weights` over every `node` and all its descendants.

    `paths` covers the forest with paths starting at its roots. It has one row per `path` and
    0-based `depth`, with the `node` and its `parent`. `nodes` has one row per node with the same
    columns (using the smallest path through the node), its tree's `root` and the weights. Both
    should be materialized. Components are split until they have at most `task_nodes` nodes and
    are not much larger than an average partition. This threshold does not affect the result.
    """
    if task_nodes < 1:
        raise ValueError("A task must take at least one node.")
    spark = nodes.sparkSession
    sums = [F.sum(name).alias(name) for name in weights]
    partition_limit = 2 * nodes.count() // shuffle_partitions(spark)
    task_nodes = min(task_nodes, max(partition_limit, _MIN_SPLIT_NODES))
    node_cols = ["node", "parent", "path", "depth", *weights]
    large = nodes.select(
        *node_cols, col("root").alias("component"), lit(0).cast("long").alias("top")
    )
    partial_totals, intermediates = [], []
    while True:
        spines = materialize(_centroid_paths(large, paths))
        split_nodes = _split(large, spines, paths)
        release_materialized(*intermediates)
        centroid_totals = (
            split_nodes.filter("is_below")
            .groupBy(col("split").alias("component"))
            .agg(*sums)
        )
        remaining = split_nodes.filter(col("component").isNotNull()).select(
            *node_cols, "component", "top"
        )
        oversized = (
            remaining.groupBy("component")
            .count()
            .filter(col("count") > task_nodes)
            .drop("count")
        )
        centroid_totals, oversized = run_concurrently(
            spark, *(partial(materialize, x) for x in (centroid_totals, oversized))
        )
        spine_totals = skew_join(spines, centroid_totals, ["component"]).select(
            "node", *weights
        )
        small = skew_join(remaining, oversized, ["component"], "anti")
        partial_totals.append(
            materialize(spine_totals.union(_compute_local_totals(small, weights)))
        )
        release_materialized(spines, centroid_totals)
        intermediates = [split_nodes, oversized]
        if oversized.isEmpty():
            release_materialized(*intermediates)
            return union_all(partial_totals).groupBy("node").agg(*sums)
        large = skew_join(remaining, oversized, ["component"], "semi")


def forest_totals(parent: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Compute subtree sums in memory from one row of weights per node. A root's `parent` is -1."""
    totals = np.zeros_like(weights)
    active = np.arange(len(parent))
    while len(active):
        size, root = _subtree_sizes_and_roots(parent)
        spine = np.flatnonzero(2 * size > size[root])
        centroids = np.setdiff1d(spine, parent[spine])
        centroid_by_root = np.zeros(len(parent), np.int64)
        centroid_by_root[root[centroids]] = centroids

        # Detach each centroid so that summing by root gives its subtree total.
        parent = parent.copy()
        root_totals = np.zeros_like(weights[active])
        parent[centroids] = -1
        np.add.at(root_totals, _subtree_sizes_and_roots(parent)[1], weights[active])
        totals[active[spine]] += root_totals[centroid_by_root[root[spine]]]

        remaining = np.delete(np.arange(len(parent)), centroids)
        new_index = np.full(len(parent) + 1, -1)
        new_index[remaining] = np.arange(len(remaining))
        active = active[remaining]
        parent = new_index[parent[remaining]]
    return totals


def _subtree_sizes_and_roots(parent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compute each node's subtree size and root by pointer jumping."""
    size = np.ones(len(parent))
    ancestor = parent.copy()
    root = np.where(parent < 0, np.arange(len(parent)), parent)
    while len(active := np.flatnonzero(ancestor >= 0)):
        size += np.bincount(ancestor[active], size[active], len(parent))
        root, ancestor[active] = root[root], ancestor[ancestor[active]]
    return size, root


def _centroid_paths(members: DataFrame, paths: DataFrame) -> DataFrame:
    """Return each `node` and `depth` on the path from a `component`'s root to its centroid.

    Members assigned to the same path form a contiguous segment, which that path connects to the
    component's root. The segment's depth range therefore determines how much it adds to the
    subtree size of each node along the path.
    """
    segments = members.groupBy("component", "top", "path").agg(
        F.min("depth").alias("first"), F.max("depth").alias("last")
    )
    size_contribution = col("last") - greatest("first", "depth") + 1
    subtree_sizes = (
        expand_range(segments, "depth", col("top"), col("last"), 1)
        .join(paths.select("path", "depth", "node").hint("merge"), ["path", "depth"])
        .groupBy("component", "node", "depth")
        .agg(F.sum(size_contribution).alias("size"))
    )
    component_sizes = materialize(members.groupBy("component").count())
    joined = skew_join(materialize(subtree_sizes), component_sizes, ["component"])
    return joined.filter(2 * col("size") > col("count")).select(
        "component", "node", "depth"
    )


def _split(members: DataFrame, spines: DataFrame, paths: DataFrame) -> DataFrame:
    """Split components at their centroids, updating `component` (null for a centroid) and `top`.
    Adds `split`, the original component, and `is_below`, which flags the centroid's subtree.
    """
    centroids = materialize(
        spines.groupBy("component").agg(max_by("node", "depth").alias("parent"))
    )
    branches = skew_join(paths, centroids, ["parent"]).select(
        "component",
        "path",
        col("node").alias("branch"),
        col("depth").alias("branch_depth"),
    )
    branches = materialize(branches)
    joined = skew_join(members, centroids.toDF("component", "centroid"), ["component"])
    joined = skew_join(joined, branches, ["component", "path"], "left")
    is_centroid = col("node") == col("centroid")
    in_branch = (col("depth") >= col("branch_depth")).eqNullSafe(True)
    updates = {
        "split": col("component"),
        "is_below": is_centroid | in_branch,
        "component": when(in_branch, col("branch")).when(
            ~is_centroid, col("component")
        ),
        "top": when(in_branch, col("branch_depth")).otherwise(col("top")),
    }
    split_nodes = materialize(
        joined.withColumns(updates).drop("centroid", "branch", "branch_depth")
    )
    release_materialized(centroids, branches)
    return split_nodes


def _compute_local_totals(members: DataFrame, weights: Sequence[str]) -> DataFrame:
    members = members.select("component", "node", "parent", *weights)
    ordered = members.repartition("component").sortWithinPartitions("component")
    schema = members.select("node", *weights).schema
    return map_batches(ordered, partial(_local_totals_batches, list(weights)), schema)


def _local_totals_batches(weights: list[str], batches: Batches) -> Batches:
    for batch in align_batches_to_groups(batches, ["component"]):
        # A component root's parent is a removed centroid, so the lookup misses and maps to -1.
        parent = pc.index_in(batch["parent"], batch["node"]).fill_null(-1).to_numpy()
        node_weights = np.stack([batch[name].to_numpy() for name in weights], axis=1)
        totals = forest_totals(parent.astype(np.int64), node_weights)
        yield pa.record_batch(
            [batch["node"], *map(pa.array, totals.T)], ["node", *weights]
        )
