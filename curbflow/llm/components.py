"""Connected components of a graph whose largest component may span much of the corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, greatest, least, when

from curbflow.session import materialize, release_materialized


def connected_components(raw_edges: DataFrame) -> DataFrame:
    """Map each non-root `node` of a (`src`, `dst`) edge list to `root`, its component's minimum.

    Edges are directed from the larger endpoint to the smaller. Each iteration attaches a node's
    other neighbors to its smallest one and applies pointer jumping, until every component is a
    star. To limit skew, a star's members are never grouped under its center: minima are partially
    aggregated before the shuffle, and the center is on the unique-key side of each join. That side
    is materialized so that adaptive query execution can split skewed partitions on the other.
    """
    src = col("src")
    dst = col("dst")
    parent = col("parent")
    grandparent = col("further")
    endpoints = greatest(src, dst).alias("src"), least(src, dst).alias("dst")
    edges = materialize(raw_edges.filter(src != dst).select(*endpoints).distinct())
    while True:
        parents = materialize(edges.groupBy("src").agg(F.min(dst).alias("parent")))
        next_edges = (
            edges.join(parents, "src")
            .join(parents.toDF("parent", "further"), "parent", "left")
            .groupBy(
                when(dst == parent, src).otherwise(dst).alias("src"),
                coalesce(grandparent, parent).alias("dst"),
            )
            .agg(bool_or((dst != parent) | grandparent.isNotNull()).alias("changed"))
        )
        previous_edges = edges
        edges = materialize(next_edges)
        release_materialized(previous_edges, parents)
        if not edges.filter("changed").count():
            return edges.select(src.alias("node"), dst.alias("root"))
