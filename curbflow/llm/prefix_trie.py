"""A trie of conversation prefixes, used to measure the savings from prefix sharing.

Each node is identified by a 128-bit digest of its turns. The digest is computed from running sums,
so a conversation is never collected into one row and a very long one can span several tasks. Texts
are hashed map-side and shuffled only if their turn numbers tie. Member counts are pre-aggregated
before each shuffle.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    length,
    lit,
    max_by,
    monotonically_increasing_id,
    shiftrightunsigned,
    spark_partition_id,
    when,
    xxhash64,
)

from curbflow.llm.arrays import group_starts
from curbflow.llm.centroids import MAX_TASK_NODES, subtree_totals
from curbflow.llm.corpus import (
    Batches,
    map_batches,
    prompt_shuffle_cleanup,
    text_or_empty,
)
from curbflow.llm.expressions import short_digest
from curbflow.operators.frames import union_all
from curbflow.operators.ordered import OrderedScan, sum_before
from curbflow.operators.skew import skew_join
from curbflow.session import materialize

_ROLLUP_COLUMNS = ("n_leaves", "saved_tokens", "n_nodes")
_SUM_COLUMNS = [f"sum_{i}" for i in range(4)]
_DIGESTS_PER_BATCH = 8192


@dataclass(frozen=True)
class PrefixTrie:
    """A trie with one node per distinct prefix of turns (role and text), under an empty root.
    A node's members are the conversations that start with its prefix.

    `nodes` has one row per `node`, with its `parent` (null for the root), `depth`, and:

    - `conv_id`, its smallest member id, and `parent_conv_id`, the same for its parent;
    - `n_convs`, its member count, `n_children`, and `n_chars`, the code points in its last turn;
    - totals over its subtree, including itself: `n_nodes`, `n_leaves`, and `saved_tokens`, the
      code points that need no reprocessing if members share each node.

    `endings` maps each `conv_id` to the terminal `node` that represents the full conversation.
    """

    nodes: DataFrame
    endings: DataFrame

    @classmethod
    def build(
        cls,
        turns: DataFrame,
        conversations: DataFrame | None = None,
        order: Sequence[str] = ("turn",),
        task_nodes: int = MAX_TASK_NODES,
    ) -> PrefixTrie:
        """Build the trie from `conv_id`, `role`, `text` and the integer sort columns in `order`.

        Nulls sort first, and ties are broken by role and then text. Duplicate rows count as
        separate turns. A null role or text is treated as empty, and texts are never truncated.
        Rows with a null `conv_id` are dropped, and other columns are ignored. `conversations` may
        list additional `conv_id`s, which end at the root if they have no turns. If there are no
        conversations at all, the trie has no root.
        """
        with prompt_shuffle_cleanup(turns.sparkSession):
            conv_ids = union_all(
                df.select("conv_id") for df in (turns, conversations) if df is not None
            )
            root_rows = (
                conv_ids.select(col("conv_id").cast("long").alias("path"))
                .dropna()
                .distinct()
            )
            zero = lit(0).cast("long")
            root = _node_id([zero] * (len(_SUM_COLUMNS) + 1))
            root_rows = root_rows.withColumns(
                {"depth": zero, "node": root, "n_chars": zero}
            )
            paths = materialize(union_all([_build_paths(turns, order), root_rows]))
            nodes = materialize(_with_node_metrics(paths).withColumn("root", root))
            totals = subtree_totals(nodes, paths, _ROLLUP_COLUMNS, task_nodes)

            # Only a node with multiple members can have a lower minimum id than its child.
            shared_nodes = nodes.filter(col("n_convs") > 1).select("node", "path")
            with_parents = skew_join(
                nodes, shared_nodes.toDF("parent", "above"), ["parent"], "left"
            )
            parent_conv_id = when(col("depth") > 0, coalesce("above", "path"))
            node_stats = (
                with_parents.drop(*_ROLLUP_COLUMNS)
                .join(totals.hint("merge"), "node")
                .select(
                    *("node", "parent", "depth", col("path").alias("conv_id")),
                    *(
                        parent_conv_id.alias("parent_conv_id"),
                        "n_convs",
                        "n_children",
                        "n_chars",
                        *_ROLLUP_COLUMNS,
                    ),
                )
            )
        terminal_node = max_by("node", "depth").alias("node")
        return cls(
            node_stats, paths.groupBy(col("path").alias("conv_id")).agg(terminal_node)
        )

    def with_ending_digests(self) -> DataFrame:
        """Return `nodes` with `ends_sha256`, for comparing duplicate groups between tries.

        The value is the lowercase hex SHA-256 of the conversation ids that end at the node, sorted
        ascending and joined by commas.

        The ids are sorted and serialized in chunks, in parallel. SHA-256 itself is sequential, so
        a single task streams through a node's chunks one at a time.
        """
        sorted_endings = materialize(self.endings).orderBy("node", "conv_id")
        chunks = map_batches(
            sorted_endings,
            _serialize_member_batches,
            "node binary, first long, ids binary",
        )
        chunks = chunks.repartition("node").sortWithinPartitions("node", "first")
        digests = map_batches(
            chunks, _digest_batches, "node binary, ends_sha256 string"
        )
        with_digests = self.nodes.join(digests.hint("merge"), "node", "left")
        return with_digests.fillna(hashlib.sha256().hexdigest(), ["ends_sha256"])


def _node_id(depth_and_sums: Sequence[Column]) -> Column:
    return short_digest(concat_ws(",", *depth_and_sums))


def _build_paths(turns: DataFrame, order: Sequence[str]) -> DataFrame:
    """Return each turn's `path` (conversation id), `depth`, `node`, `parent` and `n_chars`."""
    sort_keys = {}
    for i, name in enumerate(order):
        sort_keys[f"is_set_{i}"] = col(name).isNotNull().cast("int")
        sort_keys[f"place_{i}"] = coalesce(col(name).cast("long"), lit(0))
    turns = turns.filter(col("conv_id").isNotNull()).select(
        col("conv_id").cast("long").alias("path"),
        *(sort_key.alias(name) for name, sort_key in sort_keys.items()),
        coalesce("role", lit("")).alias("role"),
        text_or_empty().alias("text"),
    )
    content = concat_ws(":", length("role"), "role", "text")
    hashed_turns = _with_tie_break(turns, ["path", *sort_keys]).select(
        *("path", *sort_keys, "tie_break", short_digest(content).alias("said")),
        length("text").cast("long").alias("n_chars"),
    )

    # Each turn adds four 31-bit hashes of its content and depth to the running sums.
    turn_hashes = {
        name: shiftrightunsigned(xxhash64(lit(name), "earlier", "said"), 33)
        for name in _SUM_COLUMNS
    }
    scan = OrderedScan.of(hashed_turns, ["path"], [*sort_keys, "tie_break"])
    scan = scan.add(earlier=sum_before(lit(1)))
    scan = scan.add(
        **{name: sum_before(turn_hash) for name, turn_hash in turn_hashes.items()}
    )
    depth = col("earlier") + 1
    return scan.rows().select(
        "path",
        depth.alias("depth"),
        _node_id(
            [depth, *(col(name) + turn_hash for name, turn_hash in turn_hashes.items())]
        ).alias("node"),
        _node_id([*map(col, ["earlier", *_SUM_COLUMNS])]).alias("parent"),
        "n_chars",
    )


def _with_tie_break(turns: DataFrame, key_cols: list[str]) -> DataFrame:
    """Add a `tie_break` column that uniquely orders turns with equal keys by role and text."""
    tied_keys = materialize(
        turns.groupBy(key_cols).count().filter(col("count") > 1).drop("count")
    )
    if tied_keys.isEmpty():
        return turns.withColumn("tie_break", lit(0))
    tied, untied = (
        skew_join(turns, tied_keys, key_cols, how) for how in ("semi", "anti")
    )
    # Salt the sort with the source partition id so many identical rows can span partitions.
    tied = tied.withColumn("origin", spark_partition_id())
    tied = tied.orderBy(*key_cols, "role", "text", "origin").drop("origin")
    tied = materialize(tied.withColumn("tie_break", monotonically_increasing_id()))
    return tied.unionByName(untied.withColumn("tie_break", lit(0)))


def _with_node_metrics(paths: DataFrame) -> DataFrame:
    """Return one row per node, with its own contribution to each subtree metric."""
    nodes = materialize(
        paths.groupBy("node", "parent", "depth", "n_chars").agg(
            F.min("path").alias("path"), count("*").alias("n_convs")
        )
    )
    child_counts = nodes.groupBy(col("parent").alias("node")).agg(
        count("*").alias("n_children")
    )
    with_counts = nodes.join(child_counts.hint("merge"), "node", "left").fillna(
        0, ["n_children"]
    )
    return with_counts.withColumns(
        {
            "n_leaves": (col("n_children") == 0).cast("long"),
            "saved_tokens": (col("n_convs") - 1) * col("n_chars"),
            "n_nodes": lit(1).cast("long"),
        }
    )


def _serialize_member_batches(batches: Batches) -> Batches:
    for batch in filter(len, batches):
        starts = group_starts(batch, ["node"])
        ids = pa.ListArray.from_arrays(
            np.append(starts, len(batch)), batch["conv_id"].cast("utf8")
        )
        yield pa.record_batch(
            {
                "node": batch["node"].take(starts),
                "first": batch["conv_id"].take(starts),
                "ids": pc.binary_join(ids, ",").cast(pa.binary()),
            }
        )


def _digest_batches(batches: Batches) -> Batches:
    def hash_chunks(chunks) -> str:
        hasher = hashlib.sha256(next(chunks)["ids"])
        for chunk in chunks:
            hasher.update(b"," + chunk["ids"])
        return hasher.hexdigest()

    per_node = groupby(
        (row for batch in batches for row in batch.to_pylist()), itemgetter("node")
    )
    rows = (
        {"node": node, "ends_sha256": hash_chunks(chunks)} for node, chunks in per_node
    )
    while batch_rows := list(islice(rows, _DIGESTS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(batch_rows)
