"""Near-duplicate detection by MinHash with tensored banding (Andoni and Indyk, 2006).

Standard LSH banding computes separate minhashes for every hash table. Here each set gets a few
half-keys, and every pair of them forms the key of one table, so the number of minhashes grows only
with the square root of the number of tables. Sets that collide in a table's bucket are candidates:

1. Identical sets are deduplicated into one node, however many copies there are.
2. Each node is compared with the central node it shares the most half-keys with. This connects
   near-duplicate clusters in linear time. Half-keys whose nodes are all connected are then skipped.
3. The remaining half-keys are paired into table keys: in the shuffle if the first is a hot key,
   otherwise within the task that receives all its tables. Tasks process tiles of bounded size.
4. Set sizes and `ParityBitmaps` prune candidates that cannot match. In each round, every node
   proposes its next few candidates from other components, until none remain.

Every edge is verified on the two full sets, and a viable candidate is skipped only if it is
already connected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    when,
    xxhash64,
)

from curbflow.llm.arrays import (
    group_starts,
    iter_group_indices,
    positions_in_runs,
    ranges,
    run_starts,
    slice_batches,
    align_batches_to_groups,
)
from curbflow.llm.components import connected_components
from curbflow.llm.corpus import (
    Batches,
    select_id_and_text,
    map_batches,
    prompt_shuffle_cleanup,
)
from curbflow.llm.shingle_sets import ParityBitmaps, ShingleSets
from curbflow.llm.words import mix64
from curbflow.operators.latest import top_per_group
from curbflow.operators.skew import skew_join
from curbflow.session import materialize, release_materialized

_SLICE_BYTES = 2**20
_COMPARE_BATCH_WORDS = 2**20
_MAX_CANDIDATES = 4096
_MIN_TILE_COLUMN = 128
_LARGE_COMPONENT, _POOLED_SHARE = 16, 1 / 8
_SKETCH_SCHEMA = (
    "doc_id long, size long, digest binary, halves array<long>, parity binary"
)
_TILE_KEYS = ["key", "tile_row", "tile_column"]


@dataclass(frozen=True)
class Banding:
    """LSH banding parameters: the number of `half_keys`, each built from `rows` minhashes."""

    half_keys: int = 36
    rows: int = 5

    @property
    def tables(self) -> int:
        return comb(self.half_keys, 2)

    def miss_chance(self, similarity: float) -> float:
        """Return the probability that two sets share fewer than two half-keys and never collide."""
        n = self.half_keys
        match_prob = similarity**self.rows
        return (1 - match_prob) ** n + n * match_prob * (1 - match_prob) ** (n - 1)

    def halves(self, sets: ShingleSets) -> np.ndarray:
        """Compute one row of half-keys per set, seeding each hash with its position in the row."""
        minhashes = sets.minhashes(self.half_keys * self.rows).reshape(
            -1, self.half_keys, self.rows
        )
        half_keys = mix64(np.arange(1, self.half_keys + 1, dtype=np.uint64))
        for row in range(self.rows):
            half_keys = mix64(half_keys + minhashes[:, :, row])
        return half_keys.view(np.int64)


@dataclass(frozen=True)
class MinHashDedup:
    """Clusters texts whose shingle sets have a Jaccard similarity of at least `percent`%.

    The default banding builds 630 tables from 180 minhashes. Its false negative rate is 1 in 86,000
    at exactly 80% similarity, and 1 in 49 million at 85%. The last three settings only affect
    partitioning and batching.
    """

    shingle_words: int = 5
    percent: int = 80
    banding: Banding = Banding()
    tile_rows: int = 4096
    first_proposals: int = 32
    crowded_half_key: int = 256

    def __post_init__(self) -> None:
        sizes = (
            self.shingle_words,
            self.banding.rows,
            self.tile_rows,
            self.first_proposals,
        )
        if not 0 < self.percent <= 100 or self.banding.half_keys < 2 or min(sizes) < 1:
            raise ValueError(
                "Give a percentage, two or more half-keys, and sizes of at least 1."
            )

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return each row's `doc_id`, `n_shingles`, `component_id` (the smallest id in its
        connected component) and `kept` (whether the row has that id).

        Texts are never truncated, and A-Z is lower-cased. A text shorter than a shingle forms one
        shingle. A null or blank text has no shingles and matches nothing. Duplicate rows each get
        an output row, and rows that share an id are still compared by their own texts. A null id
        is never the `component_id` of a component with a non-null id. Other columns are ignored,
        and empty input returns no rows.
        """
        with prompt_shuffle_cleanup(docs.sparkSession):
            sketches = map_batches(
                select_id_and_text(docs), self._sketch_batches, _SKETCH_SCHEMA
            )
            sketches = materialize(
                sketches.withColumn("node", monotonically_increasing_id())
            )
            distinct_sets = materialize(
                sketches.filter(col("size") > 0)
                .groupBy("digest")
                .agg(F.min("node").alias("node"), F.min("doc_id").alias("first_id"))
            )
            nodes = materialize(
                skew_join(sketches, distinct_sets.select("node"), ["node"], "semi")
            )
            with_roots = materialize(
                _with_root(distinct_sets, self._connect(docs, nodes))
            )
            labels = materialize(
                with_roots.groupBy("root").agg(F.min("first_id").alias("component_id"))
            )
            labelled = materialize(
                skew_join(with_roots, labels, ["root"])["digest", "component_id"]
            )
            release_materialized(distinct_sets, nodes, with_roots, labels)
        joined = skew_join(
            sketches.select("doc_id", "size", "digest"), labelled, ["digest"], "left"
        )
        component = coalesce("component_id", "doc_id")
        return joined.select(
            "doc_id",
            col("size").alias("n_shingles"),
            component.alias("component_id"),
            component.eqNullSafe(col("doc_id")).alias("kept"),
        )

    def drop_duplicates(self, docs: DataFrame) -> DataFrame:
        """Return every row whose id `groups` keeps, with all columns, including repeated ids."""
        keep_flags = (
            self.groups(docs).groupBy("doc_id").agg(bool_or("kept").alias("kept"))
        )
        duplicate_ids = materialize(keep_flags.filter(~col("kept")).select("doc_id"))
        return skew_join(docs, duplicate_ids, ["doc_id"], "anti")

    def _connect(self, docs: DataFrame, nodes: DataFrame) -> DataFrame:
        """Return the `root` of each `node` connected to a smaller one, directly or transitively."""
        shared_keys = _shared_half_keys(nodes)
        roots = connected_components(
            self._confirmed(docs, nodes, self._likeliest_heads(shared_keys))
        )
        half_keys = _cross_component_entries(
            _with_root(shared_keys.drop("members"), roots)
        )
        entries = _cross_component_entries(
            _tensor_half_keys(
                _flag_pooled_buckets(half_keys, roots), self.crowded_half_key
            )
        )
        cursors, limit = None, self.first_proposals
        release_materialized(shared_keys, half_keys)
        while not entries.isEmpty():
            candidates = materialize(self._proposals(entries, nodes, limit, cursors))
            edges = self._confirmed(docs, nodes, candidates.select("src", "dst"))
            if not edges.isEmpty():
                roots = connected_components(edges.union(roots))
            # Nodes that hit the limit resume after their last candidate. The others are done.
            cursors = candidates.filter(col("position") == limit).select("src", "dst")
            cursors = cursors.toDF("node", "settled")
            if not (n_pending := cursors.count()):
                break
            # Each round rescans the texts, so raise the limit as far as possible when few nodes remain.
            limit = min(max(4 * limit, nodes.count() // n_pending), _MAX_CANDIDATES)
            entries = _pending_entries(entries, roots, cursors)
        release_materialized(entries)
        return roots

    def _likeliest_heads(self, half_keys: DataFrame) -> DataFrame:
        """Pair each node with the hub (`head`) of the largest number of its half-keys.

        A half-key's hub is the node with the most widely shared half-keys, which among near
        duplicates is closest to the original. This is only a fast path for likely matches.
        """
        tie_break = pmod(xxhash64("node"), lit(2**16)) / 2**16
        centrality = F.sum("members").over(Window.partitionBy("node")) + tie_break
        hubs = half_keys.withColumn("centrality", centrality).groupBy("key")
        hubs = materialize(hubs.agg(max_by("node", "centrality").alias("head")))
        collisions = skew_join(half_keys, hubs, ["key"]).filter(
            col("node") != col("head")
        )
        n_expected = self.banding.half_keys * (self.percent / 100) ** self.banding.rows
        candidates = (
            collisions.groupBy("node", "head")
            .count()
            .filter(col("count") >= max(n_expected / 2, 2))
        )
        pairs = (
            candidates.groupBy("node").agg(max_by("head", "count")).toDF("src", "dst")
        )
        pairs = materialize(pairs)
        release_materialized(hubs)
        return pairs

    def _proposals(
        self,
        entries: DataFrame,
        nodes: DataFrame,
        limit: int,
        cursors: DataFrame | None,
    ) -> DataFrame:
        """Return the next candidates (`dst`) for each probe node (`src`), ranked by `position`."""
        active_nodes = nodes.join(
            entries.select("node").distinct().hint("merge"), "node", "semi"
        )
        active_nodes = active_nodes.select("node", "size", "halves", "parity")
        if cursors is None:
            active_nodes = active_nodes.withColumn("settled", lit(-1).cast("long"))
        else:
            active_nodes = active_nodes.join(
                cursors.hint("merge"), "node", "left"
            ).fillna(-1, ["settled"])
        active_nodes = materialize(active_nodes)
        members = skew_join(entries, active_nodes, ["node"])

        def assign_blocks(
            count_col: str, block_size: Column | int
        ) -> tuple[Column, Column]:
            n_blocks = ceil(col(count_col) / block_size)
            return pmod(xxhash64("node"), n_blocks), explode(
                sequence(lit(0), n_blocks - 1)
            )

        # A few probe nodes are cheap to replicate, so their bucket is split into many narrow tiles.
        width = least(greatest("askers", lit(_MIN_TILE_COLUMN)), lit(self.tile_rows))
        assigned_row, all_rows = assign_blocks("askers", self.tile_rows)
        assigned_column, all_columns = assign_blocks("members", width)
        members = members.withColumns(
            {"own_row": assigned_row, "own_column": assigned_column}
        )
        targets = members.withColumn("tile_row", all_rows).withColumns(
            {"tile_column": col("own_column"), "is_asked": lit(True)}
        )
        probes = members.filter("asks").withColumn("tile_column", all_columns)
        probes = probes.filter(col("tile_column") != col("own_column")).withColumns(
            {"tile_row": col("own_row"), "is_asked": lit(False)}
        )
        is_tile_probe = col("asks") & (col("tile_row") == col("own_row"))
        tiles = targets.unionByName(probes).select(
            *(
                *_TILE_KEYS,
                "node",
                "root",
                "size",
                "halves",
                "parity",
                "settled",
                "is_outsider",
            ),
            *("is_pooled", "is_asked", is_tile_probe.alias("asks")),
        )
        tiles = tiles.repartition(*_TILE_KEYS).sortWithinPartitions(*_TILE_KEYS, "size")
        pairs = map_batches(
            tiles, partial(self._proposal_batches, limit), "src long, dst long"
        )
        return top_per_group(pairs.distinct(), ["src"], [col("dst")], limit)

    def _confirmed(
        self, docs: DataFrame, nodes: DataFrame, pairs: DataFrame
    ) -> DataFrame:
        """Return the (`src`, `dst`) pairs that meet the threshold, reshingling only their texts."""
        if pairs.isEmpty():
            return pairs
        endpoints = pairs.select(explode(array("src", "dst")).alias("node")).distinct()
        pair_nodes = nodes.select("node", "doc_id", "digest").join(
            endpoints.hint("merge"), "node", "semi"
        )
        pair_nodes = materialize(pair_nodes)
        texts = skew_join(select_id_and_text(docs), pair_nodes, ["doc_id"])
        sets = materialize(
            map_batches(texts, self._set_batches, "node long, shingles binary")
        )
        if sets.count() > pair_nodes.count():
            sets = materialize(sets.dropDuplicates(["node"]))
        # `dst` can be skewed: many nodes may propose the same candidate, but each proposes only a few.
        paired = skew_join(pairs, sets.toDF("dst", "theirs"), ["dst"])
        paired = paired.join(sets.toDF("src", "own").hint("merge"), "src")
        edges = materialize(
            map_batches(paired, self._link_batches, "src long, dst long")
        )
        release_materialized(pair_nodes, sets)
        return edges

    def _sketch_batches(self, batches: Batches) -> Batches:
        for batch in slice_batches(batches, "text", _SLICE_BYTES):
            sets = ShingleSets.of(batch["text"], self.shingle_words)
            offsets = np.arange(len(batch) + 1) * self.banding.half_keys
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "size": sets.sizes,
                    "digest": sets.digests(),
                    "halves": pa.ListArray.from_arrays(
                        offsets, self.banding.halves(sets).ravel()
                    ),
                    "parity": sets.parities(),
                }
            )

    def _set_batches(self, batches: Batches) -> Batches:
        for batch in slice_batches(batches, "text", _SLICE_BYTES):
            sets = ShingleSets.of(batch["text"], self.shingle_words)
            shingled = pa.record_batch(
                {"node": batch["node"], "shingles": sets.packed()}
            )
            yield shingled.filter(pc.equal(sets.digests(), batch["digest"]))

    def _link_batches(self, batches: Batches) -> Batches:
        for batch in batches:
            src_sets, dst_sets = (
                ShingleSets.unpacked(batch[side]) for side in ("own", "theirs")
            )
            overlap = src_sets.shared_with(dst_sets)
            is_match = 100 * overlap >= self.percent * (
                src_sets.sizes + dst_sets.sizes - overlap
            )
            yield batch.select(["src", "dst"]).filter(is_match)

    def _proposal_batches(self, limit: int, batches: Batches) -> Batches:
        for batch in align_batches_to_groups(batches, _TILE_KEYS):
            columns = (
                "key",
                "node",
                "root",
                "size",
                "settled",
                "is_outsider",
                "is_pooled",
            )
            key, node, root, size, cursor, is_outsider, is_pooled = (
                batch[column].to_numpy(zero_copy_only=False) for column in columns
            )
            half_keys = batch["halves"].flatten().to_numpy().reshape(len(batch), -1)
            parities = ParityBitmaps(batch["parity"])
            # If both nodes are outside the largest component, the larger id probes the smaller.
            rank = np.where(is_outsider, node, -1)
            for a, b in self._similar_in_size(
                batch, parities.widths + self.banding.half_keys
            ):
                is_pending = (
                    (rank[b] < rank[a]) & (node[b] > cursor[a]) & (root[a] != root[b])
                )
                a, b = a[is_pending], b[is_pending]
                should_compare = _should_compare(
                    key[a], is_pooled[a], half_keys[a], half_keys[b]
                )
                a, b = a[should_compare], b[should_compare]
                diff_bound = (100 - self.percent) * (size[a] + size[b])
                may_match = (100 + self.percent) * parities.differing_bits(
                    a, b
                ) <= diff_bound
                yield _smallest_partners(node[a[may_match]], node[b[may_match]], limit)

    def _similar_in_size(
        self, batch: pa.RecordBatch, widths: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of same-tile (probe, target) row indices whose set sizes allow a match."""
        starts = group_starts(batch, _TILE_KEYS)
        size = batch["size"].to_numpy()
        tile = (
            np.repeat(np.arange(len(starts)), np.diff(starts, append=len(batch))) << 40
        )
        probes, targets = (
            np.flatnonzero(batch[column]) for column in ("asks", "is_asked")
        )
        sorted_keys = (tile + size)[targets]
        lower = np.searchsorted(
            sorted_keys, (tile - size * -self.percent // 100)[probes]
        )
        upper = np.searchsorted(
            sorted_keys, (tile + size * 100 // self.percent)[probes], "right"
        )
        counts = upper - lower
        for _, idx in iter_group_indices(
            np.cumsum(counts * widths[probes]) // _COMPARE_BATCH_WORDS
        ):
            yield np.repeat(probes[idx], counts[idx]), targets[
                ranges(lower[idx], counts[idx])
            ]


def _should_compare(
    key: np.ndarray, is_pooled: np.ndarray, src_keys: np.ndarray, dst_keys: np.ndarray
) -> np.ndarray:
    """Return whether each pair collides in a table and should be compared under this key.

    Similar nodes collide in many tables, so outside pooled buckets a pair is only compared in the
    table of its two smallest shared half-keys.
    """
    sentinel = np.iinfo(np.int64).max
    first, second = np.sort(np.where(src_keys == dst_keys, src_keys, sentinel), axis=1)[
        :, :2
    ].T
    return (second != sentinel) & (
        is_pooled | (key == second) | (key == second ^ first)
    )


def _smallest_partners(src: np.ndarray, dst: np.ndarray, limit: int) -> pa.RecordBatch:
    order = np.lexsort((dst, src))
    order = order[run_starts(src[order], dst[order])]
    order = order[
        positions_in_runs(np.diff(run_starts(src[order]), append=len(order))) < limit
    ]
    return pa.record_batch({"src": src[order], "dst": dst[order]})


def _with_root(df: DataFrame, roots: DataFrame) -> DataFrame:
    joined = skew_join(df.drop("root"), roots, ["node"], "left")
    return joined.withColumn("root", coalesce("root", "node"))


def _shared_half_keys(nodes: DataFrame) -> DataFrame:
    """Return one row per `node` and shared half-key (`key`), with its bucket size (`members`)."""
    half_keys = nodes.select("node", explode("halves").alias("key"))
    counts = half_keys.groupBy("key").agg(count("*").alias("members"))
    shared_keys = materialize(counts.filter(col("members") > 1))
    result = materialize(skew_join(half_keys, shared_keys, ["key"]))
    release_materialized(shared_keys)
    return result


def _flag_pooled_buckets(half_keys: DataFrame, roots: DataFrame) -> DataFrame:
    """Set `is_pooled` on buckets dominated by a large component and holding a sizeable share of it.

    Without pooling, the component's members would be shuffled to each such bucket, only to be
    compared with the same few nodes from other components.
    """
    sizes = roots.groupBy("root").count().filter(col("count") >= _LARGE_COMPONENT)
    with_sizes = skew_join(
        half_keys, materialize(sizes.toDF("largest", "size")), ["largest"], "left"
    )
    n_in_largest = col("members") - col("askers")
    is_pooled = (n_in_largest >= col("askers")) & (
        n_in_largest >= col("size") * _POOLED_SHARE
    )
    return with_sizes.withColumn("is_pooled", is_pooled.eqNullSafe(True))


def _tensor_half_keys(half_keys: DataFrame, hot_key_threshold: int) -> DataFrame:
    """Expand the `_cross_component_entries` of half-keys into `node`, `root` and bucket `key` rows.

    A table key is a half-key XOR a smaller one. Unless the first has more than `hot_key_threshold`
    probe nodes, one row represents all its tables and the second is matched within the task. The
    tables of a component's pooled half-keys are likewise shuffled as one bucket, keyed by its root.
    """
    key = col("key")
    preceding = (
        Window.partitionBy("node")
        .orderBy(key)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    pair_in_task = (col("askers") <= hot_key_threshold) & (F.size("others") > 0)
    other_keys = when(pair_in_task, array(lit(0).cast("long"))).otherwise(col("others"))
    table_entries = (
        half_keys.withColumn("others", collect_list(key).over(preceding))
        .filter(~col("is_pooled"))
        .withColumn("other", explode(other_keys))
        .select("node", "root", "is_pooled", key.bitwiseXOR(col("other")).alias("key"))
    )
    pooled_entries = (
        half_keys.filter("is_pooled")
        .select("node", "root", "is_pooled", "largest")
        .distinct()
    )
    return table_entries.union(pooled_entries)


def _cross_component_entries(entries: DataFrame) -> DataFrame:
    """Filter (`node`, `root`, `key`) rows to the buckets that span multiple components.

    Nodes outside their bucket's largest component are flagged `is_outsider`, and only they probe
    for candidates (`asks`). Each row also gets that component's root (`largest`), the number of
    probe nodes (`askers`) and the bucket size (`members`).
    """
    with_roots = materialize(entries)
    buckets = (
        with_roots.groupBy("key", "root")
        .count()
        .groupBy("key")
        .agg(
            max_by("root", "count").alias("largest"),
            (F.sum("count") - F.max("count")).alias("askers"),
            F.sum("count").alias("members"),
        )
    )
    buckets = materialize(buckets.filter(col("askers") > 0))
    flags = dict.fromkeys(["is_outsider", "asks"], col("root") != col("largest"))
    result = materialize(skew_join(with_roots, buckets, ["key"]).withColumns(flags))
    release_materialized(with_roots, buckets)
    return result


def _pending_entries(
    entries: DataFrame, roots: DataFrame, cursors: DataFrame
) -> DataFrame:
    """Return the `_cross_component_entries` left when only nodes in `cursors` keep probing."""
    with_roots = _with_root(entries.drop("askers", "members"), roots)
    is_probe = col("asks") & col("settled").isNotNull()
    with_roots = skew_join(with_roots, cursors, ["node"], "left").withColumn(
        "asks", is_probe
    )
    with_roots = materialize(with_roots.drop("settled"))
    n_probes = when(F.min("root") < F.max("root"), count_if("asks"))
    buckets = with_roots.groupBy("key").agg(
        n_probes.alias("askers"), count("*").alias("members")
    )
    buckets = materialize(buckets.filter(col("askers") > 0))
    result = materialize(skew_join(with_roots, buckets, ["key"]))
    release_materialized(entries, with_roots, buckets)
    return result
