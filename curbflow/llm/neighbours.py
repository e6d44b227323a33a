"""Approximate cosine nearest neighbour search, using a permutation index partitioned by region.

Each vector is assigned to the region of its nearest centroid. A region's inverted index is split
into segments of bounded size, so even duplicate vectors are distributed. Queries probe only their
nearest regions, in blocks, and only the top matches of each probe are shuffled. The number of
regions to probe and candidates to rerank depends on the data, and is tuned against brute force.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, fields
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    exists,
    explode,
    forall,
    greatest,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    size,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from curbflow.llm.arrays import iter_group_indices, lengths_to_offsets
from curbflow.llm.corpus import Batches, map_batches
from curbflow.llm.expressions import long_array
from curbflow.llm.permutations import Segment, VectorSpace, nearest_pivots
from curbflow.session import materialize, release_materialized

_VECTOR_SCHEMA = "vec_id long, embedding array<double>"
_SEGMENT_SCHEMA = (
    "region int, piece long, ids array<long>, vectors array<double>, starts array<long>, "
    "members array<int>, positions array<short>"
)
_MATCH_SCHEMA = pa.schema(
    {
        **dict.fromkeys(["query_id", "vec_id"], pa.int64()),
        "score": pa.float64(),
        **dict.fromkeys(["regions", "shortlist"], pa.int64()),
    }
)
_SAMPLES_PER_REGION = 16
_MIN_SHORTLIST = 256


class SearchParams(NamedTuple):
    """The number of `regions` to probe per query and the `shortlist` size to rerank per segment."""

    regions: int
    shortlist: int


EXACT = SearchParams(2**31, 2**31)


@dataclass(frozen=True)
class PermutationIndex:
    """A nearest neighbour index over `vec_id` and `embedding`. Other columns are ignored.

    Indexing and search both skip rows with a null id, a null or zero vector, or a null or
    non-finite component. Each dimensionality has its own vector space, and vectors are compared
    only within it. Rows with the same id count as one candidate, scored by their best match, and
    as one query. Empty input returns no matches.
    """

    spaces: Broadcast[dict[int, VectorSpace]]
    sizes: np.ndarray
    segment_rows: int
    table: DataFrame
    trial_queries: DataFrame

    @classmethod
    def build(
        cls,
        rows: DataFrame,
        pivots: int = 2048,
        depth: int = 128,
        segment_rows: int = 8192,
        region_rows: int = 2048,
        max_regions: int = 4096,
        trial_rows: int = 256,
    ) -> PermutationIndex:
        """Index each row by its `depth` nearest of up to `pivots` distinct sampled vectors.

        Creates one region per `region_rows` rows. Beyond `max_regions`, which bounds the centroid
        training sample, regions grow instead. Samples `trial_rows` queries for `effort_for`.
        """
        if not 1 <= depth <= pivots <= 2**15:
            raise ValueError("The index needs 1 <= depth <= pivots <= 32768.")
        valid_df = _filter_valid_vectors(rows)
        counts = dict(valid_df.groupBy(size("embedding")).count().collect())
        total = sum(counts.values())
        region_rows = max(region_rows, math.ceil(total / max_regions))
        n_samples = max(pivots, _SAMPLES_PER_REGION * total // region_rows)
        deduped = (
            _sample_vectors(valid_df, total, n_samples, seed=1)
            .select("embedding")
            .distinct()
        )
        sample = deduped.orderBy(xxhash64("embedding")).limit(n_samples).toArrow()
        samples = {
            dim: vectors
            for dim, _, vectors in _batches_by_dimension(sample, len(sample))
        }
        spaces_by_dim, regions = {}, 0
        for dim, count in sorted(counts.items()):
            train = samples.get(dim, np.ones((1, dim)))
            spaces_by_dim[dim] = VectorSpace.fit(
                train, pivots, depth, count // region_rows, regions
            )
            regions += len(spaces_by_dim[dim].centres)
        spaces = rows.sparkSession.sparkContext.broadcast(spaces_by_dim)

        assigned = _assign_regions(valid_df, spaces, np.ones(regions, np.int64), 1, 1)
        with_region = assigned.withColumn("region", col("regions")[0]).drop("regions")
        sizes = _rows_per_region(with_region, regions)

        def index_segment(members: pa.Table) -> pa.Table:
            ((dim, _, vectors),) = _batches_by_dimension(members, len(members))
            space = spaces.value[dim]
            segment = Segment.build(
                members["vec_id"].to_numpy(), vectors, space.pivots, space.depth
            )
            arrays = {
                name: pa.array([values.ravel()])
                for name, values in vars(segment).items()
            }
            return pa.table(
                {name: members[name][:1] for name in ("region", "piece")} | arrays
            )

        salted = with_region.withColumn(
            "piece", _assign_salt(sizes, segment_rows)
        ).groupBy("region", "piece")
        table = materialize(salted.applyInArrow(index_segment, _SEGMENT_SCHEMA))
        trials = _sample_vectors(valid_df, total, trial_rows, seed=2).orderBy(
            xxhash64("vec_id")
        )
        release_materialized(assigned)
        return cls(
            spaces, sizes, segment_rows, table, materialize(trials.limit(trial_rows))
        )

    def effort_for(self, k: int = 5, recall: float = 0.98) -> SearchParams:
        """Return search parameters that reach the target `recall` at `k` on the trial queries."""
        required = (
            self._nearest(self.trial_queries, k, EXACT, 4096)
            .select(*SearchParams._fields)
            .toArrow()
        )
        if not required.num_rows:
            return EXACT
        q = (1 + recall) / 2
        regions, shortlist = (
            int(np.quantile(x, q, method="higher")) for x in required.columns
        )
        return SearchParams(regions, max(shortlist, _MIN_SHORTLIST))

    def search(
        self,
        queries: DataFrame,
        k: int = 5,
        effort: SearchParams | None = None,
        block_rows: int = 4096,
    ) -> DataFrame:
        """Return the top `k` neighbours per query: `query_id`, 1-based `rank`, `vec_id`, `score`.

        In each probed segment, the nearest candidates by footrule distance are reranked by exact
        double-precision cosine similarity. Self-matches are excluded and ties go to the smaller id.
        `effort` defaults to `effort_for(k)`; pass `EXACT` for a brute-force search.
        """
        matches = self._nearest(queries, k, effort or self.effort_for(k), block_rows)
        return matches.select("query_id", "rank", "vec_id", "score")

    def _nearest(
        self, queries: DataFrame, k: int, effort: SearchParams, block_rows: int
    ) -> DataFrame:
        """Return the top `k` matches, with the minimum `regions` and `shortlist` to find each."""
        spaces = self.spaces
        shortlist = max(effort.shortlist, k)

        def search_segment(query_block: pa.Table, segment_row: pa.Table) -> pa.Table:
            ((dim, _, vectors),) = _batches_by_dimension(query_block, len(query_block))
            arrays = {
                f.name: segment_row[f.name][0].values.to_numpy()
                for f in fields(Segment)
            }
            segment = Segment(
                **arrays | {"vectors": arrays["vectors"].reshape(-1, dim)}
            )
            space = spaces.value[dim]
            ids = query_block["vec_id"].to_numpy()
            orders = nearest_pivots(vectors, space.pivots, space.depth)
            match_ids, scores, ranks = zip(
                *segment.search(ids, vectors, orders, k, shortlist)
            )
            query_idx = np.repeat(
                np.arange(len(ids)), [len(top_k) for top_k in match_ids]
            )
            match_ids, scores, ranks = map(np.concatenate, (match_ids, scores, ranks))
            regions = query_block["nth"].to_numpy()[query_idx] + 1
            return pa.table(
                [ids[query_idx], match_ids, scores, regions, ranks], _MATCH_SCHEMA
            )

        routed = _assign_regions(
            _filter_valid_vectors(queries), spaces, self.sizes, effort.regions, k + 1
        )
        probes = routed.select("*", posexplode("regions").alias("nth", "region")).drop(
            "regions"
        )
        query_counts = _rows_per_region(probes, len(self.sizes))
        probes = probes.withColumn(
            "piece", _explode_salts(self.sizes, self.segment_rows)
        )
        probes = probes.withColumn("block", _assign_salt(query_counts, block_rows))
        segments = self.table.withColumn(
            "block", _explode_salts(query_counts, block_rows)
        )
        group_keys = ["region", "piece", "block"]
        cogrouped = probes.groupBy(group_keys).cogroup(segments.groupBy(group_keys))
        rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        return (
            cogrouped.applyInArrow(search_segment, from_arrow_schema(_MATCH_SCHEMA))
            .groupBy("query_id", "vec_id")
            .agg(
                F.max("score").alias("score"),
                *(F.min(x).alias(x) for x in SearchParams._fields),
            )
            .withColumn("rank", row_number().over(rank_window))
            .where(col("rank") <= k)
        )


def recall(approx: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of `exact` matches that are also in `approx`, or 1 if there are none."""
    keys = ["query_id", "vec_id"]
    joined = exact.select(keys).join(
        approx.select(*keys, lit(1).alias("hit")), keys, "left"
    )
    hits, total = joined.agg(F.count("hit"), F.count("*")).first()
    return hits / total if total else 1.0


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    vector = col("embedding")
    is_finite = forall(
        vector, lambda value: coalesce(F.abs(value) < math.inf, lit(False))
    )
    rows = rows.where(
        col("vec_id").isNotNull() & is_finite & exists(vector, lambda x: x != 0)
    )
    return rows.select(col("vec_id").cast("long"), vector.cast("array<double>"))


def _sample_vectors(df: DataFrame, total: int, n_samples: int, seed: int) -> DataFrame:
    """Sample about 4x `n_samples` rows by id hash, regardless of partitioning or task retries."""
    return df.where(
        pmod(xxhash64(lit(seed), "vec_id"), lit(total or 1)) < 4 * n_samples
    )


def _assign_regions(
    df: DataFrame, spaces: Broadcast, sizes: np.ndarray, regions: int, rows: int
) -> DataFrame:
    """Materialize vectors with their `VectorSpace.nearest_regions`, dropping unknown dimensions."""
    assign_fn = partial(_assign_region_batches, spaces, sizes, regions, rows)
    return materialize(
        map_batches(df, assign_fn, f"{_VECTOR_SCHEMA}, regions array<int>")
    )


def _assign_region_batches(
    spaces: Broadcast, sizes: np.ndarray, regions: int, rows: int, batches: Batches
) -> Batches:
    for batch in batches:
        for dim, chunk, vectors in _batches_by_dimension(batch, 1024):
            if space := spaces.value.get(dim):
                ids, counts = space.nearest_regions(vectors, sizes, regions, rows)
                lists = pa.ListArray.from_arrays(
                    lengths_to_offsets(counts), ids.astype(np.int32)
                )
                yield chunk.append_column("regions", lists)


def _rows_per_region(rows: DataFrame, regions: int) -> np.ndarray:
    sizes = np.zeros(regions, np.int64)
    for region, count in rows.groupBy("region").count().collect():
        sizes[region] = count
    return sizes


def _assign_salt(sizes: np.ndarray, rows_per_salt: int) -> Column:
    return pmod(F.hash("vec_id"), greatest(_num_salts(sizes, rows_per_salt), lit(1)))


def _explode_salts(sizes: np.ndarray, rows_per_salt: int) -> Column:
    n_salts = _num_salts(sizes, rows_per_salt)
    return explode(when(n_salts > 0, sequence(lit(0), n_salts - 1)))


def _num_salts(sizes: np.ndarray, rows_per_salt: int) -> Column:
    return long_array(-(-sizes // rows_per_salt))[col("region")]


def _batches_by_dimension(
    rows: pa.Table | pa.RecordBatch, batch_size: int
) -> Iterator[tuple]:
    """Yield (dimension, rows, matrix) for batches of up to `batch_size` equal-length vectors."""
    for dim, indices in iter_group_indices(
        np.asarray(pc.list_value_length(rows["embedding"]))
    ):
        for start in range(0, len(indices), batch_size):
            batch = rows.take(indices[start : start + batch_size])
            yield dim, batch, np.asarray(pc.list_flatten(batch["embedding"])).reshape(
                -1, dim
            )
