"""Read and write a tokenized corpus, compressed to about one byte per token.

Each folder holds two Parquet tables, so Spark's commit protocol and readers work as usual:

    code/       id, code_bits, block_ids: the canonical Huffman code for the whole corpus
    documents/  doc_id, start, n_tokens, checkpoints, bits: globally sorted by ascending doc_id

`start` is the total token count of all preceding documents. `bits` is the encoded document, most
significant bit first, and `checkpoints` holds the bit offset of each block of `block_ids` ids.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, posexplode

from curbflow.llm.arrays import (
    binary_array,
    flatten_binary,
    lengths_to_offsets,
    run_starts,
    slice_batches,
)
from curbflow.llm.corpus import Batches, map_batches
from curbflow.llm.expressions import long_array, compute_range_bounds, range_index
from curbflow.llm.huffman import HuffmanCode, limited_code_lengths
from curbflow.llm.tokens import EncodedBatch, build_ids_column, map_encoded
from curbflow.session import materialize, release_materialized, shuffle_partitions
from curbflow.sources.files import FileSystem

# Token ids are staged as `width`-byte integers until the Huffman code has been built.
_STAGED_SCHEMA = (
    "doc_id long, n_tokens long, width byte, ids binary, counts array<long>"
)
_STAGED_ARROW_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_tokens": pa.int64(),
        "width": pa.int8(),
        "ids": pa.binary(),
        "counts": pa.list_(pa.int64()),
    }
)
_CODE_TABLE_SCHEMA = "id int, code_bits int, block_ids int"
_ENCODED_SCHEMA = "doc_id long, n_tokens long, checkpoints array<long>, bits binary"
_STORED_SCHEMA = (
    "doc_id long, start long, n_tokens long, checkpoints array<long>, bits binary"
)

_IDS_PER_FILE = 200_000_000
_SLICE_BYTES = 2**20


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    max_code_bits: int = 20,
    block_ids: int = 256,
) -> None:
    """Atomically write each row's token ids, followed by `end_id`, to a new folder.

    A null or empty text produces only the end id. Null document ids sort first, and rows with
    duplicate ids are all kept, with ties broken by content. Empty input produces a readable, empty
    dataset. Texts are never truncated, and other columns are ignored.
    """
    spark = docs.sparkSession
    if FileSystem(spark).exists(folder):
        raise FileExistsError(f"{folder} exists already.")
    staged = map_encoded(docs, tokenizer_file, end_id, _stage_batches, _STAGED_SCHEMA)
    staged = materialize(staged, compression="zstd")
    counts = _count_token_ids(staged)
    tokens = staged.filter(col("n_tokens").isNotNull()).drop("counts")
    code = HuffmanCode(limited_code_lengths(counts, max_code_bits), block_ids)
    encoded = map_batches(tokens, partial(_encode_batches, code), _ENCODED_SCHEMA)

    # Encode documents before sorting, which shrinks the only shuffle to a third of its size.
    range_bounds = compute_range_bounds(
        tokens, "doc_id", max(shuffle_partitions(spark), counts.sum() // _IDS_PER_FILE)
    )
    partition_id = range_index(col("doc_id"), range_bounds)
    partition_sizes = dict(
        tokens.groupBy(partition_id).agg(F.sum("n_tokens")).collect()
    )
    partition_offsets = long_array(
        lengths_to_offsets(
            [partition_sizes.get(i, 0) for i in range(len(range_bounds))]
        )
    )
    window = Window.partitionBy("part").orderBy("doc_id", "bits")
    running_total = F.sum("n_tokens").over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    start = partition_offsets[col("part")] + running_total - col("n_tokens")
    sorted_docs = (
        encoded.withColumn("part", partition_id)
        .repartitionById(len(range_bounds) or 1, "part")
        .select("doc_id", start.alias("start"), "n_tokens", "checkpoints", "bits")
    )
    with FileSystem(spark).drafting(folder) as staging_dir:
        sorted_docs.write.option("parquet.enable.dictionary", "false").parquet(
            f"{staging_dir}/documents"
        )
        _build_code_table(spark, code).coalesce(1).write.parquet(f"{staging_dir}/code")
    release_materialized(staged)


def read_token_files(
    spark: SparkSession, folder: str, where: Column | None = None
) -> DataFrame:
    """Read each document's `doc_id`, `start`, `n_tokens` and `ids` (32-bit, little-endian).

    The `where` predicate may reference the first three columns and is pushed down to the scan,
    before decoding.
    """
    code_table = (
        spark.read.schema(_CODE_TABLE_SCHEMA).parquet(f"{folder}/code").toArrow()
    )
    ids = code_table["id"].to_numpy()
    lengths = np.zeros(ids.max(initial=0) + 1, np.uint8)
    lengths[ids] = code_table["code_bits"].to_numpy()
    code = HuffmanCode(lengths, int(code_table["block_ids"].to_numpy().max(initial=1)))
    docs = spark.read.schema(_STORED_SCHEMA).parquet(f"{folder}/documents")
    docs = docs if where is None else docs.filter(where)
    schema = "doc_id long, start long, n_tokens long, ids binary"
    return map_batches(docs, partial(_decode_batches, code), schema)


def _count_token_ids(staged: DataFrame) -> np.ndarray:
    """Return the frequency of each token id, collecting at most one row per vocabulary entry."""
    task_counts = staged.select(posexplode("counts").alias("id", "count"))
    totals = task_counts.groupBy("id").agg(F.sum("count").alias("count")).toArrow()
    counts = np.zeros(totals["id"].to_numpy().max(initial=0) + 1, np.int64)
    counts[totals["id"].to_numpy()] = totals["count"].to_numpy()
    return counts


def _build_code_table(spark: SparkSession, code: HuffmanCode) -> DataFrame:
    ids = np.flatnonzero(code.lengths)
    columns = [ids, code.lengths[ids], np.full(len(ids), code.block_ids)]
    names = ["id", "code_bits", "block_ids"]
    return spark.createDataFrame(
        pa.table([values.astype(np.int32) for values in columns], names)
    )


def _stage_batches(encoded: Iterator[EncodedBatch]) -> Batches:
    """Yield the staged documents, then a summary row with only the task's per-id `counts`."""
    totals = np.zeros(0, np.int64)
    for doc_ids, ids, offsets in encoded:
        counts = np.bincount(ids, minlength=len(totals))
        counts[: len(totals)] += totals
        totals = counts
        width = np.full(len(doc_ids), 2 if len(totals) <= 2**16 else 4, np.int8)
        packed_ids = binary_array(ids.astype(f"<u{width[0]}"), offsets * width[0])
        null_counts = pa.nulls(len(doc_ids), pa.list_(pa.int64()))
        yield pa.record_batch(
            [doc_ids, np.diff(offsets), width, packed_ids, null_counts],
            _STAGED_ARROW_SCHEMA,
        )
    yield pa.RecordBatch.from_pylist([{"counts": totals}], _STAGED_ARROW_SCHEMA)


def _unpack_staged_ids(batch: pa.RecordBatch) -> np.ndarray:
    data, offsets = flatten_binary(batch["ids"])
    widths = batch["width"].to_numpy()
    starts = run_starts(widths)
    runs = np.split(data, offsets[starts[1:]])
    return np.concatenate(
        [run.view(f"<u{width}") for run, width in zip(runs, widths[starts])]
    )


def _encode_batches(code: HuffmanCode, batches: Batches) -> Batches:
    for batch in slice_batches(batches, "ids", _SLICE_BYTES // 2):
        counts = batch["n_tokens"].to_numpy()
        data, offsets, checkpoints = code.encode(_unpack_staged_ids(batch), counts)
        block_offsets = lengths_to_offsets(code.block_counts(counts)).astype(np.int32)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_tokens": counts,
                "checkpoints": pa.ListArray.from_arrays(block_offsets, checkpoints),
                "bits": binary_array(data, offsets),
            }
        )


def _decode_batches(code: HuffmanCode, batches: Batches) -> Batches:
    for batch in slice_batches(batches, "bits", _SLICE_BYTES):
        counts = batch["n_tokens"].to_numpy()
        checkpoints = batch["checkpoints"].flatten().to_numpy()
        ids = code.decode(*flatten_binary(batch["bits"]), checkpoints, counts)
        metadata = batch.select(["doc_id", "start", "n_tokens"])
        yield metadata.append_column(
            "ids", build_ids_column(ids, lengths_to_offsets(counts))
        )
