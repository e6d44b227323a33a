"""Pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir), where `sf_dir` contains the `labels` table, and processes
the full output of the previous stage. Nulls, empty texts, duplicate rows, extra columns and empty
tables are handled as documented by the operators in `curbflow.llm`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curbflow.llm import mixing, packing, quality, queries, secret_scan, simhash
from curbflow.llm.corpus import read_corpus_table
from curbflow.llm.tokens import tokenizer_path
from curbflow.session import materialize, release_materialized


def keep_fluent(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are blank or score poorly against trusted text in their language."""
    return quality.drop_low_quality(docs, queries.trusted_ids(spark, sf_dir))


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near duplicates, keeping the document with the smallest id in each group."""
    return simhash.drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials, marking each as live or an example. No documents are dropped."""
    return secret_scan.redact_secrets(docs)


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents to match each language's target share of tokens."""
    examples = queries.language_examples(docs, queries.trusted_ids(spark, sf_dir))
    return mixing.mix(docs, examples, queries.MIX_TARGETS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and position in a packed sequence."""
    tokenizer = tokenizer_path(queries.PACKING_TOKENIZER)
    capacity = queries.SEQUENCE_TOKENS
    chunks = packing.chunk_documents(docs, tokenizer, queries.PACKING_END_ID, capacity)
    return packing.pack(chunks, capacity)


STAGES = [
    ("quality", keep_fluent),
    ("near_dedup", keep_one_copy),
    ("secrets", mask_secrets),
    ("mixing", mix_languages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous = docs
        docs = materialize(stage(spark, docs, sf_dir))
        release_materialized(previous)
    return docs
