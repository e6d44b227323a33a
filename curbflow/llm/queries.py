"""Queries that run each operator on its full table in a data directory, with production settings."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    crc32,
    lit,
    lower,
    lpad,
    regexp_extract,
    sha2,
    size,
)

from curbflow.llm import (
    filter_audit,
    mixing,
    packing,
    quality,
    secret_scan,
    simhash,
    token_files,
)
from curbflow.llm.corpus import read_corpus_table
from curbflow.llm.minhash import MinHashDedup
from curbflow.llm.neighbours import PermutationIndex
from curbflow.llm.pitman_yor import PitmanYor
from curbflow.llm.tokens import tokenizer_path
from curbflow.llm.url_filter import UrlRule, filter_urls
from curbflow.operators.skew import skew_join
from curbflow.session import materialize, resolve_output_dir
from curbflow.sources.files import FileSystem

SHINGLE_WORDS, MAX_BIT_DISTANCE = 4, 4
STORAGE_TOKENIZER = "word_bpe_49k.json"
STORAGE_END_ID = 2
PACKING_TOKENIZER = "byte_bpe_50k.json"
PACKING_END_ID = 0
SEQUENCE_TOKENS = 2048

# Target fraction of tokens per language in the training mix.
MIX_TARGETS = {"en": 0.5, "de": 0.175, "fr": 0.175, "es": 0.15}

URL_RULES = (
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)


def trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the `doc_id`s labelled as high quality and non-toxic."""
    labels = read_corpus_table(spark, data_dir, "labels")
    return labels.filter((col("quality") == 1) & (col("toxic") == 0)).select("doc_id")


def language_examples(docs: DataFrame, trusted_doc_ids: DataFrame) -> DataFrame:
    """Sample the trusted documents' `text`, using their declared language as the `domain`."""
    labels = docs.select("doc_id", col("lang").alias("domain")).join(
        trusted_doc_ids, "doc_id", "semi"
    )
    return mixing.sample_labelled_docs(docs, labels)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its near-duplicate group."""
    docs = read_corpus_table(spark, data_dir, "documents")
    groups = simhash.near_duplicate_groups(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE)
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def stored_tokens(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents as Huffman-coded token ids, then read them back and return checksums."""
    docs = read_corpus_table(spark, data_dir, "documents")
    tokens_dir = FileSystem(spark).unused(
        f"{resolve_output_dir(spark, output_dir)}/tokens"
    )
    token_files.write_token_files(
        docs, tokens_dir, tokenizer_path(STORAGE_TOKENIZER), STORAGE_END_ID
    )
    stored = token_files.read_token_files(spark, tokens_dir)
    return stored.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the training sequences and its token checksum."""
    docs = read_corpus_table(spark, data_dir, "documents")
    tokenizer = tokenizer_path(PACKING_TOKENIZER)
    chunks = packing.chunk_documents(docs, tokenizer, PACKING_END_ID, SEQUENCE_TOKENS)
    return packing.pack(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def mixing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's language proportions and how often to sample it for the target mix."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return mixing.plan_mix(
        docs, language_examples(docs, trusted_ids(spark, data_dir)), MIX_TARGETS
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity under a model of trusted text, and whether to keep it."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return quality.score_quality(docs, trusted_ids(spark, data_dir))


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest neighbours of each vector whose id is divisible by 50."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return PermutationIndex.build(vectors).search(
        vectors.filter(col("vec_id") % 50 == 0), k=5
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL by rule, falling back to its host's labelled pages.

    A page maps to the document whose id ends its URL path, and is labelled bad if that document is
    low quality or toxic.
    """
    pages = read_corpus_table(spark, data_dir, "pages")
    url_doc_id = regexp_extract(
        "url", r"://[^?#]*/(\d{1,18})(?:/|\.html)?(?:[?#]|$)", 1
    )
    is_bad = bool_or((col("quality") == 0) | (col("toxic") == 1)).alias("bad")
    doc_labels = materialize(
        read_corpus_table(spark, data_dir, "labels").groupBy("doc_id").agg(is_bad)
    )
    pages = pages.select("page_id", "url", url_doc_id.try_cast("long").alias("doc_id"))
    return filter_urls(
        skew_join(pages, doc_labels.dropna(), ["doc_id"], "left"), URL_RULES
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a Pitman-Yor model on 80% of the corpus and return each document's log10 probability."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(1)
    model = PitmanYor.train(docs.filter(~held_out))
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.layout.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the credential spans in each document and how many appear to be live.

    Each document represents a repository, and its source represents the owner. A span covers the
    full match, so an assignment's span starts at the variable name.
    """
    findings = secret_scan.scan_secrets(read_corpus_table(spark, data_dir, "documents"))

    def count_secrets(predicate: Callable[[Column], Column]) -> Column:
        return size(F.filter("secrets", predicate)).cast("long")

    certain_spans = secret_scan.format_secret_spans(
        F.filter("secrets", lambda secret: secret["certain"])
    )
    return findings.select(
        "doc_id",
        count_secrets(lambda secret: secret["kind"] == "assign").alias("n_assign"),
        count_secrets(lambda secret: secret["kind"] == "access").alias("n_access"),
        count_secrets(lambda secret: secret["kind"] == "hex").alias("n_hex"),
        sha2(certain_spans, 256).alias("base_sha256"),
        secret_scan.format_secret_spans(col("secrets")).alias("spans"),
        count_secrets(lambda secret: secret["live"]).alias("n_live"),
        count_secrets(lambda secret: ~secret["live"]).alias("n_examples"),
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what five cleaning filters remove per language, for all 120 filter orderings.

    A filters short texts, B repetitive texts, C excessive capitals, D symbols and E duplicates.
    """
    labels = read_corpus_table(spark, data_dir, "labels")
    return filter_audit.audit_documents(
        read_corpus_table(spark, data_dir, "documents"),
        filters={
            "A": filter_audit.has_few_words(200),
            "B": filter_audit.is_repetitive(50),
            "C": filter_audit.has_many_capitals(3),
            "D": filter_audit.contains_any_of("#$%&*|"),
        },
        part=col("lang"),
        copy_filter="E",
        watched={
            "good_lost": labels.filter(col("quality") == 1),
            "toxic_lost": labels.filter(col("toxic") == 1),
        },
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's MinHash group, linking texts that share 80% of their word bigrams."""
    return MinHashDedup(shingle_words=2).groups(
        read_corpus_table(spark, data_dir, "documents")
    )
