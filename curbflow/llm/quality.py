"""A perplexity-based quality filter that compares documents with trusted text in their language.

A Kneser-Ney model is trained on a subset of the trusted documents and scores every document. The
threshold is based on a per-language quantile of the held-out trusted documents' perplexity. A clean
corpus therefore loses no documents, and a language that the model fits less well isn't penalized
by another language's threshold.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    lit,
    log2,
    percentile,
    sqrt,
    xxhash64,
)

from curbflow.llm.contexts import WordTokenizer
from curbflow.llm.corpus import text_or_empty
from curbflow.llm.kneser_ney import KneserNey
from curbflow.operators.frames import join_on
from curbflow.operators.skew import skew_join
from curbflow.session import materialize, release_materialized

# Preserve case, since all-caps text signals low quality. The vocabulary comes from a bounded
# sample, so short hashes are enough.
WORD_TOKENIZER = WordTokenizer(fold_case=False, word_bits=40)

# The sampling error of a mean over n tokens rarely exceeds this many bits divided by sqrt(n).
_SHORT_TEXT_BITS = 8.0


def score_quality(
    docs: DataFrame,
    trusted_ids: DataFrame,
    max_training_docs: int = 10_000,
    quantile: float = 0.95,
    tolerance: float = 0.25,
    min_language_docs: int = 10,
) -> DataFrame:
    """Return `lang`, `n_tokens`, `perplexity`, its `limit` and a `keep` flag per `doc_id`.

    `trusted_ids` lists the `doc_id`s of good documents, which are split in half. The model trains
    on at most `max_training_docs` distinct texts from one half, and the entire held-out half is
    used to compute each language's `quantile`. The limit is interpolated in log space from that
    quantile towards the perplexity of a uniform model by the fraction `tolerance`, with an extra
    margin for short texts. A word that repeats the previous one is scored as unknown, since
    repetition would otherwise score as fluent text.

    Languages with fewer than `min_language_docs` held-out documents fall back to the quantile over
    all languages. Null is treated like any other language. If either half is empty, no document
    exceeds the limit. Null or blank text is always rejected. Rows with the same id, including null,
    are scored as one document. Texts are never truncated, other columns are ignored, and empty
    input returns no rows.
    """
    digest = xxhash64(text_or_empty()).alias("digest")
    doc_metadata = docs.groupBy("doc_id").agg(
        F.min("lang").alias("lang"),
        F.min(digest).alias("digest"),
        count("*").alias("rows"),
    )
    trusted_flags = trusted_ids.select("doc_id", lit(True).alias("trusted")).distinct()
    doc_metadata = materialize(doc_metadata.join(trusted_flags, "doc_id", "left"))

    # Split by content hash so duplicates of a training text can't leak into the held-out set.
    held_out = col("digest") % 2 != 0
    sample = (
        doc_metadata.filter(col("trusted") & ~held_out)
        .groupBy("digest")
        .agg(F.min("doc_id"))
    )
    sample = sample.orderBy("digest").limit(max_training_docs).toDF("digest", "doc_id")
    training_docs = docs.select("doc_id", "text").join(
        broadcast(sample), "doc_id", "semi"
    )
    training_docs = materialize(training_docs, compression="zstd")
    model = KneserNey.train(training_docs, WORD_TOKENIZER)
    perplexities = model.perplexities(docs, hide_repeats=True)
    scored = materialize(join_on(doc_metadata, perplexities, ["doc_id"], "inner"))
    release_materialized(doc_metadata, training_docs, model.table)

    # Rounding to 0.01 bits keeps cardinality low, so exact quantiles use bounded memory.
    quantile_bits = percentile(F.round(log2("perplexity"), 2), quantile).alias("usual")
    calibration = scored.filter(col("trusted") & held_out)
    (pooled_bits,) = calibration.agg(quantile_bits).first()
    per_language = calibration.groupBy("lang").agg(
        quantile_bits, count("*").alias("size")
    )
    per_language = materialize(per_language.filter(col("size") >= min_language_docs))

    baseline_bits = coalesce("usual", lit(pooled_bits), lit(math.inf))
    headroom = greatest(
        math.log2(model.layout.distinct_words + 1) - baseline_bits, lit(0.0)
    )
    limit = F.pow(
        2, baseline_bits + tolerance * headroom + _SHORT_TEXT_BITS / sqrt("n_tokens")
    )
    keep = (col("perplexity") <= limit) & (col("n_tokens") > col("rows"))
    return skew_join(scored, per_language, ["lang"], "left").select(
        "doc_id",
        "lang",
        "n_tokens",
        "perplexity",
        limit.alias("limit"),
        keep.alias("keep"),
    )


def drop_low_quality(docs: DataFrame, trusted_ids: DataFrame, **settings) -> DataFrame:
    """Drop the rows that `score_quality` rejects, preserving all columns."""
    rejected = (
        score_quality(docs, trusted_ids, **settings)
        .filter(~col("keep"))
        .select("doc_id")
    )
    return skew_join(docs, materialize(rejected), ["doc_id"], "anti")
