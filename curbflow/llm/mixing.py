"""Resample a corpus to match target domain weights, using soft domain assignments.

A naive Bayes classifier gives each document a posterior over the domains, and the document's tokens
count towards each domain in that proportion. Each document then gets its own sampling rate (its
expected number of copies), fitted so that the expected token total per domain meets the target.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import count
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    array_repeat,
    broadcast,
    coalesce,
    col,
    count_if,
    element_at,
    exp,
    explode,
    floor,
    greatest,
    isnotnull,
    lit,
    log,
    replace,
    shiftrightunsigned,
    split,
    sqrt,
    when,
    xxhash64,
)

from curbflow.llm.corpus import unique_column_name, text_or_empty
from curbflow.operators.frames import join_on
from curbflow.operators.skew import fits_broadcast, skew_join
from curbflow.session import materialize, release_materialized

_log = logging.getLogger(__name__)

_STEPS_PER_WRITE = 6

# The fit has converged once a step reduces the loss by less than this fraction.
_STALL_THRESHOLD = 1e-4


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_examples: int = 5000
) -> DataFrame:
    """Return `text` and `domain` for up to `max_examples` rows of `labels` (`doc_id`, `domain`).

    Labels are sampled by id hash and then broadcast, which avoids shuffling the text.
    """
    labels = labels.select("doc_id", "domain").dropna()
    sampled = labels.orderBy(xxhash64("doc_id"), "domain").limit(max_examples)
    return (
        docs.select("doc_id", "text").join(broadcast(sampled), "doc_id").drop("doc_id")
    )


def domain_posteriors(
    docs: DataFrame, examples: DataFrame, domains: Sequence[str]
) -> DataFrame:
    """Return `n_tokens` (the word count) and per-domain `posteriors` for each `doc_id`.

    The classifier is trained on every word in `examples` (`text`, `domain`), ignoring examples with
    a null or unlisted domain. Words in a text are highly correlated, so the log-likelihood of n
    known words is divided by sqrt(n). Texts are never truncated. A null text or one with no known
    words gets the prior, which is uniform if there are no examples. Rows with the same id, even
    null, form one document. Other columns are ignored, and empty input returns no rows.
    """
    is_domain = [col("domain") == domain for domain in domains]
    sample = materialize(
        examples.filter(col("domain").isin(*domains)).select("domain", "text")
    )
    example_counts = sample.agg(*map(count_if, is_domain)).first()

    domain_cols = [f"d{i}" for i in range(len(domains))]
    count_exprs = [
        count_if(cond).alias(name) for cond, name in zip(is_domain, domain_cols)
    ]
    counts = materialize(
        _words(sample, "domain")
        .filter(col("word").isNotNull())
        .groupBy("word")
        .agg(*count_exprs)
    )
    vocab_size, *totals = counts.agg(F.count("*"), *map(F.sum, domain_cols)).first()
    release_materialized(sample)
    weights = [
        log((col(name) + 0.5) / ((total or 0) + 0.5 * max(vocab_size, 1))).alias(name)
        for name, total in zip(domain_cols, totals)
    ]
    term_freq = col("times")
    log_likelihoods = (
        _join_word_weights(_words(docs, "doc_id"), counts, weights)
        .groupBy("doc_id")
        .agg(
            F.sum(when(isnotnull("word"), term_freq).otherwise(0)).alias("n_tokens"),
            F.sum(when(isnotnull(domain_cols[0]), term_freq)).alias("known"),
            *(F.sum(term_freq * col(name)).alias(name) for name in domain_cols),
        )
    )
    logits = [
        log(lit(n_examples + 0.5)) + coalesce(col(name) / sqrt("known"), lit(0.0))
        for name, n_examples in zip(domain_cols, example_counts)
    ]
    exp_logits = [exp(logit - array_max(array(*logits))) for logit in logits]
    posteriors = array(
        *(exp_logit / reduce(add, exp_logits) for exp_logit in exp_logits)
    )
    return log_likelihoods.select("doc_id", "n_tokens", posteriors.alias("posteriors"))


def fit_rates(
    members: DataFrame,
    weights: Sequence[float],
    budget: float = 1.0,
    tolerance: float = 1e-4,
) -> DataFrame:
    """Add a non-negative, uncapped sampling `rate` to rows with `n_tokens` and `posteriors`.

    The targets are `budget` times the corpus token count, split by `weights`. Projected gradient
    descent minimises the squared residuals, each divided by its domain's token mass. That scaling
    makes a step size of 1 safe. Each step is one distributed aggregation that returns a value per
    domain. All rates start at `budget`, so they move no further than the targets require.

    Stops when every total is within `tolerance` of its target, as a fraction of all tokens. If the
    targets are infeasible, logs a warning and stops once the loss no longer improves.
    """
    if min(weights) < 0 or sum(weights) <= 0 or budget < 0:
        raise ValueError(
            "Weights and budget must not be negative, and some weight must be positive."
        )
    posteriors = [col("posteriors")[i] for i in range(len(weights))]
    rates = checkpoint = materialize(members.withColumn("rate", lit(float(budget))))

    def sum_tokens(rate: Column) -> list[float]:
        sums = rates.agg(
            *(F.sum(rate * col("n_tokens") * p) for p in posteriors)
        ).first()
        return [total or 0.0 for total in sums]

    masses = sum_tokens(lit(1.0))
    targets = [budget * sum(masses) * weight / sum(weights) for weight in weights]
    # Skip domains with less than one token: they can't be adjusted and would dominate the loss.
    scales = [1 / mass if mass >= 1 else 0.0 for mass in masses]
    prev_loss = float("inf")
    for step in count(1):
        residuals = [
            total - target for total, target in zip(sum_tokens(col("rate")), targets)
        ]
        if max(map(abs, residuals)) <= tolerance * sum(masses):
            return rates
        loss = sum(residual**2 * scale for residual, scale in zip(residuals, scales))
        if loss >= prev_loss * (1 - _STALL_THRESHOLD):
            _log.warning(
                "The targets can't all be met. Tokens over or under them: %s", residuals
            )
            return rates
        prev_loss = loss
        gradient = reduce(
            add, (p * (r * scale) for p, r, scale in zip(posteriors, residuals, scales))
        )
        rates = rates.withColumn("rate", greatest(col("rate") - gradient, lit(0.0)))
        if step % _STEPS_PER_WRITE == 0:
            prev_checkpoint = checkpoint
            checkpoint = materialize(rates)
            rates = checkpoint
            release_materialized(prev_checkpoint)


def plan_mix(
    docs: DataFrame,
    examples: DataFrame,
    targets: Mapping[str, float],
    seed: int = 1,
    **fit_kwargs,
) -> DataFrame:
    """Return `n_tokens`, `posteriors` (in `targets` order), the most likely `domain`, `rate` and
    `copies` per `doc_id`. `copies` is an unbiased stochastic rounding of the rate, by id hash.
    """
    members = domain_posteriors(docs, examples, list(targets))
    argmax = array_position("posteriors", array_max("posteriors")).cast("int")
    uniform_draw = shiftrightunsigned(xxhash64(lit(seed), "doc_id"), 11) / 2**53
    return fit_rates(members, list(targets.values()), **fit_kwargs).select(
        "doc_id",
        "n_tokens",
        "posteriors",
        element_at(lit(list(targets)), argmax).alias("domain"),
        "rate",
        floor(col("rate") + uniform_draw).cast("int").alias("copies"),
    )


def mix(
    docs: DataFrame, examples: DataFrame, targets: Mapping[str, float], **plan_kwargs
) -> DataFrame:
    """Repeat each row by its `copies` count from `plan_mix`, preserving all columns."""
    copies = unique_column_name(docs, "copies")
    plan = plan_mix(docs, examples, targets, **plan_kwargs).select(
        "doc_id", col("copies").alias(copies)
    )
    repeated = explode(array_repeat(lit(0), col(copies)))
    return (
        join_on(docs, plan, ["doc_id"], "inner")
        .withColumn(copies, repeated)
        .drop(copies)
    )


def _join_word_weights(
    words: DataFrame, counts: DataFrame, weights: Sequence[Column]
) -> DataFrame:
    """Left-join words to their `weights` (null if unknown), with occurrence counts in `times`."""
    # Most words are rare and share a few count vectors, so two tables are far smaller than one.
    profile = xxhash64(*counts.columns[1:]).alias("profile")
    profiles_df = counts.select("word", profile)
    weights_df = materialize(counts.select(profile, *weights).distinct())
    if fits_broadcast(profiles_df) and fits_broadcast(weights_df):
        # Broadcast joins let each document's words be aggregated map-side, before any shuffle.
        words = words.withColumn("times", lit(1)).join(
            broadcast(profiles_df), "word", "left"
        )
        return words.join(broadcast(weights_df), "profile", "left")
    term_freqs = materialize(
        words.groupBy("doc_id", "word").agg(F.count("*").alias("times"))
    )
    return skew_join(term_freqs, counts.select("word", *weights), ["word"], "left")


def _words(df: DataFrame, key: str) -> DataFrame:
    """Explode text into hashed words. Empty tokens become nulls, so every text keeps a row."""
    normalized = reduce(
        lambda text, char: replace(text, lit(char), lit(" ")),
        "\t\n\v\f\r",
        text_or_empty(),
    )
    words = df.select(key, explode(split(normalized, " ")).alias("word"))
    return words.withColumn("word", when(col("word") != "", xxhash64("word")))
