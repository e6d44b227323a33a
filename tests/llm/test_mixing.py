from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

import corpus_pipeline
from curbflow.llm import mixing, queries
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    sample_rows,
    with_conflicting_columns,
    without_python,
    split_words,
)
from tests.support import collect_dicts, sample_data_dir, collect_sorted_tuples


def expected_tokens(rows: list[dict], weight_col: str = "rate") -> np.ndarray:
    return sum(
        row[weight_col] * row["n_tokens"] * np.array(row["posteriors"]) for row in rows
    )


def members(spark, posteriors: np.ndarray, token_counts: np.ndarray):
    rows = list(zip(token_counts.tolist(), posteriors.tolist()))
    return spark.createDataFrame(rows, "n_tokens long, posteriors array<double>")


def examples(spark):
    rows = [
        (random_text(seed, 200, 30, domain), domain)
        for domain in "ab"
        for seed in range(5)
    ]
    return spark.createDataFrame(
        [*rows, (None, "a"), ("x", None), ("y", "z")], "text string, domain string"
    )


def test_mixing_plan_meets_targets_on_sample_data(spark):
    with without_python(spark):
        plan = collect_dicts(queries.mixing_plan(spark, sample_data_dir("sf0.1")))
    docs = {row["doc_id"]: row for row in sample_rows("documents", "sf0.1")}
    assert {row["doc_id"]: row["n_tokens"] for row in plan} == {
        doc_id: len(split_words(row["text"])) for doc_id, row in docs.items()
    }
    total = sum(row["n_tokens"] for row in plan)
    targets = list(queries.MIX_TARGETS.values())
    assert expected_tokens(plan) / total == pytest.approx(targets, abs=1e-4)
    assert expected_tokens(plan, "copies") / total == pytest.approx(targets, abs=0.02)
    labelled_ids = {row["doc_id"] for row in sample_rows("labels", "sf0.1")}
    is_correct = [
        row["domain"] == docs[row["doc_id"]]["lang"]
        for row in plan
        if row["doc_id"] not in labelled_ids
    ]
    assert np.mean(is_correct) > 0.9


def reference_naive_bayes(
    labelled_rows: list[tuple[str, str]], texts: list[str]
) -> np.ndarray:
    counts = [
        Counter(" ".join(t for t, label in labelled_rows if label == domain).split())
        for domain in "ab"
    ]
    vocabulary = counts[0].keys() | counts[1].keys()
    totals = [word_counts.total() for word_counts in counts]
    posteriors = []
    for text in texts:
        known_words = [word for word in text.split() if word in vocabulary]
        logits = [
            np.log(sum(label == domain for _, label in labelled_rows) + 0.5)
            + sum(
                np.log((word_counts[word] + 0.5) / (total + 0.5 * len(vocabulary)))
                for word in known_words
            )
            / np.sqrt(len(known_words) or 1)
            for domain, word_counts, total in zip("ab", counts, totals)
        ]
        posteriors.append(np.exp(logits - np.logaddexp.reduce(logits)))
    return np.array(posteriors)


@pytest.mark.parametrize("broadcast", [True, False])
def test_posteriors_match_full_vocabulary_naive_bayes(spark, request, broadcast):
    if not broadcast:
        request.getfixturevalue("small_pieces")
    labelled_rows = [
        (random_text(seed, 9000, 400_000), "aab"[seed % 3]) for seed in range(10)
    ]
    assert len({word for text, _ in labelled_rows for word in text.split()}) > 25_000
    texts = [random_text(seed, 3 * seed, 400_000) for seed in range(20, 40)] + [
        " ",
        "never seen",
    ]
    labelled_df = spark.createDataFrame(labelled_rows, "text string, domain string")
    actual = collect_sorted_tuples(
        mixing.domain_posteriors(documents(spark, enumerate(texts)), labelled_df, "ab")
    )
    assert [row[1] for row in actual] == [len(text.split()) for text in texts]
    assert np.array([row[2] for row in actual]) == pytest.approx(
        reference_naive_bayes(labelled_rows, texts)
    )


def test_rates_match_constrained_least_squares_solution(spark):
    rng = np.random.default_rng(2)
    posteriors = rng.dirichlet([0.2] * 3, 60)
    token_counts = np.arange(1, 61)
    domain_tokens = posteriors.T * token_counts
    targets = np.array([0.4, 0.35, 0.25]) * token_counts.sum()
    expected = 1 + posteriors @ np.linalg.solve(
        domain_tokens @ posteriors, targets - domain_tokens.sum(axis=1)
    )
    rates_df = mixing.fit_rates(
        members(spark, posteriors, token_counts), targets.tolist(), tolerance=1e-7
    )
    assert [
        rate for _, rate in collect_sorted_tuples(rates_df, "n_tokens", "rate")
    ] == pytest.approx(expected, abs=1e-5)


def test_rare_language_is_upsampled_to_target(spark, tmp_path, caplog):
    # Synthetic languages: 20% of each document's words come from a shared vocabulary.
    langs = ["en"] * 140 + ["de"] * 28 + ["fr"] * 28 + ["es"] * 4
    rows = [
        (
            doc_id,
            f"{random_text(doc_id, 80, 30, lang)} {random_text(doc_id, 20, 30)}",
            lang,
        )
        for doc_id, lang in enumerate(langs)
    ]
    docs = documents(spark, rows)
    data_dir = str(tmp_path)
    docs.write.parquet(f"{data_dir}/documents.parquet")
    labels = docs.select("doc_id", lit(1).alias("quality"), lit(0).alias("toxic"))
    labels.write.parquet(f"{data_dir}/labels.parquet")

    plan = collect_dicts(queries.mixing_plan(spark, data_dir))
    total = sum(row["n_tokens"] for row in plan)
    targets = list(queries.MIX_TARGETS.values())
    assert expected_tokens(plan) / total == pytest.approx(targets, abs=1e-4)
    spanish_docs = corpus_pipeline.mix_languages(spark, docs, data_dir).filter(
        col("lang") == "es"
    )
    assert spanish_docs.count() / len(rows) == pytest.approx(
        queries.MIX_TARGETS["es"], abs=0.02
    )
    assert "can't all be met" not in caplog.text


def test_overlapping_domains_force_some_rates_to_zero(spark):
    rng = np.random.default_rng(1)
    df = members(spark, rng.dirichlet([0.3] * 3, 400), rng.integers(0, 100, 400))
    actual = collect_dicts(mixing.fit_rates(df, [7, 2, 1], budget=0.5, tolerance=1e-3))
    total = sum(row["n_tokens"] for row in actual)
    assert expected_tokens(actual) / total == pytest.approx([0.35, 0.1, 0.05], abs=1e-3)
    assert min(row["rate"] for row in actual) == 0


def test_infeasible_targets_warn_and_return_best_effort_rates(spark, caplog):
    df = members(spark, np.array([[1.0, 0, 0], [0, 1.0, 0]]), np.array([990, 10]))
    actual = collect_sorted_tuples(mixing.fit_rates(df, [1, 1, 2]), "n_tokens", "rate")
    assert actual == [(10, pytest.approx(250 / 10)), (990, pytest.approx(250 / 990))]
    assert "can't all be met" in caplog.text


def test_mixed_text_posterior_is_split_across_domains(spark):
    texts = ["a0 a1 a2 " * 30, "a0 a1\nb0\tb1", "unknown", None]
    actual = collect_sorted_tuples(
        mixing.domain_posteriors(
            documents(spark, enumerate(texts)), examples(spark), "ab"
        )
    )
    assert [row[1] for row in actual] == [90, 4, 1, 0]
    assert [row[2][0] for row in actual] == pytest.approx(
        [1, 6.5 / 12, 6.5 / 12, 6.5 / 12], abs=0.01
    )


def test_edge_case_rows_are_resampled_as_planned(spark):
    rows = [(None, "b1 b2", None, None), *enumerate(EDGE_CASE_TEXTS), *[(20, "b3")] * 2]
    rows += [
        (21, random_text(1, 100_000, 30, "a")),
        *((doc_id, random_text(doc_id, 2000, 30, "b")) for doc_id in range(30, 50)),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    targets = {"a": 0.3, "b": 0.7}
    copies = dict(
        collect_sorted_tuples(
            mixing.plan_mix(docs, examples(spark), targets), "doc_id", "copies"
        )
    )
    mixed = mixing.mix(docs.repartition(3), examples(spark), targets)
    assert (
        mixed.columns == docs.columns
        and mixed.filter(col("copies") != "extra").isEmpty()
    )
    assert Counter(
        doc_id for (doc_id,) in collect_sorted_tuples(mixed, "doc_id")
    ) == Counter(copies | {20: 2 * copies[20]})
    assert copies[30] in (2, 3)


def test_empty_input(spark):
    empty_examples = examples(spark).limit(0)
    assert mixing.mix(documents(spark, []), examples(spark), {"a": 1}).count() == 0
    assert (
        mixing.mix(
            documents(spark, [(1, "text")]), empty_examples, {"a": 1, "b": 1}
        ).count()
        == 1
    )
