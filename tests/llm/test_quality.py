from __future__ import annotations

import math
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql.functions import col, xxhash64

from curbflow.llm import quality, queries
from curbflow.llm.corpus import read_corpus_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    sample_rows,
    with_conflicting_columns,
)
from tests.llm.test_language_models import ReferenceKneserNey
from tests.support import collect_dicts, sample_data_dir, collect_sorted_tuples


def test_predicts_held_out_labels(spark):
    data_dir = sample_data_dir("sf0.1")
    trusted = queries.trusted_ids(spark, data_dir).filter(col("doc_id") % 3 != 0)
    scores_df = quality.score_quality(
        read_corpus_table(spark, data_dir, "documents"), trusted
    )
    keep_by_id = dict(collect_sorted_tuples(scores_df, "doc_id", "keep"))
    assert len(keep_by_id) == len(sample_rows("documents", "sf0.1"))
    held_out = [row for row in sample_rows("labels", "sf0.1") if row["doc_id"] % 3 == 0]
    keep_by_label = [
        [keep_by_id[row["doc_id"]] for row in held_out if row["quality"] == label]
        for label in (0, 1)
    ]
    assert sum(keep_by_label[1]) / len(keep_by_label[1]) > 0.99
    assert sum(keep_by_label[0]) / len(keep_by_label[0]) < 0.1


def test_perplexity_threshold_is_per_language(spark):
    small_vocab_rows = [
        (id_, random_text(id_, 900, 20, "p"), "plain") for id_ in range(60)
    ]
    large_vocab_rows = [
        (id_, random_text(id_, 900, 3000, "r"), "rich") for id_ in range(60, 120)
    ]
    text = random_text(200, 900, 3000, "r")
    candidates = [
        (200, text, "rich"),
        (201, text, "plain"),
        (202, text, None),
        (203, text.upper(), "rich"),
    ]
    candidates += [
        (204, "p0 " * 900, "plain"),
        (205, random_text(205, 900, 20, "p"), "plain"),
    ]
    trusted = spark.range(120).toDF("doc_id")
    filtered_df = quality.drop_low_quality(
        documents(spark, small_vocab_rows + large_vocab_rows + candidates), trusted
    )
    assert [id_ for (id_,) in collect_sorted_tuples(filtered_df, "doc_id")] == [
        *range(120),
        200,
        202,
        205,
    ]


def test_edge_case_rows_without_trusted_documents(spark):
    rows = [
        (None, "no id", None, None),
        *enumerate(EDGE_CASE_TEXTS),
        *[(20, "twice")] * 2,
        *[(21, " ")] * 2,
    ]
    docs = with_conflicting_columns(
        documents(spark, [*rows, (22, random_text(1, 200_000))])
    )
    empty_trusted = spark.range(0).toDF("doc_id")
    assert {
        row["limit"]
        for row in collect_dicts(quality.score_quality(docs, empty_trusted))
    } == {math.inf}
    filtered_df = quality.drop_low_quality(docs, empty_trusted)
    assert filtered_df.columns == docs.columns
    assert [id_ for (id_,) in collect_sorted_tuples(filtered_df, "doc_id")] == [
        None,
        *range(3, 9),
        20,
        20,
        22,
    ]


def test_empty_input(spark):
    assert (
        quality.drop_low_quality(
            documents(spark, []), spark.range(5).toDF("doc_id")
        ).count()
        == 0
    )


def test_perplexities_and_thresholds_match_reference(spark):
    rows = [
        (id_, random_text(id_, 150, 900), ["en", "en", "de"][id_ % 3])
        for id_ in range(120)
    ]
    rows += [
        (120, "w1 w1 w1 w2 w2", "en"),
        (121, random_text(7, 3000, 900, "x"), "fr"),
        (122, "", "de"),
    ]
    docs = documents(spark, rows)
    trusted = spark.range(110).toDF("doc_id")
    has_odd_hash = dict(
        collect_sorted_tuples(
            docs.select("doc_id", (xxhash64("text") % 2 != 0).alias("odd"))
        )
    )
    model = ReferenceKneserNey(
        [text for id_, text, _ in rows[:110] if not has_odd_hash[id_]]
    )

    def perplexity(text: str) -> float:
        bigrams = pairwise([None, *text.split()])
        return model.perplexity(
            " ".join("unknown" if prev == word else word for prev, word in bigrams)
        )

    held_out = [
        (round(math.log2(perplexity(t)), 2), doc_lang)
        for id_, t, doc_lang in rows[:110]
        if has_odd_hash[id_]
    ]
    expected = []
    for id_, text, lang in rows:
        lang_bits = [bits for bits, doc_lang in held_out if doc_lang == lang]
        p95_bits = np.quantile(
            lang_bits if len(lang_bits) >= 10 else [bits for bits, _ in held_out], 0.95
        )
        bits = p95_bits + (-math.log2(model.chance(())) - p95_bits) / 4
        threshold = 2 ** (bits + 8 / math.sqrt(len(text.split()) + 1))
        expected += [
            perplexity(text),
            threshold,
            bool(text) and perplexity(text) <= threshold,
        ]
    actual = collect_sorted_tuples(
        quality.score_quality(docs, trusted), "doc_id", "perplexity", "limit", "keep"
    )
    assert [value for row in actual for value in row[1:]] == pytest.approx(expected)
