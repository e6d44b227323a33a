from __future__ import annotations

import re
from collections import Counter
from itertools import permutations

import pytest
from pyspark.sql.functions import col, lit

from curbflow.llm import queries
from curbflow.llm.filter_audit import audit_documents, audit_masks
from curbflow.llm.packed_counters import PackedCounters
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    sample_rows,
    with_conflicting_columns,
    split_words,
)
from tests.support import sample_data_dir, collect_sorted_tuples


def failed_filters(doc: tuple, docs: list[tuple]) -> set[str]:
    id_, text = doc[0], doc[1] or ""
    words = split_words(text, fold_case=False)
    earlier_texts = (x[1] or "" for x in docs if None not in (id_, x[0]) and x[0] < id_)
    failures = {
        "A": len(words) < 200,
        "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
        "D": re.search(r"[#$%&*|]", text),
        "E": text in earlier_texts,
    }
    return set(filter(failures.get, failures))


def apply_filters_sequentially(docs: list[tuple], labels: list[tuple]) -> list[tuple]:
    """Apply the filters in every order to (doc_id, text, lang) rows, as a brute-force reference."""
    good_ids, toxic_ids = (
        {row[0] for row in labels if row[i] == 1} - {None} for i in (1, 2)
    )
    evaluated = [(doc[0], doc[2] or "", failed_filters(doc, docs)) for doc in docs]
    results, shapley = [], Counter()
    for lang in {lang for _, lang, _ in evaluated}:
        for order in permutations("ABCDE"):
            remaining, already_removed = [
                (id_, failures)
                for id_, doc_lang, failures in evaluated
                if doc_lang == lang
            ], []
            for step, name in enumerate(order, 1):
                removed = [doc for doc in remaining if name in doc[1]]
                remaining = [doc for doc in remaining if name not in doc[1]]
                counts = [
                    len(remaining),
                    len(removed),
                    sum(name in failures for _, failures in already_removed),
                ]
                counts.append(sum(failures == {name} for _, failures in removed))
                counts += [
                    sum(id_ in ids for id_, _ in removed)
                    for ids in (good_ids, toxic_ids)
                ]
                results.append((lang, "".join(order), step, *counts, name))
                shapley[lang, name] += len(removed)
                already_removed += removed
    return sorted((*row[:-1], shapley[row[0], row[-1]], row[-1]) for row in results)


def test_sample_data_matches_brute_force_reference(spark):
    docs = [
        (row["doc_id"], row["text"], row["lang"]) for row in sample_rows("documents")
    ]
    labels = [
        (row["doc_id"], row["quality"], row["toxic"]) for row in sample_rows("labels")
    ]
    result = queries.filter_interactions(spark, sample_data_dir("sf0.01"))
    assert collect_sorted_tuples(result) == apply_filters_sequentially(docs, labels)


def test_handles_edge_cases_boundaries_and_skewed_text(spark, small_pieces, tmp_path):
    vocab = [f"w{i}" for i in range(200)]
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join(vocab),
        "\n".join(vocab[1:]),
        " ".join(vocab * 2),
    ]
    texts += [
        " ".join(vocab * 2) + " w0",
        "a A",
        "ABC" + "é" * 97,
        "ABC" + "é" * 96,
        "a|b",
    ]
    texts += [random_text(1, 300_000, 100_000), *["the same #"] * 40]
    docs = [
        (id_, text, [None, "", "en"][id_ % 3]) for id_, text in enumerate(texts, -3)
    ]
    docs += [(None, "one", "de"), (None, "alone", "de"), *[(90, "alone", "de")] * 2]
    labels = [
        (-3, 1, None),
        (0, 1, 1),
        (0, 1, 0),
        (None, 1, 1),
        (90, 1, 0),
        (20, None, 1),
    ]
    docs_df = with_conflicting_columns(documents(spark, docs)).withColumn(
        "part", lit(1)
    )
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    result = queries.filter_interactions(spark, str(tmp_path))
    assert collect_sorted_tuples(result) == apply_filters_sequentially(docs, labels)


def test_custom_filters_with_conflicting_column_names(spark):
    docs_df = documents(spark, [(1, "a"), (2, "b"), (3, None)])
    docs_df = with_conflicting_columns(docs_df).withColumns(
        {"mask": col("doc_id"), "part": lit(7)}
    )
    filters = {"odd": col("mask") % 2 == 1, "late": col("text") > "a"}
    result = audit_documents(docs_df, filters, col("part"))
    assert collect_sorted_tuples(
        result, "part", "filter_order", "step", "kept", "shapley"
    ) == [
        ("7", "late>odd", 1, 2, 2),
        ("7", "late>odd", 2, 0, 4),
        ("7", "odd>late", 1, 1, 4),
        ("7", "odd>late", 2, 0, 2),
    ]


@pytest.mark.parametrize(
    "rows", [2, 3, 546, 547, 2**32 // 120, 2**32 // 120 + 1, 2**63 // 120]
)
def test_packed_counters_do_not_overflow_into_adjacent_fields(rows):
    counters = PackedCounters(5)
    single_row = counters.totals([4], [1])
    multi_row = counters.totals([4, 4], [rows - 1, 1])
    assert single_row["shapley"].max() == 120
    assert all(
        (multi_row[name] == rows * single_row[name]).all() for name in single_row
    )


def test_rejects_overflowing_totals_and_too_many_filters(spark):
    with pytest.raises(OverflowError):
        PackedCounters(5).totals([1], [2**63 // 120 + 1])
    with pytest.raises(ValueError):
        audit_masks(spark.range(1), "ABCDEFGH")


def test_empty_input_returns_no_rows(spark):
    empty_df = documents(spark, [])
    assert (
        audit_documents(empty_df, {}, col("lang"), "E", {"lost": empty_df}).count() == 0
    )
