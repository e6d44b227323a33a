from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from curbflow.llm.corpus import read_corpus_table
from curbflow.session import materialize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    reference_token_ids,
    random_text,
    with_conflicting_columns,
)
from tests.support import collect_dicts, sample_data_dir


def run_stages(spark, docs, data_dir: str) -> dict[str, list[dict]]:
    results, columns = {}, docs.columns
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialize(stage(spark, docs, data_dir))
        results[name] = collect_dicts(docs)
    token_count_diffs = Counter()
    for chunk in results["packing"]:
        token_count_diffs[chunk["doc_id"]] += chunk["length"]
    for row in results["mixing"]:
        token_count_diffs[row["doc_id"]] -= (
            len(reference_token_ids("byte_bpe_50k.json", row["text"], 0)) // 4
        )
    assert not any(token_count_diffs.values())
    return results


def test_pipeline_handles_edge_case_rows(spark):
    rows = [
        (None, "no id", None, None),
        *enumerate(EDGE_CASE_TEXTS, 10**6),
        *[(-1, "given twice")] * 2,
    ]
    rows.append((-2, random_text(1, 300_000, 5000)))
    results = run_stages(
        spark,
        with_conflicting_columns(documents(spark, rows)),
        sample_data_dir("sf0.001"),
    )
    assert [len(results[name]) for name in ("quality", "near_dedup", "secrets")] == [
        10,
        9,
        9,
    ]


def test_empty_corpus(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    read_corpus_table(spark, sample_data_dir("sf0.001"), "labels").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
