"""Small test corpora and helpers. All texts here are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit
from tokenizers import Tokenizer

from curbflow.llm.tokens import tokenizer_path
from tests.support import sample_data_dir

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    }
)

# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMNS = (
    "fingerprint component_id root document ids n_tokens start length piece row lot rank count "
    "sequence_id offset score keep perplexity rate copies spans found word host path rule verdict"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "Two  Words",
    "three\x0bshort\x0cwords\r\n",
    "ÉCOLE İstanbul ΟΔΟΣ straße \U0001f600 é ́   nbsp em \x85 \x1c 東京 タワー",
    "it 's  don't\n\n  <|endoftext|> 12 345 \x00 end ",
    "x" * 5000,
]


def split_words(text: str | None, fold_case: bool = True) -> list[str]:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lowercased if fold_case else text or "")


def random_text(
    seed: int, n_words: int, vocab_size: int = 400, prefix: str = "w"
) -> str:
    """Generate random text with Zipf-distributed word frequencies."""
    weights = [1 / rank for rank in range(1, vocab_size + 1)]
    word_ids = random.Random(seed).choices(range(vocab_size), weights, k=n_words)
    return " ".join(f"{prefix}{word_id}" for word_id in word_ids)


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from (doc_id, text, lang, source) rows. The last two are optional."""
    padded_rows = [
        [*row, *["en", "web"][len(row) - 2 :], row[1] and len(row[1]) or 0]
        for row in rows
    ]
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in padded_rows], DOCUMENT_SCHEMA
    )
    return spark.createDataFrame(table)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add any missing `CONFLICTING_COLUMNS`, plus a column that cannot be sorted or grouped by."""
    extra_cols = dict.fromkeys(CONFLICTING_COLUMNS, lit("extra")) | {
        "tags": create_map(lit("a"), lit(1))
    }
    return df.withColumns(
        {name: value for name, value in extra_cols.items() if name not in df.columns}
    )


def sample_rows(table: str, scale: str = "sf0.01") -> list[dict]:
    return pq.read_table(Path(sample_data_dir(scale)) / f"{table}.parquet").to_pylist()


def reference_token_ids(name: str, text: str | None, eos_id: int) -> bytes:
    """Tokenize the whole text in one call and return its IDs plus `eos_id` as uint32 bytes."""
    ids = _tokenizer(name).encode(text or "", add_special_tokens=False).ids
    return np.array([*ids, eos_id], "<u4").tobytes()


@cache
def _tokenizer(name: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    tokenizer.encode_special_tokens = True
    return tokenizer


@contextmanager
def without_python(spark: SparkSession) -> Iterator[None]:
    """Fail if any query that runs inside the block sends rows through a Python worker."""
    with executed_plans(spark) as plans:
        yield
    assert plans and not any(
        re.search("Python|Pandas|Arrow|ExistingRDD", plan) for plan in plans
    )


@contextmanager
def executed_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list that is filled on exit with the final physical plans of the block's queries."""
    status_store = spark._jsparkSession.sharedState().statusStore()

    def list_executions() -> list:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return list(
            spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava(
                status_store.executionsList()
            )
        )

    last_id = max(
        (execution.executionId() for execution in list_executions()[-1:]), default=-1
    )
    plans: list[str] = []
    yield plans
    plans += (
        x.physicalPlanDescription()
        for x in list_executions()[-100:]
        if x.executionId() > last_id
    )
