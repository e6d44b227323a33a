"""A staging folder for passing micro-batches from one query to a job's downstream queries."""

from __future__ import annotations

import time
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import LongType, StructField, StructType

from curbflow.sources.files import FileSystem
from curbflow.sources.tables import stream_parquet
from curbflow.streaming.runtime import StreamJob

_BATCH_COLUMN = "handed_over_in"


class StagingBuffer:
    """Retains each batch until every consumer has committed it.

    Only batches written by this instance are deleted. Batches left unread by a stopped job are
    consumed by the next job and then left to the store's lifecycle rules.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: StructType):
        self._spark = spark
        self._files = FileSystem(spark)
        self._folder = folder
        self._schema = StructType([*schema, StructField(_BATCH_COLUMN, LongType())])
        self._whole_since: dict[int, float] = {}

    @contextmanager
    def adding(self, batch_id: int, df: DataFrame) -> Iterator[DataFrame]:
        """Stage a batch if it doesn't exist and yield the staged rows.

        The batch is never deleted before the context exits.
        """
        path, written_at = self._path(batch_id), None
        if not self._files.exists(path):
            batch_df = df.withColumn(_BATCH_COLUMN, lit(batch_id).cast("long"))
            self._files.create_table(path, batch_df.select(self._schema.names))
            written_at = time.time()
        yield self._spark.read.schema(self._schema).parquet(path)
        if written_at:
            self._whole_since[batch_id] = written_at

    def stream(self, job: StreamJob, consumers: Sequence[str]) -> DataFrame:
        """Stream staged rows to the queries named in `consumers`. The caller must wait on `job`."""
        consumer_progress: dict[str, tuple[int, float]] = dict.fromkeys(
            consumers, (-1, 0.0)
        )

        def delete_consumed_batches(query_name: str, progress: dict) -> None:
            last_batch_id = (
                progress.get("observedMetrics", {}).get(_BATCH_COLUMN, {}).get("last")
            )
            if last_batch_id is None:
                return
            # A query that listed files while a batch was being written may have missed some.
            consumer_progress[query_name] = (
                last_batch_id,
                datetime.fromisoformat(progress["timestamp"]).timestamp(),
            )
            for batch_id, written_at in list(self._whole_since.items()):
                if all(
                    batch_id <= consumed_id and written_at <= triggered_at
                    for consumed_id, triggered_at in consumer_progress.values()
                ):
                    self._files.remove_scratch(self._path(batch_id))
                    del self._whole_since[batch_id]

        job.after_each_batch(delete_consumed_batches)
        staged_df = stream_parquet(self._spark, f"{self._folder}/batch-*", self._schema)
        return staged_df.observe(
            _BATCH_COLUMN, F.max(_BATCH_COLUMN).alias("last")
        ).drop(_BATCH_COLUMN)

    def _path(self, batch_id: int) -> str:
        return f"{self._folder}/batch-{batch_id:012d}"
