"""Sources and sinks for trip messages: a Kafka topic, or a folder that emulates one.

Every topic is read as a stream of `schemas.MESSAGE_SCHEMA` rows, starting at its earliest message.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    regexp_extract,
    shiftleft,
    xxhash64,
)

from curbflow import schemas
from curbflow.session import configure
from curbflow.sources.files import FileSystem, new_staging_path
from curbflow.sources.tables import file_stream_reader, stream_parquet

# Kafka offsets are per partition, so the partition is packed into the high bits to keep ids unique.
_OFFSET_BITS = 48

_PUBLISH_DIR_PATTERN = r"publish-([0-9]{9})-([0-9a-f]{32})"


class MessageSource(Protocol):
    def stream(self, spark: SparkSession) -> DataFrame: ...


class MessageSink(Protocol):
    def publish(self, messages: DataFrame, label: str = "") -> int | None:
        """Append the `payload` values. Return the publish number, if the topic assigns one."""


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Spark's `spark-sql-kafka-0-10` connector must be on the classpath."""

    servers: str
    topic: str = "trip_topic"
    options: Mapping[str, str] = field(default_factory=dict)

    def read_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.topic,
            "startingOffsets": "earliest",
            **self.options,
        }

    def write_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.topic,
            **self.options,
        }

    def stream(self, spark: SparkSession) -> DataFrame:
        reader = (
            configure(spark).readStream.format("kafka").options(**self.read_options())
        )
        return messages_from_records(reader.load())

    def publish(self, messages: DataFrame, label: str = "") -> None:
        """Append the messages, ignoring `label`. Not idempotent: Kafka doesn't track publishes."""
        values_df = messages.select(col("payload").alias("value"))
        values_df.write.format("kafka").options(**self.write_options()).save()


def messages_from_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to the message schema."""
    partition_bits = shiftleft(col("partition").cast("long"), _OFFSET_BITS)
    return records.select(
        (partition_bits + col("offset")).alias("offset_id"),
        col("timestamp").alias("arrived_at"),
        col("value").cast("string").alias("payload"),
    )


@dataclass(frozen=True)
class TextFolderTopic:
    """An append-only topic of text files, with one message per line and no offsets.

    Each publish atomically adds a subfolder named `publish-<number>-<digest>`. Other producers may
    move completed files directly into the root folder. A running stream picks up both, a restarted
    stream resumes from its checkpoint, and a new stream starts from the earliest message.
    """

    path: str
    max_files_per_batch: int | None = None

    def stream(self, spark: SparkSession, *, numbered: bool = False) -> DataFrame:
        """Stream the messages. If `numbered`, add a `publish` column (0 for root-level files)."""
        # Create the folder, since a job may start before the first publish.
        FileSystem(spark).create_folder(self.path)
        reader = file_stream_reader(spark, self.max_files_per_batch)
        return _lines_to_messages(
            reader.text(self.path, recursiveFileLookup=True), numbered
        )

    def read(self, spark: SparkSession, publish: int | None = None) -> DataFrame:
        """Read all current messages, or only those with the given `publish` number."""
        path = self.path
        if publish is not None:
            digests = {
                number: digest for digest, number in self.publishes(spark).items()
            }
            path = self._folder(publish, digests[publish])
        return _lines_to_messages(
            configure(spark).read.text(path, recursiveFileLookup=True), False
        )

    def publishes(self, spark: SparkSession) -> dict[str, int]:
        """Map the digest of each completed publish to its number, starting at 1."""
        matches = (
            re.fullmatch(_PUBLISH_DIR_PATTERN, name)
            for name in FileSystem(spark).names_in(self.path)
        )
        return {match[2]: int(match[1]) for match in matches if match}

    def publish(self, messages: DataFrame, label: str = "") -> int:
        """Append one file per partition, read in partition order, and return the publish number.

        Idempotent: if exactly these messages, in any order, were already published under `label`,
        nothing is added and the existing number is returned. Assumes a single publisher at a time.
        """
        spark = messages.sparkSession
        staging_root = new_staging_path(self.path)
        fs = FileSystem(spark)
        staging_path = f"{staging_root}/messages"
        try:
            messages.select("payload").write.text(staging_path)
            digest = _content_digest(spark.read.text(staging_path), label)
            published = self.publishes(spark)
            if digest not in published:
                published[digest] = max(published.values(), default=0) + 1
                fs.date_in_name_order(staging_path)
                fs.publish(staging_path, self._folder(published[digest], digest))
        finally:
            fs.remove_scratch(staging_root)
        return published[digest]

    def _folder(self, publish_number: int, digest: str) -> str:
        return f"{self.path}/publish-{publish_number:09d}-{digest}"


@dataclass(frozen=True)
class ParquetFolderTopic:
    """A Parquet archive of a topic that preserves each message's offset and arrival time."""

    path: str
    max_files_per_batch: int | None = None

    def stream(self, spark: SparkSession) -> DataFrame:
        return stream_parquet(
            spark, self.path, schemas.MESSAGE_SCHEMA, self.max_files_per_batch
        )


def _lines_to_messages(lines: DataFrame, numbered: bool) -> DataFrame:
    publish_number = regexp_extract(
        "_metadata.file_path", f"/{_PUBLISH_DIR_PATTERN}/[^/]*$", 1
    ).try_cast("int")
    return lines.select(
        lit(None).cast("long").alias("offset_id"),
        col("_metadata.file_modification_time").alias("arrived_at"),
        col("value").alias("payload"),
        *([coalesce(publish_number, lit(0)).alias("publish")] if numbered else []),
    )


def _content_digest(lines: DataFrame, label: str) -> str:
    """Hash the lines and label. Line hashes are summed, so order and file layout don't matter."""
    hash_sums = (
        F.sum(xxhash64(lit(seed), "value").cast("decimal(28, 0)")) for seed in (1, 2)
    )
    digest_parts = [*lines.agg(count("*"), *hash_sums).first(), label]
    return hashlib.sha256(" ".join(map(str, digest_parts)).encode()).hexdigest()[:32]
