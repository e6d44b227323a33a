"""Test the text folder topic across publishes, restarts and failures with synthetic messages."""

from __future__ import annotations

import json
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql.functions import coalesce, col, explode, lit, raise_error, when

from curbflow import cli
from curbflow.jobs.expected import expected_sql
from curbflow.jobs.history import history_publish, topic_live_feed
from curbflow.schemas import DRIVER_METRICS
from curbflow.sources.metric_folders import read_metrics
from curbflow.sources.topics import TextFolderTopic
from curbflow.streaming import messages
from curbflow.streaming.runtime import StreamJob, StreamSettings
from curbflow.streaming.topic_audit import audit_topic
from tests.support import at, diff_tables, run_sql, collect_sorted_tuples, write_tables


@pytest.fixture
def topic(tmp_path) -> TextFolderTopic:
    return TextFolderTopic(str(tmp_path / "topic"))


@pytest.fixture
def settings(tmp_path) -> StreamSettings:
    return StreamSettings(str(tmp_path / "out"), state_partitions=2)


def messages_with_start_times(spark, *start_times: str):
    payloads = [
        json.dumps({"driver_id": "D1", "start_time": str(at(ts))}) for ts in start_times
    ]
    return spark.range(1, numPartitions=1).select(
        explode(lit(payloads)).alias("payload")
    )


def stored_counts(spark, settings) -> list[tuple]:
    metrics_df = read_metrics(spark, settings.output_root, DRIVER_METRICS)
    return collect_sorted_tuples(metrics_df, "window_start", "trip_count")


def count_messages_read(job: StreamJob) -> int:
    return sum(
        batch.numInputRows
        for batch in job.queries[messages.DECODED_TRIPS].recentProgress
    )


def test_running_restarted_and_new_jobs_read_each_message_exactly_once(
    spark, topic, settings
):
    live_settings = replace(settings, live=True, output_every="100 milliseconds")
    with messages.start_trip_metrics(
        spark, topic, live_settings, [DRIVER_METRICS]
    ) as job:
        assert (
            topic.publish(messages_with_start_times(spark, "00:01", "00:01", "00:06"))
            == 1
        )
        job.catch_up()
        assert stored_counts(spark, settings) == [(at("00:00"), 2)]
        assert topic.publish(messages_with_start_times(spark, "00:07", "00:11")) == 2
        assert (
            topic.publish(
                messages_with_start_times(spark, "00:11", "00:07").repartition(3)
            )
            == 2
        )
        assert count_messages_read(job.catch_up()) == 5
    assert topic.publish(messages_with_start_times(spark, "00:12", "00:16")) == 3

    fresh_settings = replace(settings, output_root=f"{settings.output_root}-afresh")
    for job_settings, unread_count in ((settings, 2), (fresh_settings, 7)):
        job = messages.start_trip_metrics(
            spark, topic, job_settings, [DRIVER_METRICS]
        ).wait()
        assert count_messages_read(job) == unread_count
        assert stored_counts(spark, job_settings) == [
            (at(x), 2) for x in ("00:00", "00:05", "00:10")
        ]


def test_publishes_are_deduplicated_by_payloads_repeat_counts_and_label(spark, topic):
    single_df = messages_with_start_times(spark, "00:01")
    repeated_df = messages_with_start_times(spark, *["00:01"] * 3)
    publish_args = [
        (single_df, ""),
        (repeated_df, ""),
        (single_df, ""),
        (single_df, "again"),
        *[(single_df.limit(0), "")] * 2,
    ]
    assert [topic.publish(*args) for args in publish_args] == [1, 2, 1, 3, 4, 4]
    assert (topic.read(spark).count(), topic.read(spark, publish=2).count()) == (5, 3)
    assert len(list(Path(topic.path).iterdir())) == 4


def test_failed_publish_commits_no_messages_and_can_be_retried(spark, topic):
    topic.publish(messages_with_start_times(spark, "00:01"))
    valid_df = spark.range(0, 8, numPartitions=4).select(
        col("id").cast("string").alias("payload")
    )
    error_expr = when(col("payload") == "7", raise_error(lit("made to fail")))
    with pytest.raises(Exception, match="made to fail"):
        topic.publish(valid_df.select(coalesce(error_expr, "payload").alias("payload")))
    assert topic.read(spark).count() == 1
    assert (topic.publish(valid_df), topic.read(spark).count()) == (2, 9)


def test_stream_preserves_order_with_one_file_per_batch(spark, topic, settings):
    for start_id in (0, 8):
        ids_df = spark.range(start_id, start_id + 8, numPartitions=8)
        topic.publish(ids_df.select(col("id").cast("string").alias("payload")))
    received = []
    stream_df = replace(topic, max_files_per_batch=1).stream(spark)
    StreamJob(spark, settings).for_each_batch(
        stream_df,
        "order",
        lambda df, _: received.extend(collect_sorted_tuples(df, "payload")),
    ).wait()
    assert received == [(str(number),) for number in range(16)]


def test_history_publish_appends_new_exports_and_returns_only_its_messages(
    spark, tmp_path, topic
):
    for trip_id in ("T1", "T2", "T1"):
        history_rows = [{"trip_id": trip_id, "start_time": str(at("00:00"))}]
        data_dir = write_tables(tmp_path, trip_history=history_rows)
        result_df = history_publish(spark, data_dir, output_dir=str(tmp_path))
        assert collect_sorted_tuples(result_df, "trip_id") == [(trip_id,)]
    assert topic.read(spark).count() == 2


def test_empty_publishes_are_numbered_and_window_closes_after_30s_watermark_delay(
    spark, tmp_path
):
    history_rows = [{"start_time": str(at(ts))} for ts in ("00:01", "00:05:30")]
    result_df = topic_live_feed(
        spark, write_tables(tmp_path, trip_history=history_rows)
    )
    assert collect_sorted_tuples(result_df) == [
        (at("00:00"), 1, 3, *[1] * 6),
        (at("00:05"), 1, None, *[0] * 6),
    ]


def test_cli_appends_resumes_and_audits(spark, awkward_data, topic, settings, capsys):
    topic_args = ["--text", topic.path]
    boundaries = ["", "2025-03-01 08:02:30", "2025-03-02 18:02:30", ""]
    stream_args = [
        "stream",
        "trip-metrics",
        settings.output_root,
        *topic_args,
        "--state-partitions",
        "2",
    ]
    for start, end in zip(boundaries, boundaries[1:]):
        assert (
            cli.main(
                ["publish", awkward_data, *topic_args, "--start", start, "--end", end]
            )
            == 0
        )
        if not (start and end):
            assert cli.main(stream_args) == 0
    expected = run_sql(awkward_data, expected_sql("topic_live_feed"))
    assert diff_tables(audit_topic(spark, topic, settings), expected) == ""
    assert cli.main(["audit", settings.output_root, *topic_args]) == 0

    topic.publish(messages_with_start_times(spark, "00:01"))
    capsys.readouterr()
    assert cli.main(["audit", settings.output_root, *topic_args]) == cli.DISAGREES
    assert json.loads(capsys.readouterr().out)["window_start"] == str(at("00:00"))
