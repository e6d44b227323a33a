"""Streaming jobs that process all available data and then stop.

A job rerun with the same `output_dir` resumes from its checkpoints. To run one continuously, start
it from `curbflow.streaming` with `StreamSettings(live=True)`, or use `python -m curbflow stream`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from curbflow import schemas
from curbflow.functions.times import HOUR, SECOND, read_moment
from curbflow.losses import log_dropped_count
from curbflow.operators.frames import union_all
from curbflow.plans.history import parse_history
from curbflow.plans.messages import FARE_SCHEMA
from curbflow.plans.metrics import METRIC_INPUTS, union_metric_tables
from curbflow.plans.revisions import VERSION_COLUMNS
from curbflow.plans.segments import SEGMENT_METRICS_SCHEMA, SEGMENTS
from curbflow.schemas import DRIVER_METRICS, METRIC_TABLES, MetricTable
from curbflow.session import resolve_output_dir
from curbflow.sources.metric_folders import read_folder, read_metrics
from curbflow.sources.tables import read_table, stream_parquet, stream_table, table_path
from curbflow.sources.topics import ParquetFolderTopic
from curbflow.streaming import driver_totals, messages, next_pickups, replay
from curbflow.streaming import trips as trip_streams
from curbflow.streaming.ledger import AuditLedger
from curbflow.streaming.revised_metrics import UpsertMetrics
from curbflow.streaming.runtime import REJECTED, StreamJob, StreamSettings


def stream_trip_metrics(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Stream raw messages into the driver, passenger and route metric tables (the main job)."""
    return union_metric_tables(_run_metrics(spark, data_dir, output_dir, METRIC_TABLES))


def stream_driver_metrics(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Stream raw messages into five-minute driver metrics."""
    return _run_metrics(spark, data_dir, output_dir, [DRIVER_METRICS])[DRIVER_METRICS]


def stream_passenger_metrics(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Stream raw messages into five-minute passenger metrics."""
    table = schemas.PASSENGER_METRICS
    return _run_metrics(spark, data_dir, output_dir, [table])[table]


def stream_route_metrics(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Stream raw messages into five-minute metrics per origin and destination."""
    table = schemas.ROUTE_METRICS
    return _run_metrics(spark, data_dir, output_dir, [table])[table]


def stream_restart(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    stop_at: str = "2025-03-18 09:00:00",
) -> DataFrame:
    """Stream driver metrics up to arrival time `stop_at`, then restart from the checkpoints."""
    settings = _settings(spark, output_dir)
    landing_dir = settings.folder("landing")
    topic = ParquetFolderTopic(replay.landing_glob(landing_dir))
    source_df = read_table(spark, data_dir, "trip_messages")
    for _ in replay.replay_deliveries(source_df, [read_moment(stop_at)], landing_dir):
        messages.start_trip_metrics(spark, topic, settings, [DRIVER_METRICS]).wait()
    return read_metrics(spark, settings.output_root, DRIVER_METRICS)


def stream_clock_guard(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    max_lead_seconds: int = 30,
    cuts: Sequence[str] = ("2025-03-17 11:10:00",),
) -> DataFrame:
    """Stream all three metrics, rejecting messages whose event time is too far ahead of arrival."""
    root = resolve_output_dir(spark, output_dir)
    settings = StreamSettings(root, max_clock_lead=max_lead_seconds * SECOND)
    landing_dir = settings.folder("landing")
    source_df = read_table(spark, data_dir, "trip_messages")
    for _ in replay.replay_deliveries(
        source_df, [read_moment(cutoff) for cutoff in cuts], landing_dir
    ):
        messages.start_trip_metrics(
            spark, ParquetFolderTopic(replay.landing_glob(landing_dir)), settings
        ).wait()
    return union_metric_tables(
        {table: read_metrics(spark, root, table) for table in METRIC_TABLES}
    )


def stream_loss_ledger(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    delivery_hours: int = 6,
) -> DataFrame:
    """Stream all three metrics and audit whether each message was counted, rejected or late."""
    settings = _settings(spark, output_dir)
    period = delivery_hours * HOUR
    landing_dir = settings.folder("landing")
    source_df = read_table(spark, data_dir, "trip_messages")
    topic = ParquetFolderTopic(replay.landing_glob(landing_dir))
    ledger = AuditLedger(spark, settings)
    for _ in replay.replay_deliveries(
        source_df, replay.period_starts(source_df, period)[1:], landing_dir
    ):
        ledger.start_sorting(topic).wait()
    # The ledger has already classified late messages, so all batches can be aggregated at once.
    ledger.start(topic).wait()
    return ledger.read(period)


def stream_revised_metrics(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    deliveries: int = 3,
) -> DataFrame:
    """Bootstrap all three metrics from the history and upsert changes, counting each trip once."""
    settings = _settings(spark, output_dir)
    landing_dir = settings.folder("landing")
    metrics = UpsertMetrics(spark, settings)
    metrics.load(parse_history(read_table(spark, data_dir, "trip_history")))
    source_df = read_table(spark, data_dir, "trips").select(VERSION_COLUMNS)
    for _ in replay.replay_deliveries(
        source_df, replay.equal_interval_boundaries(source_df, deliveries), landing_dir
    ):
        metrics.start(
            stream_parquet(spark, replay.landing_glob(landing_dir), source_df.schema)
        ).wait()
    return union_metric_tables({table: metrics.read(table) for table in METRIC_TABLES})


def stream_late_data(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    cuts: Sequence[str] = ("2025-03-07", "2025-03-15"),
) -> DataFrame:
    """Stream trips into driver metrics in several batches, dropping late data."""
    settings = _settings(spark, output_dir)
    landing_dir = settings.folder("landing")
    source_df = read_table(spark, data_dir, "trips")
    source_df = source_df.select(
        "offset_id", "arrived_at", *METRIC_INPUTS, *DRIVER_METRICS.keys
    )
    for batch_number in replay.replay_deliveries(
        source_df, [read_moment(cutoff) for cutoff in cuts], landing_dir
    ):
        trips = stream_parquet(
            spark, replay.landing_glob(landing_dir), source_df.schema
        )
        job = StreamJob(spark, settings)
        messages.add_window_metrics(job, trips, [DRIVER_METRICS]).wait()
        dropped_count = job.dropped_as_late(DRIVER_METRICS.folder)
        log_dropped_count(
            dropped_count,
            f"driver windows had closed before their rows in delivery {batch_number}.",
        )
    return read_metrics(spark, settings.output_root, DRIVER_METRICS)


def stream_segment_metrics(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Stream raw messages into arrival-time metrics, with one output directory per segment."""
    settings = _settings(spark, output_dir)
    messages.start_segment_metrics(spark, _topic(data_dir), settings).wait()
    segment_paths = {
        segment: settings.folder(messages.segment_folder(segment))
        for segment in SEGMENTS
    }
    return union_all(
        read_folder(spark, path, SEGMENT_METRICS_SCHEMA).withColumn(
            "segment", lit(segment)
        )
        for segment, path in segment_paths.items()
    )


def stream_wall_clock_segments(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    window_seconds: int = 5,
) -> DataFrame:
    """Stream segment metrics over processing-time windows.

    The job blocks until the last window closes, so `window_seconds` defaults to a short duration.
    The live job, `python -m curbflow stream clock-segments`, uses five-minute windows.
    """
    root = resolve_output_dir(spark, output_dir)
    settings = StreamSettings(
        root, output_every="1 second", window=window_seconds * SECOND
    )
    messages.start_clock_segments(spark, _topic(data_dir), settings)
    metrics = read_folder(
        spark,
        settings.folder(messages.PROCESSING_TIME_SEGMENTS),
        SEGMENT_METRICS_SCHEMA,
    )
    return metrics.select(*SEGMENT_METRICS_SCHEMA.names)


def stream_fare_tap(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write each message's passenger and price to JSON to verify that the feed reaches storage."""
    settings = _settings(spark, output_dir)
    job = messages.start_fare_tap(spark, _topic(data_dir), settings).wait()
    log_dropped_count(
        job.observed(messages.FARE_DEBUG, REJECTED),
        "messages were rejected by the tap.",
    )
    return read_folder(spark, settings.folder(messages.FARE_DEBUG), FARE_SCHEMA)


def stream_dedup_trips(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate redelivered records in the trip stream while preserving revisions."""
    settings = _settings(spark, output_dir)
    stream_df = trip_streams.without_redeliveries(
        stream_table(spark, data_dir, "trips"), settings
    )
    return _run_stream_and_read(stream_df, settings, "distinct-trips")


def stream_sliding_demand(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Stream demand per origin over a fifteen-minute window that slides every five minutes."""
    settings = _settings(spark, output_dir)
    stream_df = trip_streams.sliding_demand(
        stream_table(spark, data_dir, "trips"), settings
    )
    return _run_stream_and_read(stream_df, settings, "sliding-demand")


def stream_hourly_rollup(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Roll up five-minute route windows into hourly metrics per origin in one streaming query."""
    settings = _settings(spark, output_dir)
    stream_df = trip_streams.hourly_rollup(
        stream_table(spark, data_dir, "trips"), settings
    )
    return _run_stream_and_read(stream_df, settings, "hourly-origins")


def stream_passenger_journeys(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Sessionize the trip stream into passenger journeys based on gaps between start times."""
    settings = _settings(spark, output_dir)
    stream_df = trip_streams.passenger_journeys(
        stream_table(spark, data_dir, "trips"), settings
    )
    return _run_stream_and_read(stream_df, settings, "journeys")


def stream_surge_episodes(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Emit one record for each completed episode of sustained surge pricing at a location."""
    settings = _settings(spark, output_dir)
    stream_df = trip_streams.surge_episodes(
        stream_table(spark, data_dir, "trips"), settings
    )
    return _run_stream_and_read(stream_df, settings, "surge-episodes")


def stream_fare_check(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Alert on streaming trips that cost more than twice their route's baseline price."""
    history = read_table(spark, data_dir, "trip_history")
    stream_df = trip_streams.overcharges(
        stream_table(spark, data_dir, "trips"), history
    )
    return _run_stream_and_read(stream_df, _settings(spark, output_dir), "overcharges")


def stream_next_pickups(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Match each drop-off to the driver's next pickup at that location, if within a time limit."""
    settings = _settings(spark, output_dir)
    next_pickups.start_next_pickups(
        stream_table(spark, data_dir, "trips"), settings
    ).wait()
    return next_pickups.read_next_pickups(spark, settings)


def stream_driver_totals(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Maintain each driver's running totals and latest location across two batches of trips."""
    settings = _settings(spark, output_dir)
    landing_dir = settings.folder("landing")
    source_df = read_table(spark, data_dir, "trips").select(
        "arrived_at", *driver_totals.INPUT_COLUMNS
    )
    for _ in replay.replay_deliveries(
        source_df, replay.equal_interval_boundaries(source_df, 2), landing_dir
    ):
        trips = stream_parquet(
            spark, replay.landing_glob(landing_dir), source_df.schema
        )
        driver_totals.start_driver_totals(trips, settings).wait()
    return driver_totals.read_driver_totals(spark, settings)


def _settings(spark: SparkSession, output_dir: str | None) -> StreamSettings:
    return StreamSettings(resolve_output_dir(spark, output_dir))


def _topic(data_dir: str) -> ParquetFolderTopic:
    return ParquetFolderTopic(table_path(data_dir, "trip_messages"))


def _run_metrics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    tables: Sequence[MetricTable],
) -> dict[MetricTable, DataFrame]:
    settings = _settings(spark, output_dir)
    messages.start_trip_metrics(spark, _topic(data_dir), settings, tables).wait()
    return {table: read_metrics(spark, settings.output_root, table) for table in tables}


def _run_stream_and_read(
    stream_df: DataFrame, settings: StreamSettings, name: str
) -> DataFrame:
    """Append all available stream data to the Parquet sink `name`, then read the output back."""
    spark = stream_df.sparkSession
    StreamJob(spark, settings).append_parquet(stream_df, name).wait()
    schema = schemas.struct_of(
        **{field.name: field.dataType for field in stream_df.schema}
    )
    return spark.read.schema(schema).parquet(settings.folder(name))
