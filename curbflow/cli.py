"""The command line: run a job or a stream, publish, audit, compact, or look up metrics."""

from __future__ import annotations

import argparse
import json
import logging
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.functions import struct, to_json

from curbflow.batch import history, upkeep
from curbflow.functions.times import LATENESS, SECOND
from curbflow.jobs import all_jobs
from curbflow.losses import log_dropped_count
from curbflow.plans.lookups import Lookup, NotFoundError, parse_time_bound
from curbflow.session import STARTUP_SETTINGS, configure
from curbflow.sources.metric_folders import LINE_OPTIONS
from curbflow.sources.tables import read_table
from curbflow.sources.topics import KafkaTopic, ParquetFolderTopic, TextFolderTopic
from curbflow.store.live import MetricStore
from curbflow.streaming import ledger, messages, topic_audit
from curbflow.streaming.compaction import wait_and_compact
from curbflow.streaming.runtime import StreamSettings

STREAMS = {
    "trip-metrics": messages.start_trip_metrics,
    "accounted-metrics": ledger.start_accounted_metrics,
    "segment-metrics": messages.start_segment_metrics,
    "clock-segments": messages.start_clock_segments,
    "fare-tap": messages.start_fare_tap,
}
NOT_FOUND = DISAGREES = 1


def main(argv: Sequence[str] | None = None) -> int:
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("curbflow").setLevel(logging.INFO)
    try:
        return args.command(args) or 0
    except NotFoundError as exc:
        print(exc, file=sys.stderr)
        return NOT_FOUND
    except ValueError as exc:
        parser.error(str(exc))


def _spark() -> SparkSession:
    builder = SparkSession.builder.appName("curbflow").config(map=STARTUP_SETTINGS)
    return configure(builder.getOrCreate())


def _cmd_list(_: argparse.Namespace) -> None:
    for name, job in sorted(all_jobs().items()):
        print(f"{name:28} {job.__doc__.splitlines()[0]}")


def _cmd_run(chosen: argparse.Namespace) -> None:
    jobs = all_jobs()
    if chosen.job not in jobs:
        raise ValueError(
            f"There is no job named {chosen.job!r}. See the command 'list'."
        )
    result = jobs[chosen.job](_spark(), chosen.data_dir, **dict(chosen.set))
    if chosen.save:
        result.write.parquet(chosen.save)
    else:
        result.show(truncate=40)


def _cmd_stream(chosen: argparse.Namespace) -> None:
    max_lead_seconds = chosen.max_clock_lead
    settings = StreamSettings(
        output_root=chosen.output_root,
        checkpoint_root=chosen.checkpoints,
        live=chosen.live,
        lateness=chosen.lateness * SECOND,
        max_clock_lead=None if max_lead_seconds is None else max_lead_seconds * SECOND,
        state_partitions=chosen.state_partitions,
        decoded_retention=chosen.decoded_retention,
        max_files_per_batch=chosen.max_files_per_batch,
    )
    with STREAMS[chosen.job](
        _spark(), _topic_from_args(chosen, chosen.max_topic_files), settings
    ) as job:
        if chosen.compact_every is None:
            job.wait()
        else:
            wait_and_compact(job, chosen.compact_every)


def _cmd_publish(chosen: argparse.Namespace) -> None:
    raw_history = read_table(_spark(), chosen.data_dir, "trip_history")
    start = parse_time_bound(chosen.start)
    end = parse_time_bound(chosen.end)
    result = history.publish(
        raw_history, _topic_from_args(chosen), start, end, chosen.label
    )
    log_dropped_count(
        result.left_out, "history rows without a readable start time weren't published."
    )


def _cmd_audit(chosen: argparse.Namespace) -> int:
    settings = StreamSettings(chosen.output_root, lateness=chosen.lateness * SECOND)
    windows = topic_audit.audit_topic(_spark(), TextFolderTopic(chosen.text), settings)
    return (
        DISAGREES
        if _print_lines(windows.filter(topic_audit.has_count_mismatch()))
        else 0
    )


def _cmd_lookup(chosen: argparse.Namespace) -> None:
    if chosen.kind == "route":
        lookup = Lookup.of_route(
            chosen.origin, chosen.destination, chosen.start, chosen.end
        )
    else:
        build_lookup = (
            Lookup.of_driver if chosen.kind == "driver" else Lookup.of_passenger
        )
        lookup = build_lookup(chosen.id, chosen.start, chosen.end)
    run_lookup = lookup.latest_in_store if chosen.latest else lookup.in_store
    _print_lines(
        run_lookup(MetricStore.of_folders(_spark(), chosen.root), must_match=True)
    )


def _cmd_compact(chosen: argparse.Namespace) -> None:
    file_count = upkeep.compact_store(MetricStore.of_folders(_spark(), chosen.root))
    print(f"{file_count} new files were compacted.")


def _print_lines(df: DataFrame) -> int:
    lines = df.select(to_json(struct("*"), LINE_OPTIONS))
    count = 0
    for count, (line,) in enumerate(lines.toLocalIterator(), start=1):
        print(line)
    return count


def _topic_from_args(
    chosen: argparse.Namespace, max_files: int | None = None
) -> KafkaTopic | TextFolderTopic | ParquetFolderTopic:
    if chosen.kafka:
        return KafkaTopic(chosen.kafka, chosen.topic)
    if chosen.text:
        return TextFolderTopic(chosen.text, max_files)
    return ParquetFolderTopic(chosen.parquet, max_files)


def _parse_option(text: str) -> tuple[str, object]:
    """Parse NAME=VALUE, decoding the value as JSON and falling back to the raw string."""
    name, _, value = text.partition("=")
    try:
        return name, json.loads(value)
    except ValueError:
        return name, value


def _add_topic_arguments(parser: argparse.ArgumentParser, *, readable: bool) -> None:
    topic_group = parser.add_mutually_exclusive_group(required=True)
    topic_group.add_argument(
        "--kafka", metavar="SERVERS", help="Kafka bootstrap servers"
    )
    topic_group.add_argument(
        "--text", metavar="FOLDER", help="text files with one message per line"
    )
    if readable:
        topic_group.add_argument(
            "--parquet", metavar="PATH", help="a Parquet capture of the topic"
        )
    parser.add_argument("--topic", default=KafkaTopic.topic, help="the Kafka topic")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="curbflow", description=__doc__)
    commands = parser.add_subparsers(required=True)

    commands.add_parser("list", help="list the jobs").set_defaults(command=_cmd_list)

    run = commands.add_parser("run", help="run one job over a data folder")
    run.add_argument("job")
    run.add_argument("data_dir")
    run.add_argument(
        "--set", type=_parse_option, action="append", default=[], metavar="NAME=VALUE"
    )
    run.add_argument(
        "--save", metavar="PATH", help="write the result to a new Parquet folder"
    )
    run.set_defaults(command=_cmd_run)

    stream = commands.add_parser(
        "stream", help="turn trip messages into metric folders"
    )
    stream.add_argument("job", choices=STREAMS)
    stream.add_argument("output_root")
    _add_topic_arguments(stream, readable=True)
    stream.add_argument(
        "--live", action="store_true", help="keep running after catching up"
    )
    stream.add_argument("--checkpoints", metavar="FOLDER")
    stream.add_argument(
        "--lateness", type=int, default=LATENESS // SECOND, metavar="SECONDS"
    )
    stream.add_argument("--max-clock-lead", type=int, metavar="SECONDS")
    stream.add_argument("--state-partitions", type=int, metavar="COUNT")
    stream.add_argument("--decoded-retention", metavar="AGE", help="such as 7d")
    stream.add_argument("--max-files-per-batch", type=int, metavar="COUNT")
    stream.add_argument(
        "--max-topic-files", type=int, metavar="COUNT", help="to decode at once"
    )
    stream.add_argument("--compact-every", type=float, metavar="SECONDS")
    stream.set_defaults(command=_cmd_stream)

    publish = commands.add_parser("publish", help="append the trip history to a topic")
    publish.add_argument("data_dir")
    _add_topic_arguments(publish, readable=False)
    publish.add_argument("--start", help="only trips that start at or after this time")
    publish.add_argument("--end", help="only trips that start before this time")
    publish.add_argument(
        "--label", default="", help="a new one sends the same messages again"
    )
    publish.set_defaults(command=_cmd_publish)

    audit = commands.add_parser(
        "audit", help="print windows where metrics and topic disagree"
    )
    audit.add_argument("output_root")
    audit.add_argument(
        "--text", required=True, metavar="FOLDER", help="the topic's folder"
    )
    audit.add_argument(
        "--lateness", type=int, default=LATENESS // SECOND, metavar="SECONDS"
    )
    audit.set_defaults(command=_cmd_audit)

    compact = commands.add_parser(
        "compact", help="compact new metric files, for faster lookups"
    )
    compact.add_argument("root", help="the folder that holds the metric folders")
    compact.set_defaults(command=_cmd_compact)

    lookup = commands.add_parser("lookup", help="print stored metrics as JSON lines")
    lookup.add_argument("root", help="the folder that holds the metric folders")
    lookup.set_defaults(command=_cmd_lookup)
    lookup_subparsers = lookup.add_subparsers(dest="kind", required=True)
    for name in ("driver", "passenger", "route"):
        subparser = lookup_subparsers.add_parser(name)
        if name == "route":
            subparser.add_argument("--origin", type=int)
            subparser.add_argument("--destination", type=int)
        else:
            subparser.add_argument("id")
        subparser.add_argument(
            "--start", help="windows that start at or after this time"
        )
        subparser.add_argument("--end", help="windows that end at or before this time")
        subparser.add_argument(
            "--latest", action="store_true", help="only each window's last version"
        )
    return parser
