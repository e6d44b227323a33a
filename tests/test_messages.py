"""Tests for message decoding and encoding. Payloads are synthetic and often deliberately malformed."""

from __future__ import annotations

import json
import random
from datetime import date

import pytest

from curbflow import schemas
from curbflow.functions.times import MINUTE
from curbflow.jobs import messages as jobs
from curbflow.plans import messages
from curbflow.sources.topics import KafkaTopic, messages_from_records
from tests.support import (
    FINITE_MEASURES,
    INF,
    NAN,
    at,
    diff_tables,
    frame,
    collect_dicts,
    run_sql,
    sample_data_dir,
    trips_frame,
    collect_sorted_tuples,
)

SEGMENT_ROW = {
    "trip_id": "T1",
    "driver_id": "D1",
    "passenger_id": None,
    "start_location_id": 7,
    "duration_min": 5,
    "distance_km": "1.5",
    "price": 9.25,
}


def raw(spark, payloads):
    rows = (
        {"offset_id": n, "arrived_at": at("12:00"), "payload": p}
        for n, p in enumerate(payloads)
    )
    return frame(spark, schemas.MESSAGE_SCHEMA, rows)


def decode_payloads(
    spark, payloads, decode=messages.decode_trips, **options
) -> list[dict]:
    return collect_dicts(decode(raw(spark, payloads), **options).orderBy("offset_id"))


def decode_field_values(spark, name: str, literals) -> list:
    """Return the field's decoded value for each JSON literal, or 'unfit' if it is invalid."""
    rows = decode_payloads(
        spark, [f'{{"{name}": {text}}}' for text in literals], require_start_time=False
    )
    return ["unfit" if row["field"] == name else row[name] for row in rows]


@pytest.mark.parametrize(
    ("name", "cases"),
    [
        (
            "driver_id",
            {
                '" d1 "': " d1 ",
                '""': "",
                "12": "12",
                "1.50": "1.50",
                "1e2": "1e2",
                "null": None,
            }
            | {'"true"': "true", '"{}"': "{}", '"\\u00e9"': "é", '"1.50"': "1.50"}
            | dict.fromkeys(["true", "{}", '["a"]'], "unfit"),
        ),
        (
            "price",
            {
                "1.5": 1.5,
                '"1.5"': 1.5,
                "-2": -2.0,
                "1e2": 100.0,
                "0.1234567891": 0.1234567891,
            }
            | dict.fromkeys(
                ["null", "NaN", '"NaN"', "-Infinity", '"inf"', "1e999"], None
            )
            | dict.fromkeys(['"12,50"', '""', '"1d"', '"0x1p3"'], "unfit")
            | dict.fromkeys(["true", '{"a": 1}', "[1]"], "unfit"),
        ),
        (
            "start_location_id",
            {
                "0": 0,
                "3.0": 3,
                '"7"': 7,
                '"7.0"': 7,
                "-2147483648": -(2**31),
                "NaN": None,
            }
            | dict.fromkeys(["3.5", '"A7"', "2147483648", "false"], "unfit"),
        ),
        (
            "start_time",
            {
                '"2025-03-03T10:00:00.123999"': at("10:00:00.123"),
                '"2025-03-03 10:00:00Z"': at("10:00"),
                '"2025-03-03T01:00:00+03:00"': at("22:00", days=-1),
                '"2025-03-03T10:00-0130"': at("11:30"),
                '"2025-03-03 10:00"': at("10:00"),
            }
            | dict.fromkeys(['"NaT"', '"2025-03-03"', '"2025-02-30T10:00:00"'], "unfit")
            | dict.fromkeys(['"10:00:00"', '"2025-03-03T10:00:00 CET"'], "unfit")
            | dict.fromkeys(['"3/3/2025 10:00"', "1741000000"], "unfit"),
        ),
    ],
)
def test_field_values(spark, name, cases):
    assert dict(zip(cases, decode_field_values(spark, name, cases))) == cases


def test_reports_first_matching_rejection_reason(spark):
    cases = {
        None: ("empty", None),
        " \t\n": ("empty", None),
        "[{}]": ("not_object", None),
        "null": ("not_object", None),
        "{'price': 1}": ("not_object", None),
        '{"price": 1} and more': ("not_object", None),
        '{"price": 1}{"price": 2}': ("not_object", None),
        '{"price": 1}, {"price": 2}': ("not_object", None),
        '{"start_time": "2025-03-03T00:00:00"},null] junk': ("not_object", None),
        '{"start_time": "2025-03-03T00:00:00"},{}]': ("not_object", None),
        '{"price": "x", "end_time": "x"}': ("unfit_field", "end_time"),
        '{"Start_time": "2025-03-03 10:00:00"}': ("no_start_time", None),
        '{"promo": {"start_time": "2025-03-03 10:00:00"}}': ("no_start_time", None),
        '{"start_time": "x", "start_time": "2025-03-03 10:00:00"}\n': (None, None),
    }
    rows = decode_payloads(spark, cases)
    assert [(row["reason"], row["field"]) for row in rows] == list(cases.values())
    assert [row["payload"] for row in rows] == [*list(cases)[:-1], None]


def test_object_detection_matches_json_loads_on_corrupted_payloads(spark):
    rng = random.Random(2)
    valid_json = json.dumps(
        {"trip_id": "T1", "promo": {"a": [1, {"b": None}]}, "price": 2.5, "x": "]}"}
    )
    payloads = [valid_json[:length] for length in range(len(valid_json) + 1)]
    for _ in range(1500):
        start = rng.randrange(len(valid_json) + 1)
        noise = "".join(rng.choices('{}[],:" 1', k=rng.randrange(3)))
        payloads.append(
            valid_json[:start] + noise + valid_json[start + rng.randrange(3) :]
        )

    def is_object(text: str) -> bool:
        try:
            return isinstance(json.loads(text), dict)
        except ValueError:
            return False

    rows = decode_payloads(spark, payloads)
    parsed = {
        p: row["reason"] not in ("empty", "not_object")
        for p, row in zip(payloads, rows)
    }
    assert parsed == {payload: is_object(payload) for payload in payloads}


def test_rejects_start_time_beyond_max_clock_lead(spark):
    payloads = [
        json.dumps({"start_time": str(at(time_str))})
        for time_str in ("12:05", "12:05:01")
    ]
    rows = decode_payloads(spark, payloads, max_clock_lead=5 * MINUTE)
    assert [row["reason"] for row in rows] == [None, "clock_ahead"]


def test_decode_segment_rows_distinguishes_missing_keys_from_nulls(spark):
    without_driver = {
        name: value for name, value in SEGMENT_ROW.items() if name != "driver_id"
    }
    payloads = [
        json.dumps(SEGMENT_ROW),
        json.dumps(SEGMENT_ROW | {"vehicle_type": None, "start_location_id": None}),
        json.dumps(
            SEGMENT_ROW
            | {"vehicle_type": " VAN", "start_location_id": "A7", "end_time": 1}
        ),
        json.dumps(SEGMENT_ROW).replace(": 7", ": 7.50"),
        json.dumps(without_driver | {"promo": {"driver_id": "D1"}}),
        *(json.dumps(SEGMENT_ROW | {"price": price}) for price in (None, NAN, True)),
    ]
    rows = decode_payloads(spark, payloads, messages.decode_segment_rows)
    assert [(row["reason"], row["vehicle_type"], row["region"]) for row in rows] == [
        (None, "car", "7"),
        (None, None, None),
        (None, " VAN", "A7"),
        (None, "car", "7.50"),
        ("missing_key", None, None),
        *[("unfit_field", None, None)] * 3,
    ]


def test_decode_fares_validates_only_price(spark):
    payloads = [
        "{}",
        '{"passenger_id": true, "price": "2", "start_time": 1}',
        '{"price": "2,5"}',
    ]
    rows = decode_payloads(spark, payloads, messages.decode_fares)
    assert [(row["status"], row["passenger_id"], row["price"]) for row in rows] == [
        ("accepted", None, None),
        ("accepted", "true", 2.0),
        ("rejected", None, None),
    ]


@pytest.mark.parametrize(
    ("job", "folder"),
    [
        (jobs.trips_decode, "decoded-trips"),
        (jobs.segment_decode, "decoded-segment-rows"),
    ],
)
def test_rejected_messages_are_quarantined_and_offsets_reconcile(
    spark, tmp_path, job, folder
):
    data_dir = sample_data_dir("sf0.01")
    accepted = collect_sorted_tuples(
        job(spark, data_dir, output_dir=str(tmp_path)), "offset_id"
    )
    rejected_df = spark.read.parquet(f"{tmp_path}/{folder}/status=rejected")
    source_rows = run_sql(data_dir, "FROM trip_messages").to_pylist()
    payloads = {row["offset_id"]: row["payload"] for row in source_rows}
    rejected = dict(collect_sorted_tuples(rejected_df, "offset_id", "payload"))
    assert rejected and rejected.items() <= payloads.items()
    assert sorted([*rejected, *(offset for (offset,) in accepted)]) == sorted(payloads)


def test_encode_produces_strict_single_line_json(spark):
    trip = {
        "driver_id": 'a"\nb',
        "start_time": at("10:00:00.000001"),
        "price": NAN,
        "distance_km": INF,
    }
    ((payload,),) = collect_sorted_tuples(
        messages.encode_trips(trips_frame(spark, [trip])), "payload"
    )
    assert "\n" not in payload
    assert json.loads(payload) == dict.fromkeys(schemas.TRIP_SCHEMA.names) | {
        "trip_id": "T0",
        "driver_id": 'a"\nb',
        "start_time": "2025-03-03T10:00:00.000001",
    }


def test_encode_decode_round_trip(spark, any_data):
    decoded_df = messages.decode_trips(
        jobs.trips_encode(spark, any_data), require_start_time=False
    )
    expected_sql = f"SELECT * EXCLUDE (arrived_at, vehicle_type) REPLACE ({FINITE_MEASURES}) FROM trips"
    assert (
        diff_tables(messages.accepted(decoded_df), run_sql(any_data, expected_sql))
        == ""
    )


def test_schema_drift_uses_last_duplicate_key_and_counts_empty_objects(spark):
    payloads = [
        '{"price": "1", "price": NaN, "a": {"b": 1, "b": 2}}',
        "{}",
        "[]",
        '{"Price": null}',
        "{}",
    ]
    day = date(2025, 3, 3)
    assert collect_sorted_tuples(
        messages.profile_schema_drift(raw(spark, payloads))
    ) == [
        (day, "Price", "null", 1, 0.25, 3, False),
        (day, "a", "object", 1, 0.25, 0, False),
        (day, "price", "number", 1, 0.25, 0, True),
    ]


def test_kafka_records_become_messages_with_unique_offsets(spark):
    rows = [(partition, 5, at("10:00"), "é".encode()) for partition in (0, 1)]
    kafka_df = spark.createDataFrame(
        rows, "partition int, offset long, timestamp timestamp, value binary"
    )
    messages_df = messages_from_records(kafka_df)
    assert messages_df.dtypes == frame(spark, schemas.MESSAGE_SCHEMA, []).dtypes
    assert collect_sorted_tuples(messages_df, "offset_id", "payload") == [
        (5, "é"),
        (2**48 + 5, "é"),
    ]


def test_kafka_topic_reads_from_earliest_offset():
    topic = KafkaTopic("broker.invalid:9092", options={"maxOffsetsPerTrigger": "1000"})
    assert topic.read_options() == {
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "subscribe": "trip_topic",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "1000",
    }
