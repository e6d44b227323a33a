"""Decode, encode and profile JSON trip messages.

Every decoder takes a batch or streaming DataFrame with a `payload` column and returns one row per
message. Invalid messages never fail a job: they keep their payload and get `status` 'rejected', a
`reason` and, where applicable, the invalid `field`. Accepted messages have typed columns instead.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_trunc,
    lit,
    posexplode_outer,
    struct,
    to_date,
    to_json,
    when,
)
from pyspark.sql.types import DataType, StructType

from curbflow import schemas
from curbflow.functions import json_fields as js
from curbflow.functions.amounts import finite, is_finite
from curbflow.functions.times import micros_between, parse_instant
from curbflow.operators.frames import join_on
from curbflow.session import materialize

STATUS = "status"
ACCEPTED = "accepted"
REJECTED = "rejected"

SEGMENT_IDS = ("trip_id", "driver_id", "passenger_id")
SEGMENT_MEASURES = ("duration_min", "distance_km", "price")
FARE_SCHEMA = schemas.struct_of(passenger_id=schemas.TEXT, price=schemas.DOUBLE)

_REJECTION_COLUMNS = ("reason", "field", "payload")
_MESSAGE_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
    "ignoreNullFields": "false",
}


@dataclass(frozen=True)
class FieldReader:
    """JSON field parser: `read` returns null for invalid values and `finish` casts valid ones."""

    read: Callable[[str, str], Column]
    finish: Callable[[Column], Column] = lambda value: value


def _make_integer_reader(bits: int, data_type: DataType) -> FieldReader:
    def read_integer(json_column: str, name: str) -> Column:
        value = js.number(js.field(name))
        return when(js.is_integer_or_non_finite(value, bits), value)

    return FieldReader(read_integer, lambda value: finite(value).try_cast(data_type))


FIELD_READERS: Mapping[DataType, FieldReader] = {
    schemas.TEXT: FieldReader(js.identifier),
    schemas.INT: _make_integer_reader(32, schemas.INT),
    schemas.LONG: _make_integer_reader(64, schemas.LONG),
    schemas.DOUBLE: FieldReader(
        lambda json_column, name: js.number(js.field(name)), finite
    ),
    schemas.TIME: FieldReader(lambda json_column, name: parse_instant(js.field(name))),
}


def decode_trips(
    messages: DataFrame,
    *,
    require_start_time: bool = True,
    max_clock_lead: int | None = None,
) -> DataFrame:
    """Decode messages using the trip schema, truncating timestamps to milliseconds.

    Missing and null fields decode to null, and extra fields are ignored. Trips without a start
    time are rejected by default because the metric jobs can't assign them to a window. If
    `max_clock_lead` is set, trips that start more than that many microseconds after `arrived_at`
    are also rejected.
    """
    parsed = _read_fields(messages, schemas.TRIP_SCHEMA, FIELD_READERS)
    errors = [
        _first_error(
            "unfit_field",
            {name: _has_invalid_value(name) for name in schemas.TRIP_SCHEMA.names},
        )
    ]
    if require_start_time:
        errors.append(_fault("no_start_time", col("start_time").isNull()))
    if max_clock_lead is not None:
        clock_lead = micros_between(
            "arrived_at", date_trunc("millisecond", "start_time")
        )
        errors.append(_fault("clock_ahead", clock_lead > max_clock_lead, "start_time"))
    values = _cast_fields(schemas.TRIP_SCHEMA, FIELD_READERS)
    for name in ("start_time", "end_time"):
        values[name] = date_trunc("millisecond", values[name])
    return _validate_messages(messages, parsed, values, errors)


def decode_fares(messages: DataFrame) -> DataFrame:
    """Decode only the passenger ID and price. Only the price is validated."""
    readers = {**FIELD_READERS, schemas.TEXT: FieldReader(js.as_written)}
    error = _first_error("unfit_field", {"price": _has_invalid_value("price")})
    parsed = _read_fields(messages, FARE_SCHEMA, readers)
    return _validate_messages(
        messages, parsed, _cast_fields(FARE_SCHEMA, readers), [error]
    )


def decode_segment_rows(messages: DataFrame) -> DataFrame:
    """Decode the fields required by the segment metrics.

    The three IDs and the start location must be present but may be null, and the three measures
    must be finite numbers. `region` is the raw start location value. `vehicle_type`
    defaults to a car when the key is missing, but not when its value is null.
    """
    required_keys = (*SEGMENT_IDS, "start_location_id")
    parsed = js.with_text_fields(
        messages, "payload", [*required_keys, *SEGMENT_MEASURES, "vehicle_type"]
    ).withColumns({name: js.number(js.field(name)) for name in SEGMENT_MEASURES})
    vehicle_type = js.as_written("payload", "vehicle_type")
    values = {
        **{name: js.as_written("payload", name) for name in SEGMENT_IDS},
        **{name: col(name) for name in SEGMENT_MEASURES},
        "vehicle_type": when(
            js.has_key("payload", "vehicle_type"), vehicle_type
        ).otherwise(schemas.DEFAULT_VEHICLE),
        "region": js.as_written("payload", "start_location_id"),
    }
    invalid_measures = {
        name: ~is_finite(name).eqNullSafe(True) for name in SEGMENT_MEASURES
    }
    errors = [
        _first_error(
            "missing_key",
            {name: ~js.has_key("payload", name) for name in required_keys},
        ),
        _first_error("unfit_field", invalid_measures),
    ]
    return _validate_messages(messages, parsed, values, errors)


def accepted(decoded: DataFrame) -> DataFrame:
    return decoded.filter(col(STATUS) == ACCEPTED).drop(STATUS, *_REJECTION_COLUMNS)


def rejected(decoded: DataFrame) -> DataFrame:
    return decoded.filter(col(STATUS) == REJECTED).select(
        "offset_id", *_REJECTION_COLUMNS
    )


def parse_json_fields(
    df: DataFrame,
    json_column: str,
    schema: StructType,
    readers: Mapping[DataType, FieldReader],
) -> DataFrame:
    """Parse `json_column` into typed columns and flag JSON objects with `is_object`.

    Invalid field values become null.
    """
    parsed = js.with_text_fields(df, json_column, schema.names)
    field_exprs = {
        f.name: readers[f.dataType].read(json_column, f.name) for f in schema
    }
    typed = parsed.withColumns(field_exprs).withColumns(_cast_fields(schema, readers))
    return typed.withColumn("is_object", col(js.FIELDS).isNotNull()).drop(js.FIELDS)


def encode_trips(trips: DataFrame) -> DataFrame:
    """Serialize each trip to `payload` as a line of strict JSON. Non-finite numbers become null."""
    fields = [
        finite(f.name).alias(f.name) if f.dataType == schemas.DOUBLE else col(f.name)
        for f in schemas.TRIP_SCHEMA
    ]
    return trips.withColumn("payload", to_json(struct(*fields), _MESSAGE_JSON_OPTIONS))


def profile_schema_drift(messages: DataFrame) -> DataFrame:
    """Count messages by arrival date, top-level field and JSON type."""
    field_map = col(js.FIELDS).try_cast("map<string, variant>")
    entries = (
        js.with_variant_fields(messages, "payload")
        .select(
            "offset_id",
            to_date("arrived_at").alias("arrival_date"),
            field_map.alias("entries"),
        )
        .filter(col("entries").isNotNull())
        .select("*", posexplode_outer("entries").alias("position", "field", "value"))
    )
    # Count each object once via its first entry (a null placeholder row for an empty object).
    profile = entries.groupBy(
        "arrival_date", "field", js.json_type(col("value")).alias("json_type")
    ).agg(
        count("*").alias("message_count"),
        F.min("offset_id").alias("first_offset"),
        count_if(coalesce("position", lit(0)) == 0).alias("objects"),
    )
    profile = materialize(profile)
    daily_totals = profile.groupBy("arrival_date").agg(
        F.sum("objects").alias("objects")
    )
    field_stats = profile.filter(col("field").isNotNull()).drop("objects")
    return join_on(field_stats, daily_totals, ["arrival_date"], "inner").select(
        "arrival_date",
        "field",
        "json_type",
        "message_count",
        (col("message_count") / col("objects")).alias("share"),
        "first_offset",
        col("field").isin(schemas.TRIP_WITH_VEHICLE_SCHEMA.names).alias("declared"),
    )


def _read_fields(
    messages: DataFrame, schema: StructType, readers: Mapping[DataType, FieldReader]
) -> DataFrame:
    field_exprs = {f.name: readers[f.dataType].read("payload", f.name) for f in schema}
    return js.with_text_fields(messages, "payload", schema.names).withColumns(
        field_exprs
    )


def _cast_fields(
    schema: StructType, readers: Mapping[DataType, FieldReader]
) -> dict[str, Column]:
    return {f.name: readers[f.dataType].finish(col(f.name)) for f in schema}


def _has_invalid_value(name: str) -> Column:
    return js.field(name).isNotNull() & col(name).isNull()


def _fault(reason: str, condition: Column, field: str | None = None) -> Column:
    field_column = lit(field).cast("string").alias("field")
    return when(condition, struct(lit(reason).alias("reason"), field_column))


def _first_error(reason: str, conditions: Mapping[str, Column]) -> Column:
    return coalesce(
        *(_fault(reason, condition, name) for name, condition in conditions.items())
    )


def _validate_messages(
    messages: DataFrame,
    parsed: DataFrame,
    values: Mapping[str, Column],
    errors: Sequence[Column],
) -> DataFrame:
    """Build the common decoder output, reporting the first validation error for each message."""
    is_non_object = col(js.FIELDS).isNull()
    is_blank = coalesce("payload", lit("")).rlike(r"(?U)\A\s*\z")
    error = coalesce(
        _fault("empty", is_non_object & is_blank),
        _fault("not_object", is_non_object),
        *errors,
    )
    is_valid = col("_fault").isNull()
    return parsed.withColumn("_fault", error).select(
        *(name for name in messages.columns if name != "payload"),
        *(when(is_valid, value).alias(name) for name, value in values.items()),
        "_fault.reason",
        "_fault.field",
        when(~is_valid, col("payload")).alias("payload"),
        when(is_valid, ACCEPTED).otherwise(REJECTED).alias(STATUS),
    )
