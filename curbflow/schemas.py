"""Explicit schema definitions. The library never infers a schema from data."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE, TIME = DoubleType(), TimestampType()


def struct_of(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def _concat_schemas(*schemas: StructType) -> StructType:
    return StructType([field for schema in schemas for field in schema])


TRIP_SCHEMA = struct_of(
    trip_id=TEXT,
    driver_id=TEXT,
    passenger_id=TEXT,
    start_time=TIME,
    end_time=TIME,
    start_location_id=INT,
    end_location_id=INT,
    distance_km=DOUBLE,
    duration_min=DOUBLE,
    price=DOUBLE,
    surge_multiplier=DOUBLE,
)
TRIP_WITH_VEHICLE_SCHEMA = _concat_schemas(TRIP_SCHEMA, struct_of(vehicle_type=TEXT))
ROUTE_KEYS = ("start_location_id", "end_location_id")
DEFAULT_VEHICLE = "car"

DELIVERY_SCHEMA = struct_of(offset_id=LONG, arrived_at=TIME)
DELIVERED_TRIP_SCHEMA = _concat_schemas(DELIVERY_SCHEMA, TRIP_WITH_VEHICLE_SCHEMA)
MESSAGE_SCHEMA = _concat_schemas(DELIVERY_SCHEMA, struct_of(payload=TEXT))
HISTORY_EXPORT_SCHEMA = struct_of(
    **{field.name: field.dataType for field in TRIP_SCHEMA} | {"start_time": TEXT}
)
METRIC_LINE_SCHEMA = struct_of(
    object_key=TEXT, line_no=LONG, modified_at=TIME, line=TEXT
)
LOOKUP_REQUEST_SCHEMA = struct_of(
    request_id=LONG,
    requested_at=TIME,
    endpoint=TEXT,
    entity_id=TEXT,
    start_location_id=INT,
    end_location_id=INT,
    range_start=TEXT,
    range_end=TEXT,
)
LOCATION_SCHEMA = struct_of(
    location_id=LONG, location_name=TEXT, district=TEXT, x_km=DOUBLE, y_km=DOUBLE
)

# The union of the fields of all metric tables.
METRIC_FIELDS_SCHEMA = struct_of(
    driver_id=TEXT,
    passenger_id=TEXT,
    start_location_id=INT,
    end_location_id=INT,
    trip_count=LONG,
    avg_duration=DOUBLE,
    avg_distance=DOUBLE,
    total_distance=DOUBLE,
    total_revenue=DOUBLE,
    total_spent=DOUBLE,
    window_start=TIME,
    window_end=TIME,
)


@dataclass(frozen=True)
class MetricTable:
    """The grouping keys and measures that define a five-minute metric table."""

    name: str
    keys: tuple[str, ...]
    measures: tuple[str, ...]

    @property
    def folder(self) -> str:
        return f"{self.name}-metrics-5min"

    @property
    def columns(self) -> list[str]:
        return [*self.keys, "trip_count", *self.measures, "window_start", "window_end"]

    @property
    def schema(self) -> StructType:
        return StructType([METRIC_FIELDS_SCHEMA[name] for name in self.columns])


DRIVER_METRICS = MetricTable(
    "driver", ("driver_id",), ("avg_duration", "total_distance", "total_revenue")
)
PASSENGER_METRICS = MetricTable(
    "passenger", ("passenger_id",), ("avg_duration", "total_distance", "total_spent")
)
ROUTE_METRICS = MetricTable("location", ROUTE_KEYS, ("avg_distance", "total_revenue"))
METRIC_TABLES = (DRIVER_METRICS, PASSENGER_METRICS, ROUTE_METRICS)
