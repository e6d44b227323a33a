"""Shared test helpers for building tables, running DuckDB reference queries and comparing results."""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from curbflow import schemas
from curbflow.sources.tables import SCHEMAS

NAN, INF = float("nan"), float("inf")
MIDNIGHT = datetime(2025, 3, 3)

# SQL select list of trip measures. NaN and infinity become null because JSON can't represent them.
FINITE_MEASURES = ", ".join(
    f"if(isfinite({field.name}), {field.name}, NULL) AS {field.name}"
    for field in schemas.TRIP_SCHEMA
    if field.dataType == schemas.DOUBLE
)


def sample_data_dir(scale: str) -> str:
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def at(time_of_day: str, days: int = 0) -> datetime:
    """A time of day such as '00:04:59.999', on the day that most tests play on."""
    return datetime.fromisoformat(f"{MIDNIGHT:%Y-%m-%d} {time_of_day}") + timedelta(
        days=days
    )


def arrow_table(schema: StructType, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with naive timestamps, like the input files. Missing fields are null."""
    return pa.Table.from_pylist(list(rows), _strip_timezones(to_arrow_schema(schema)))


def frame(
    spark: SparkSession, schema: StructType, rows: Iterable[Mapping]
) -> DataFrame:
    return spark.createDataFrame(
        arrow_table(schema, rows).cast(to_arrow_schema(schema)), schema
    )


def with_delivery_defaults(
    rows: Iterable[Mapping], first_offset: int = 0
) -> list[dict]:
    """Fill missing trip fields with sequential offsets, on-time arrival and unique trip ids."""
    return [
        {
            "offset_id": offset,
            "arrived_at": row.get("start_time") or MIDNIGHT,
            "trip_id": f"T{offset}",
            **row,
        }
        for offset, row in enumerate(rows, first_offset)
    ]


def trips_frame(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    return frame(spark, schemas.DELIVERED_TRIP_SCHEMA, with_delivery_defaults(rows))


def write_tables(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write all input tables to `data_dir` and return its path. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            arrow_table(schema, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def collect_dicts(data: DataFrame | pa.Table) -> list[dict]:
    """Collect rows as dictionaries, with timestamps as naive UTC datetimes."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    return table.cast(_strip_timezones(table.schema)).to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples. Nulls sort first."""
    rows = collect_dicts(df.select(*columns) if columns else df)
    return sorted((tuple(row.values()) for row in rows), key=_sort_key)


def utc(timestamp: datetime) -> datetime:
    return timestamp.replace(tzinfo=timezone.utc)


def run_sql(data_dir: str, sql: str, **extra_tables: pa.Table) -> pa.Table:
    """Run SQL in DuckDB against the tables in `data_dir` and any `extra_tables`."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM '{files}'")
        for name, table in extra_tables.items():
            connection.register(name, table.cast(_strip_timezones(table.schema)))
        return pa.table(connection.sql(sql))


def current_trips(data_dir: str) -> pd.DataFrame:
    """Return the latest delivery of each trip, computed without Spark."""
    trips = run_sql(data_dir, "FROM trips WHERE trip_id IS NOT NULL").to_pandas()
    return trips.sort_values(["arrived_at", "offset_id"]).drop_duplicates(
        "trip_id", keep="last"
    )


def to_pandas(df: DataFrame) -> pd.DataFrame:
    table = df.toArrow()
    return table.cast(_strip_timezones(table.schema)).to_pandas()


def diff_tables(actual: DataFrame | pa.Table, expected: DataFrame | pa.Table) -> str:
    """Describe how two tables differ, ignoring row order and float rounding. Return "" if equal."""
    tables = [
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    ]
    if tables[0].column_names != tables[1].column_names:
        return f"columns {tables[0].column_names} instead of {tables[1].column_names}"
    actual_rows, expected_rows = (
        sorted((tuple(row.values()) for row in collect_dicts(table)), key=_sort_key)
        for table in tables
    )
    mismatches = [
        (a, b)
        for a, b in zip(actual_rows, expected_rows)
        if not all(map(_values_equal, a, b))
    ]
    if len(actual_rows) == len(expected_rows) and not mismatches:
        return ""
    return f"{len(actual_rows)} rows, {len(expected_rows)} expected; first (found, expected): {mismatches[:1]}"


def _strip_timezones(schema: pa.Schema) -> pa.Schema:
    return pa.schema(
        (
            field.name,
            pa.timestamp("us") if pa.types.is_timestamp(field.type) else field.type,
        )
        for field in schema
    )


def _values_equal(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


def _sort_key(row: Sequence) -> list[tuple]:
    def value_sort_key(value: object) -> tuple:
        if isinstance(value, float):
            return (2,) if math.isnan(value) else (1, round(value, 6))
        return (0,) if value is None else (1, value)

    return [value_sort_key(value) for value in row]
