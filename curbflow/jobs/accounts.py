"""Driver revenue settlement and passenger ID erasure jobs."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from curbflow.batch import erasure, settlement
from curbflow.losses import log_dropped_count
from curbflow.session import configure, resolve_output_dir
from curbflow.sources.tables import read_table, table_path


def driver_settlement(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    end_date: str | None = None,
) -> DataFrame:
    """Settle each day's driver revenue once and post later fare revisions as adjustments.

    `end_date` is the last date for which all records have arrived. It defaults to yesterday.
    """
    table = settlement.open_settlement_table(
        spark, f"{resolve_output_dir(spark, output_dir)}/settlements"
    )
    trips = read_table(spark, data_dir, "trips")
    last_date = end_date and date.fromisoformat(end_date)
    unsettled = settlement.close_days(trips, table, last_date)
    log_dropped_count(
        unsettled.unidentified, "deliveries without a trip id weren't settled."
    )
    log_dropped_count(unsettled.waiting, "deliveries wait for the next close.")
    return table.read()


def passenger_erasure(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    passenger_ids: Sequence[str] | DataFrame = ("P00001", "P00042", "P03415"),
    ids_path: str | None = None,
) -> DataFrame:
    """Rewrite all tables with the given passenger IDs erased and list the affected rows.

    Pass large ID lists as a single-column DataFrame, or as text files under `ids_path` with one ID
    per line.
    """
    reader, ids = configure(spark).read, passenger_ids
    if ids_path:
        ids = spark.read.text(ids_path).filter("value != ''")
    elif not isinstance(ids, DataFrame):
        id_array = pa.array([ids] if isinstance(ids, str) else ids, pa.string())
        ids = spark.createDataFrame(pa.table({"id": id_array}))
    # Read with the stored schema to preserve columns that the library doesn't define.
    tables = {
        name: reader.parquet(table_path(data_dir, name))
        for name in erasure.SEARCH_COLUMNS
    }
    return erasure.erase_ids(
        tables, ids, f"{resolve_output_dir(spark, output_dir)}/erased"
    )
