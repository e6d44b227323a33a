"""Tests for incremental settlement and passenger erasure on edge-case text. All ids are synthetic."""

from __future__ import annotations

from datetime import date, timedelta
from itertools import pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    format_string,
    lit,
    regexp_replace,
)

from curbflow.batch.erasure import SEARCH_COLUMNS
from curbflow.batch.settlement import close_days, open_settlement_table
from curbflow.jobs.accounts import driver_settlement, passenger_erasure
from curbflow.jobs.expected import expected_sql
from curbflow.operators.mentions import PATTERN_COLUMN, IdMatcher
from curbflow.sources.tables import read_table
from tests.support import (
    at,
    with_delivery_defaults,
    diff_tables,
    run_sql,
    sample_data_dir,
    trips_frame,
    collect_sorted_tuples,
    utc,
    write_tables,
)


def test_incremental_settlement_matches_full_run(spark, tmp_path):
    data_dir = sample_data_dir("sf0.001")
    for step, predicate in enumerate(["< 6", "BETWEEN 6 AND 11", "> 11"]):
        trips = run_sql(
            data_dir, f"FROM trips WHERE day(arrived_at) {predicate}"
        ).to_pylist()
        batch_dir = write_tables(tmp_path / f"part{step}", trips=trips)
        result_df = driver_settlement(spark, batch_dir, output_dir=str(tmp_path))
    assert (
        diff_tables(result_df, run_sql(data_dir, expected_sql("driver_settlement")))
        == ""
    )


def versions(*rows: tuple) -> list[dict]:
    return with_delivery_defaults(
        dict(zip(["trip_id", "driver_id", "price", "arrived_at"], row)) for row in rows
    )


def test_settlement_is_independent_of_run_schedule(spark, awkward_data, tmp_path):
    trips = read_table(spark, awkward_data, "trips")
    ledger = open_settlement_table(spark, str(tmp_path), 3)
    run_times = [
        at("00:00"),
        at("23:10"),
        at("23:40"),
        at("00:20", 1),
        at("23:30", 7),
        at("12:00", 30),
    ]
    for since, now in pairwise(run_times):
        batch_df = trips.filter(
            (col("arrived_at") >= utc(since)) & (col("arrived_at") < utc(now))
        )
        close_days(batch_df, ledger, ended=now.date() - timedelta(days=1))
        assert ledger.read().filter(col("settlement_date") >= now.date()).isEmpty()
    assert (
        diff_tables(
            ledger.read(), run_sql(awkward_data, expected_sql("driver_settlement"))
        )
        == ""
    )


def test_late_deliveries_are_deferred_to_next_date_without_closing_extra_dates(
    spark, tmp_path
):
    trips = versions(
        ("T1", "D1", 10.0, at("09:00")),
        ("T1", "D2", 12.5, at("18:00")),
        ("T2", "D2", 1.0, at("19:00")),
        ("T3", "D3", 2.0, at("08:00", 1)),
    )
    ledger = open_settlement_table(spark, str(tmp_path))
    runs = [
        close_days(trips_frame(spark, trips[:count]), ledger) for count in range(1, 5)
    ]
    assert [run.waiting for run in runs] == [0, 1, 2, 0]
    assert collect_sorted_tuples(ledger.read()) == [
        (date(2025, 3, 3), "D1", 1, 10.0, 0.0, 10.0),
        (date(2025, 3, 4), "D1", 0, 0.0, -10.0, 0.0),
        (date(2025, 3, 4), "D2", 1, 1.0, 12.5, 13.5),
        (date(2025, 3, 4), "D3", 1, 2.0, 0.0, 2.0),
    ]


def test_stale_version_causes_no_adjustment_and_old_settlements_are_not_read(
    spark, tmp_path
):
    trips = versions(
        *(("T1", "D1", float(hour), at(f"{hour}:00")) for hour in (18, 12, 20))
    )
    ledger = open_settlement_table(spark, str(tmp_path))
    future_date = date(2030, 1, 1)
    close_days(trips_frame(spark, trips[:1]), ledger, future_date)
    for path in tmp_path.glob("increments/0*/*.parquet"):
        path.write_text("damaged on purpose")
    close_days(trips_frame(spark, trips[1:2]), ledger, future_date)
    assert collect_sorted_tuples(ledger.newest()) == [
        (date(2025, 3, 4), "D1", 0, 0.0, 0.0, 18.0)
    ]
    assert close_days(trips_frame(spark, trips[2:]), ledger, future_date).waiting == 1


@pytest.mark.parametrize("others", [0, 1_000_000])
def test_matches_only_whole_ids_regardless_of_list_size(spark, others):
    long_id = "Q-" * 2500 if others else "Q-Q"
    edge_case_ids = [
        "a.b",
        "a",
        "É1",
        "P42",
        "p42",
        "P4",
        "P99998",
        "%",
        "\\E(",
        "x y",
        "Ö東",
        long_id,
    ]
    synthetic_ids = spark.range(others).select(
        format_string("rider-%d-%x", "id", F.hash("id"))
    )
    matcher = IdMatcher(
        spark.range(1).select(explode(lit(edge_case_ids))).union(synthetic_ids)
    )
    text = f"p42_P421 xP42 éP4,P99998 A.B a-b aXb É1 é1 5% % \\e( X Y {long_id.lower()} rider-7"
    texts_df = spark.createDataFrame(
        [(x,) for x in (text, "%", "Ö東", "ö東", None)], "text string"
    )
    pattern_df = matcher.with_pattern(texts_df.union(synthetic_ids.limit(1)), "text")
    masked_df = pattern_df.select(
        coalesce(regexp_replace("text", col(PATTERN_COLUMN), "#"), "text")
    )
    assert set(collect_sorted_tuples(masked_df)) == {
        (x,)
        for x in (
            "#_P421 xP42 é#,# # #-b aXb # é1 5% # # # # rider-7",
            "#",
            "ö東",
            None,
        )
    }


def test_join_based_erasure_with_large_id_file_matches_reference(
    spark, small_pieces, awkward_data, tmp_path
):
    ids = ["P00001", "p00042", "P03415", "", *(f"X{number}" for number in range(500))]
    (tmp_path / "ids.txt").write_text("\n".join(ids))
    result_df = passenger_erasure(
        spark, awkward_data, ids_path=str(tmp_path / "ids.txt")
    )
    assert (
        diff_tables(result_df, run_sql(awkward_data, expected_sql("passenger_erasure")))
        == ""
    )


@pytest.mark.parametrize("id_", ["erased", "", None])
def test_erasure_rejects_invalid_ids(spark, awkward_data, id_):
    with pytest.raises(ValueError):
        passenger_erasure(spark, awkward_data, passenger_ids=[id_])


def test_erasure_modifies_only_reported_rows(spark, awkward_data, tmp_path):
    changes_df = passenger_erasure(spark, awkward_data, output_dir=str(tmp_path))
    for name, columns in SEARCH_COLUMNS.items():
        before, after = (
            spark.read.parquet(f"{data_dir}/{name}.parquet")
            for data_dir in (awkward_data, tmp_path / "erased")
        )
        reported_df = changes_df.filter(col("source_table") == name)
        assert collect_sorted_tuples(
            after.exceptAll(before), columns.text
        ) == collect_sorted_tuples(reported_df, "new_text")
        assert diff_tables(after.drop(columns.text), before.drop(columns.text)) == ""
    assert passenger_erasure(spark, awkward_data, passenger_ids=[]).isEmpty()
