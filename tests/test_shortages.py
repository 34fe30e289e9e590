"""Tests for stockouts and outages on synthetic observations, and for the outage stream with late data and failures."""

from __future__ import annotations

from datetime import UTC, date, datetime, timedelta

import pytest
from pyspark.sql.functions import col, day, zeroifnull

from dockmark.operators.stations import shortages
from dockmark.operators.stations.quality import (
    select_rejected_readings,
    select_valid_readings,
    validate,
)
from dockmark.sources.keyed import KeyedTable
from dockmark.sources.tables import SCHEMAS, read_table
from dockmark.streaming.outages import OutageWatch
from tests.support import assert_same_rows, collect_tuples


def timestamp_at_hour(hour: int) -> datetime:
    return datetime(2024, 10, 29, tzinfo=UTC) + timedelta(hours=hour)


@pytest.fixture
def register(spark):
    return spark.createDataFrame(
        [(1, "Centro", 10), (2, "Centro", 0)], SCHEMAS["station_register"]
    )


@pytest.fixture
def observed(spark):
    def make_observations(*rows):
        values = [
            (seq, 1, timestamp_at_hour(hour), "libre", str(free_slots))
            for seq, hour, free_slots in rows
        ]
        return spark.createDataFrame(values, SCHEMAS["station_observations"])

    return make_observations


def test_stockout_requires_prior_state_with_bikes_regardless_of_time_gap(
    register, observed
):
    valid_df = select_valid_readings(
        validate(
            observed((1, 8, 10), (2, 23, 4), (3, 56, 12), (4, 81, 10), (5, 81, -1))
        )
    )
    stockouts_df = shortages.count_stockouts_by_hour(
        shortages.derive_station_states(valid_df, register)
    )
    expected = [
        (8, 2, 2, 1, 1, 1.0, 1),
        (9, 1, 1, 0, 0, 1.0, 2),
        (23, 1, 0, 0, 0, 0.0, 3),
    ]
    assert_same_rows(collect_tuples(stockouts_df.drop("barrio")), expected)


def test_counts_stockouts_by_weekday(spark, register):
    monday = date(2024, 11, 4)
    readings = [
        ("1", 0, 10),
        ("1", 4, 3),
        ("1", 7, 10),
        ("1", 11, 10),
        ("1", 14, 9),
        ("01", 4, 10),
        ("2", 4, 10),
    ]
    rows = [
        (station_id, monday + timedelta(days=day_offset), free_slots)
        for station_id, day_offset, free_slots in readings
    ]
    clean_df = spark.createDataFrame(rows, ["id", "extraction_date", "slots_libres"])
    stockouts_df = shortages.count_stockouts_by_weekday(clean_df, register)
    assert_same_rows(
        collect_tuples(stockouts_df),
        [("Centro", 1, 3, 2, 1, 1, 2 / 3, 1), ("Centro", 5, 2, 1, 0, 0, 0.5, 2)],
    )


def test_late_rows_split_merge_and_retract_outages(
    spark, tmp_path, register, observed, monkeypatch
):
    def apply_and_collect_outages(*rows):
        watch.apply(observed(*rows), f"batch{rows[0][0]}")
        return sorted(
            collect_tuples(
                watch.outages().select("started_at", "ended_at", "observations")
            )
        )

    def fail_on_outage_update(table, *args, original_update=KeyedTable.update):
        if "started_at" in table.keys:
            raise InterruptedError
        original_update(table, *args)

    watch = OutageWatch(spark, str(tmp_path), register)
    assert apply_and_collect_outages((1, 22, "x")) == []
    assert apply_and_collect_outages(
        (2, 22, 10), (3, 26, 10), (4, 75, 10), (5, 80, 0)
    ) == [
        (timestamp_at_hour(22), timestamp_at_hour(80), 3),
        (timestamp_at_hour(80), None, 1),
    ]
    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(KeyedTable, "update", fail_on_outage_update)
        apply_and_collect_outages((6, 30, 5), (7, 80, 5), (8, 90, -1))
    assert apply_and_collect_outages((6, 30, 5), (7, 80, 5), (8, 90, -1)) == [
        (timestamp_at_hour(22), timestamp_at_hour(30), 2),
        (timestamp_at_hour(75), timestamp_at_hour(80), 1),
    ]
    assert apply_and_collect_outages((9, 30, 10), (0, 80, 10)) == [
        (timestamp_at_hour(22), timestamp_at_hour(80), 4)
    ]
    rejected_df = watch.quarantine.read().select("seq", "_quarantine_reason")
    assert_same_rows(
        collect_tuples(rejected_df), [(1, "slots_no_numerico"), (8, "slots_negativo")]
    )


def test_outages_are_independent_of_arrival_order_and_batch_boundaries(
    spark, odd_dir, tmp_path
):
    observations_df, register_df = (
        read_table(spark, odd_dir, name)
        for name in ("station_observations", "station_register")
    )
    watch = OutageWatch(spark, str(tmp_path), register_df)
    for batch_index in (3, 1, 2, 0):
        arrival_day = zeroifnull(day("observed_at")) + (col("seq") % 9 == 0).cast("int")
        watch.apply(
            observations_df.where(arrival_day % 4 == batch_index), f"batch{batch_index}"
        )
    validated_df = validate(observations_df)
    expected_df = shortages.find_outages(
        shortages.derive_station_states(
            select_valid_readings(validated_df), register_df
        )
    )
    assert_same_rows(collect_tuples(watch.outages()), collect_tuples(expected_df))
    assert (
        watch.quarantine.read().count()
        == select_rejected_readings(validated_df).count()
    )
