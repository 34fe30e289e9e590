"""Tests for the station stream: late corrections, restarts, replays and delivery order."""

from __future__ import annotations

import os
from datetime import UTC, datetime

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from dockmark.plans.station_etl import run_station_etl
from dockmark.queries import drops
from dockmark.queries.clock import RUN_TIME
from dockmark.sources.lake import StationLake
from dockmark.sources.tables import read_table
from dockmark.streaming.drops import follow_drop_folder, stream_drops
from tests.naive import drops as naive
from tests.odd_tables import write_table
from tests.support import (
    Tables,
    assert_same_rows,
    make_drop_line,
    collect_tuples,
    write_drops,
)


@pytest.fixture
def deliver(tmp_path):
    """Return a function that writes a drop file and sets its mtime to simulate arrival on a given day in March."""

    def write(name, day, *lines):
        write_drops(tmp_path / "drops", {name: list(lines)})
        arrival_ts = datetime(2025, 3, day, tzinfo=UTC).timestamp()
        os.utime(tmp_path / "drops" / name, (arrival_ts, arrival_ts))

    return write


@pytest.fixture
def catch_up(spark, tmp_path):
    def run(before_commit=None):
        lake = StationLake(spark, f"{tmp_path}/lake", before_commit)
        follow_drop_folder(f"{tmp_path}/drops", f"{tmp_path}/progress", lake)
        return lake

    return run


def test_late_correction_retracts_superseded_reading(deliver, catch_up):
    deliver(
        "estaciones_20250101.json",
        1,
        make_drop_line("1", 1),
        make_drop_line("1", 4, barrio="Norte"),
        make_drop_line("2", 6),
    )
    deliver("estaciones_20250102.json", 2, make_drop_line("2", 8))
    lake = catch_up()
    assert_same_rows(
        collect_tuples(lake.read_live_gold()), [("Norte", 4.0, 1), ("Centro", 7.0, 2)]
    )

    deliver(
        "ajuste_estaciones_20250101.json",
        30,
        make_drop_line("1", 1),
        make_drop_line("2", -6),
    )
    catch_up()
    assert collect_tuples(lake.read_live_gold()) == [("Centro", 5.0, 3)]
    assert lake.silver.partitions_by_age(1) == (["2025-01-02"], ["2025-01-01"])
    bronze_df = lake.read_bronze().select("slots_libres", F.day("ingest_date"))
    assert_same_rows(collect_tuples(bronze_df), [("1", 30), ("-6", 30), ("8", 2)])


def test_batch_replay_after_crash_is_idempotent(deliver, catch_up):
    def fail_before_gold_commit(layer):
        if layer == "live_gold":
            raise InterruptedError

    deliver(
        "estaciones_20250101.json", 1, make_drop_line("1", 4), make_drop_line("2", -1)
    )
    catch_up()
    deliver(
        "estaciones_20250102.json",
        2,
        make_drop_line("1", 6),
        make_drop_line("2", -2),
        make_drop_line("2", -2),
    )
    with pytest.raises(StreamingQueryException):
        catch_up(fail_before_gold_commit)
    lake = catch_up()
    assert sorted(
        collect_tuples(lake.read_stream_quarantine().select("slots_libres"))
    ) == [(-2,), (-2,), (-1,)]
    assert collect_tuples(lake.read_live_gold()) == [("Centro", 5.0, 2)]
    assert (lake.read_bronze().count(), lake.read_silver().count()) == (4, 2)


def test_batch_stream_and_audits_read_same_files_and_lines(
    spark, tmp_path, deliver, catch_up
):
    bom = "\N{BYTE ORDER MARK}"
    lines_by_file = {
        "a.json": [bom + make_drop_line("1", 1), "{broken"],
        "_x.json": [bom + make_drop_line("2", 1)],
        "_a=b.json": [make_drop_line("3", 1)],
        "copia.json/part-0001.json": [make_drop_line("4", 1)],
        "_copia.json/part-0001.json": [make_drop_line("5", 1)],
    }
    write_drops(tmp_path / "drops", lines_by_file)
    rows = [
        (name, RUN_TIME, line)
        for name, lines in lines_by_file.items()
        for line in lines
    ]
    write_table(
        tmp_path, "drop_lines", [(line_id, *row) for line_id, row in enumerate(rows)]
    )

    batch = run_station_etl(spark, f"{tmp_path}/drops", f"{tmp_path}/batch", RUN_TIME)
    for readings_df in (
        batch.lake.read_silver(),
        catch_up().read_silver(),
        drops.drop_ingest(spark, str(tmp_path)),
    ):
        assert sorted(collect_tuples(readings_df.select("id"))) == [
            ("1",),
            ("2",),
            ("3",),
        ]
    assert (
        batch.rows_read
        == drops.run_metrics(spark, str(tmp_path)).first()["total_leidos"]
        == 3
    )
    assert collect_tuples(
        drops.malformed_lines(spark, str(tmp_path)).select("line_text")
    ) == [("{broken",)]

    deliver(".late.json", 2, make_drop_line("6", -1))
    catch_up()
    assert collect_tuples(catch_up().read_stream_quarantine().select("id")) == [("6",)]


def test_micro_batch_does_not_read_unrelated_partitions(tmp_path, deliver, catch_up):
    deliver(
        "estaciones_20250101.json", 1, make_drop_line("1", 4), make_drop_line("2", -1)
    )
    catch_up()
    # Deliberately corrupt the existing part files so the batch fails if it reads any of them.
    for part_file in [
        *tmp_path.glob("lake/bronze/**/part-*"),
        *tmp_path.glob("lake/stream_quarantine/**/part-*"),
    ]:
        part_file.write_text("unreadable")
    deliver(
        "estaciones_20250102.json", 2, make_drop_line("1", 6), make_drop_line("2", -2)
    )
    lake = catch_up()
    assert collect_tuples(lake.read_live_gold()) == [("Centro", 5.0, 2)]
    assert lake.stream_quarantine.current().number == 1


def test_output_is_independent_of_delivery_order_and_batch_boundaries(
    spark, odd_dir, tmp_path
):
    archive_df = read_table(spark, odd_dir, "drop_lines")
    archive_df.repartition(3, "line_id").write.parquet(f"{tmp_path}/inbox")
    stream_df = (
        spark.readStream.schema(archive_df.schema)
        .option("maxFilesPerTrigger", 1)
        .parquet(f"{tmp_path}/inbox")
    )
    lake = StationLake(spark, f"{tmp_path}/lake")
    read_table(spark, odd_dir, "bronze_history").write.partitionBy(
        "ingest_date"
    ).parquet(lake.bronze.root)
    stream_drops(stream_df, f"{tmp_path}/progress", lake).awaitTermination()

    tables = Tables(odd_dir)
    columns = [*naive.READING_COLUMNS, "_ingest_ts", "_source_file"]
    assert lake.silver.current().number == 3
    assert_same_rows(
        collect_tuples(lake.read_bronze().select(*columns, "ingest_date")),
        naive.stream_bronze_upsert(tables),
    )
    assert_same_rows(
        collect_tuples(lake.read_silver().select(*columns)),
        naive.stream_drops_to_silver(tables),
    )
    assert_same_rows(
        collect_tuples(lake.read_live_gold()), naive.stream_gold_availability(tables)
    )
    assert lake.read_stream_quarantine().count() == sum(
        row[2] for row in naive.stream_quarantine(tables)
    )
