"""Integration tests for the station batch ETL: written outputs, preserved data and failure recovery.

The stations and malformed lines are synthetic test data.
"""

from __future__ import annotations

import gzip
import json
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pandas as pd
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, count_distinct, when

from dockmark.functions.times import timestamp_literal
from dockmark.operators.stations.extra_fields import unpivot_extra_fields
from dockmark.operators.stations.ingest import parse_readings
from dockmark.operators.stations.quality import (
    SLOTS_NUMBER_COLUMN,
    Rule,
    check_range,
    clean_readings,
    validate,
)
from dockmark.plans.station_etl import run_station_etl
from dockmark.sources.archive import restore_drop_folder
from dockmark.sources.drops import PARTS_SUFFIX, read_drop_lines
from dockmark.sources.lake import StationLake
from dockmark.sources.versioned import VersionedTable
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    make_drop_line,
    collect_tuples,
    write_drops,
)

RUN_TIME = datetime(2025, 3, 5, 1, 30, tzinfo=UTC)
NEXT_DAY_RUN_TIME = RUN_TIME + timedelta(days=1)
FIRST = "estaciones_20250301.json"
SECOND = "estaciones_20250302.json"


@pytest.fixture
def run(spark, tmp_path_factory, tmp_path):
    """Return a function that writes drop files to a new folder and runs the ETL, reusing the same storage root."""

    def run_etl(drops, run_time=RUN_TIME, **options):
        drop_dir = write_drops(tmp_path_factory.mktemp("drops"), drops)
        return run_station_etl(spark, drop_dir, str(tmp_path), run_time, **options)

    return run_etl


def collect_sorted_rows(df, *columns):
    return sorted(collect_tuples(df.select(*columns)), key=repr)


def test_run_writes_all_layers_and_report(run, tmp_path):
    result = run(
        {
            FIRST: [
                make_drop_line("1", 4),
                make_drop_line("1", 6),
                make_drop_line("2", 9, barrio="A|B", estado="ocupado"),
                "{broken",
                make_drop_line("2", -1),
            ],
            SECOND: [make_drop_line("1", "3.7"), make_drop_line("3", 5, barrio=None)],
        }
    )
    assert (result.rows_read, result.rows_rejected) == (6, 1)
    bronze_rows = collect_sorted_rows(result.lake.read_bronze(), "id", "slots_libres")
    assert bronze_rows == [("1", "3.7"), ("1", "6"), ("2", "-1"), ("3", "5")]
    assert collect_sorted_rows(result.lake.read_silver(), "id", "slots_libres") == [
        ("1", 3),
        ("1", 6),
        ("2", 9),
        ("3", 5),
    ]
    assert {dtype for _, dtype in result.lake.bronze.read().dtypes} == {"string"}
    assert {
        partition_dir.name for partition_dir in tmp_path.glob("*/_versions/*/*=*")
    } == {
        "ingest_date=2025-03-05",
        "run_date=2025-03-05",
        "extraction_date=2025-03-01",
        "extraction_date=2025-03-02",
    }
    assert Path(result.lake.report_path()).read_text(encoding="utf-8").splitlines() == [
        "# Reporte de Disponibilidad de Estaciones",
        "- **Fecha de generación:** 2025-03-05 01:30:00",
        f"- **ID de Ejecución (Batch ID):** {result.batch_id}",
        "---",
        "## 1. Resumen de la Ejecución",
        "| Métrica | Valor |",
        "|---|---|",
        "| Total Registros Leídos | 6 |",
        "| Registros Válidos | 4 |",
        "| Registros en Cuarentena | 1 |",
        "---",
        "## 2. Contexto de los Datos",
        f"- **Fuentes de Datos:** {FIRST}, {SECOND}",
        "- **Periodo Analizado:** De 2025-03-01 a 2025-03-02",
        "---",
        "## 3. Análisis de Disponibilidad",
        "### 3.1. Disponibilidad Media de Slots por Barrio",
        "| Barrio | Disponibilidad Media |",
        "|:---|---:|",
        "| A\\|B | 9.00 |",
        "| Centro | 4.50 |",
        "### 3.2. Conteo de Estaciones por Estado",
        "| Estado | Nº Estaciones |",
        "|:---|---:|",
        "| libre | 3 |",
        "| ocupado | 1 |",
    ]


def test_quarantine_files_have_iso_dates_and_explicit_nulls(run, tmp_path):
    run({FIRST: [make_drop_line(None, "NaN", estado="")]})
    (rejected,) = [
        json.loads(part.read_text())
        for part in tmp_path.glob("quarantine/_versions/*/*/part-*")
    ]
    assert datetime.fromisoformat(rejected["_ingest_ts"]) == RUN_TIME
    assert rejected["extraction_date"] == "2025-03-01"
    assert (rejected["id"], rejected["estado"], rejected["slots_libres"]) == (
        None,
        "",
        None,
    )
    assert rejected["_raw_slots_libres"] == "NaN"
    assert rejected["_quarantine_reason"] == "estado_invalido;slots_no_numerico"


@pytest.mark.parametrize(
    "drops", [{}, {FIRST: ["", "[1]"], "notes.txt": [make_drop_line("1", 1)]}]
)
def test_run_without_rows_writes_nothing(run, tmp_path, drops):
    assert run(drops).rows_read == 0
    assert not list(tmp_path.iterdir())


def test_supports_custom_date_pattern_and_validation_rules(run):
    rules = [
        check_range(
            "slots_excesivos",
            "slots_libres",
            col(SLOTS_NUMBER_COLUMN),
            float("-inf"),
            50,
        ),
        Rule("id_vacio", "id", col("id") != ""),
    ]
    drops = {
        "norte-20250227.json": [
            make_drop_line("1", 4),
            make_drop_line("2", 51),
            make_drop_line(None, -1),
            make_drop_line("", 2),
        ]
    }
    lake = run(drops, date_pattern=r"-(\d{8})", more_rules=rules).lake
    assert collect_sorted_rows(lake.read_silver(), "id", "extraction_date") == [
        ("1", date(2025, 2, 27))
    ]
    reasons = collect_sorted_rows(lake.read_quarantine(), "_quarantine_reason")
    assert reasons == [
        ("id_vacio",),
        ("slots_excesivos",),
        ("slots_negativo;id_vacio",),
    ]


def test_missing_drop_folder_reads_as_empty(spark, tmp_path):
    assert read_drop_lines(spark, str(tmp_path / "missing")).count() == 0


def test_later_runs_upsert_bronze_overwrite_silver_and_preserve_other_partitions(
    run, tmp_path
):
    lake = run({FIRST: [make_drop_line("1", 4), make_drop_line("2", -4)]}).lake
    first_partition = lake.bronze.current().folders
    run(
        {
            SECOND: [
                make_drop_line("1", 1),
                make_drop_line("5", -1),
                make_drop_line("6", -1),
            ]
        },
        NEXT_DAY_RUN_TIME,
    )
    run(
        {SECOND: [make_drop_line("1", 8, bateria=90), make_drop_line("7", -7)]},
        NEXT_DAY_RUN_TIME + timedelta(hours=1),
    )

    assert collect_sorted_rows(
        lake.read_bronze().where("id = 1"), "slots_libres", "bateria"
    ) == [("4", None), ("8", "90")]
    assert len(list(tmp_path.glob("silver/_versions/*"))) == 1
    assert set(first_partition) < set(lake.bronze.current().folders)
    assert collect_sorted_rows(
        lake.read_silver(), "extraction_date", "slots_libres"
    ) == [(date(2025, 3, 2), 8)]
    assert collect_sorted_rows(
        lake.read_gold(), "run_date", "disponibilidad_media"
    ) == [(RUN_TIME.date(), 4), (NEXT_DAY_RUN_TIME.date(), 8)]
    assert collect_sorted_rows(lake.read_quarantine(), "run_date", "id") == [
        (RUN_TIME.date(), "2"),
        (NEXT_DAY_RUN_TIME.date(), "7"),
    ]


def test_run_without_valid_rows_updates_only_bronze_and_quarantine(run):
    lake = run({FIRST: [make_drop_line("1", 4)]}).lake
    report_path = lake.report_path()
    assert not lake.quarantine.exists()
    assert (
        run({FIRST: [make_drop_line("1", -4)]}, NEXT_DAY_RUN_TIME).report_facts is None
    )
    assert collect_sorted_rows(lake.read_bronze(), "slots_libres", "ingest_date") == [
        ("-4", NEXT_DAY_RUN_TIME.date())
    ]
    assert collect_sorted_rows(lake.read_silver(), "slots_libres") == [(4,)]
    assert (
        lake.read_gold().count(),
        lake.read_quarantine().count(),
        lake.report_path(),
    ) == (1, 1, report_path)


def test_interrupted_run_leaves_layers_readable_and_can_be_retried(run):
    def fail_before_silver_commit(layer):
        if layer == "silver":
            raise InterruptedError

    lake = run({FIRST: [make_drop_line("1", 4)]}).lake
    drops = {SECOND: [make_drop_line("1", 6), make_drop_line("2", -1)]}
    with pytest.raises(InterruptedError):
        run(drops, NEXT_DAY_RUN_TIME, before_commit=fail_before_silver_commit)
    assert collect_sorted_rows(lake.read_silver(), "slots_libres") == [(4,)]
    assert (lake.read_quarantine().count(), lake.read_gold().count()) == (1, 1)
    run(drops, NEXT_DAY_RUN_TIME)
    assert collect_sorted_rows(lake.read_silver(), "slots_libres") == [(6,)]
    assert (
        lake.read_bronze().count(),
        lake.read_quarantine().count(),
        lake.read_gold().count(),
    ) == (3, 1, 2)


def test_migrates_bronze_history_written_by_pandas(run, tmp_path):
    row = {
        "id": "9",
        "barrio": "None",
        "estado": "libre",
        "slots_libres": "nan",
        "extraction_date": "2025-02-01",
    }
    row |= {
        "_ingest_ts": "2025-02-02 06:00:00+00:00",
        "_source_file": "old",
        "_batch_id": "b",
    }
    row |= {"ingest_date": "2025-02-02"}
    pd.DataFrame([row, row]).to_parquet(
        tmp_path / "bronze", partition_cols=["ingest_date"]
    )
    lake = run({FIRST: [make_drop_line("1", "nan")]}).lake
    assert collect_sorted_rows(lake.read_bronze(), "id", "barrio", "slots_libres") == [
        ("1", "Centro", "nan"),
        ("9", None, None),
    ]
    assert not list(tmp_path.glob("bronze/ingest_date=*"))
    assert len(pd.read_parquet(tmp_path / "bronze.retired" / "adopted")) == 2
    assert sum(len(pd.read_parquet(path)) for path in lake.bronze.current_paths()) == 2


def test_unreadable_history_fails_the_run(spark, run, tmp_path):
    write_drops(
        tmp_path / "bronze" / "ingest_date=2025-02-02",
        {"part-0.parquet": ["not parquet"]},
    )
    with pytest.raises((Py4JJavaError, PySparkException), match="(?i)parquet"):
        run({FIRST: [make_drop_line("1", 4)]})
    lake = StationLake(spark, str(tmp_path))
    assert not lake.bronze.exists() and not lake.silver.exists()


def test_deduplication_keeps_last_line_across_input_partitions(
    spark, tmp_path, set_options
):
    set_options({"spark.sql.files.maxPartitionBytes": "4096"})
    drop_dir = write_drops(
        tmp_path / "odd [name] 100%",
        {FIRST: [make_drop_line(str(i % 3), i) for i in range(900)]},
    )
    lines_df = read_drop_lines(spark, drop_dir)
    assert lines_df.rdd.getNumPartitions() > 10
    clean_df = clean_readings(
        validate(parse_readings(lines_df, timestamp_literal(RUN_TIME), "batch"))
    )
    assert collect_sorted_rows(clean_df, "id", "slots_libres") == [
        ("0", 897),
        ("1", 898),
        ("2", 899),
    ]


@pytest.mark.parametrize("split_bytes", [1, 7, 1000])
def test_hidden_drop_file_is_fully_read_across_splits(
    spark, tmp_path, monkeypatch, split_bytes
):
    monkeypatch.setattr("dockmark.sources.drops._BYTES_PER_SPLIT", split_bytes)
    lines = ["", "añ🚲", "", "", "x" * 30, "123456", "last"]
    lines_df = read_drop_lines(
        spark, write_drops(tmp_path, {"_retries.json": lines, "_empty.json": []})
    )
    assert collect_tuples(lines_df.orderBy("_position").select("line_text")) == [
        (line,) for line in lines
    ]


def test_large_archived_drop_is_restored_as_ordered_part_files(spark):
    source_file = (
        when(col("id") == 0, "../escape.json")
        .when(col("id") == 1, SECOND)
        .otherwise(FIRST)
    )
    archive_df = spark.range(2000).select(
        col("id").alias("line_id"), source_file.alias("source_file")
    )
    drop_dir = restore_drop_folder(
        archive_df.withColumn("line_text", col("line_id").cast("string")).repartition(3)
    )
    local_dir = Path(drop_dir.removeprefix("file:"))
    assert len(list((local_dir / f"{FIRST}{PARTS_SUFFIX}").glob("part-*"))) > 1
    assert (local_dir / SECOND).read_text() == "1\n"
    assert not (local_dir.parent / "escape.json").exists()
    restored_df = (
        read_drop_lines(spark, drop_dir)
        .where(col("source_file") == FIRST)
        .orderBy("_position")
    )
    assert collect_tuples(restored_df.select("line_text")) == [
        (str(line_id),) for line_id in range(2, 2000)
    ]


def test_every_extra_field_gets_a_column(run):
    extra_fields = {f"key{i}": i for i in range(600)}
    lake = run(
        {
            FIRST: [
                make_drop_line("1", 1, **extra_fields),
                make_drop_line("2", 1, operador="ACME"),
            ]
        }
    ).lake
    assert {*extra_fields, "operador"} <= set(lake.read_silver().columns)
    assert collect_sorted_rows(lake.read_bronze(), "id", "operador", "key599") == [
        ("1", None, "599"),
        ("2", "ACME", None),
    ]


def test_quarantine_stays_readable_when_field_name_changes_case(run):
    run({FIRST: [make_drop_line("1", -1, nota="small")]})
    lake = run(
        {SECOND: [make_drop_line("2", -1, Nota="large")]}, NEXT_DAY_RUN_TIME
    ).lake
    extra_fields_df = unpivot_extra_fields(lake.read_quarantine()).drop(
        "extraction_date"
    )
    assert_same_rows(
        collect_tuples(extra_fields_df),
        [("1", "nota", "small"), ("2", "Nota", "large")],
    )


def test_bronze_and_silver_writes_each_shuffle_once(run, monkeypatch):
    for day in range(4):
        run(
            {FIRST: [make_drop_line(str(day), "x")]}, RUN_TIME - timedelta(days=4 - day)
        )
    original_write = VersionedTable._write
    shuffle_counts = {}

    def count_shuffles(table, df, *args):
        shuffle_counts[Path(table.root).name] = get_executed_plan(df).count(
            "- Exchange "
        )
        return original_write(table, df, *args)

    monkeypatch.setattr(VersionedTable, "_write", count_shuffles)
    lake = run(
        {
            FIRST: [make_drop_line("0", 1), make_drop_line("0", 2)],
            SECOND: [make_drop_line("0", 3)],
        }
    ).lake
    assert (shuffle_counts["bronze"], shuffle_counts["silver"]) == (1, 1)
    assert collect_sorted_rows(lake.read_silver(), "slots_libres") == [(2,), (3,)]
    assert collect_sorted_rows(lake.read_bronze(), "slots_libres") == [
        ("2",),
        ("3",),
        ("x",),
        ("x",),
        ("x",),
    ]


def test_readings_are_not_sorted_before_shuffle(run, monkeypatch):
    original_write, plans = VersionedTable._write, {}

    def record_plan(table, df, *args):
        plans[Path(table.root).name] = get_executed_plan(df)
        return original_write(table, df, *args)

    monkeypatch.setattr(VersionedTable, "_write", record_plan)
    monkeypatch.setattr("dockmark.sources.lake._FEW_ROWS", 0)
    lake = run(
        {
            FIRST: [
                make_drop_line(None, 1),
                make_drop_line(None, 2, barrio=None),
                make_drop_line("1", 3),
                make_drop_line("1", 3),
                make_drop_line("1", -1),
            ]
        }
    ).lake
    for layer in ("bronze", "silver"):
        _, pre_shuffle_plan = plans[layer].split("- Exchange ")
        assert "Sort " not in pre_shuffle_plan
    assert collect_sorted_rows(lake.read_bronze(), "id", "slots_libres") == [
        ("1", "-1"),
        (None, "2"),
    ]
    assert collect_sorted_rows(lake.read_silver(), "id", "slots_libres") == [
        ("1", 3),
        (None, 2),
    ]


def test_large_quarantine_partition_is_compressed_and_readable_with_uncompressed_partitions(
    run, tmp_path
):
    lines = [
        make_drop_line(str(station_id), "x", barrio=None)
        for station_id in range(60_000)
    ]
    run({FIRST: lines[:1]})
    lake = run({FIRST: lines}, NEXT_DAY_RUN_TIME).lake
    parts = list(
        tmp_path.glob(
            f"quarantine/_versions/*/run_date={NEXT_DAY_RUN_TIME.date()}/part-*"
        )
    )
    assert sum(part.stat().st_size for part in parts) < sum(map(len, lines)) / 4
    rejected = [
        json.loads(line)
        for part in parts
        for line in gzip.decompress(part.read_bytes()).splitlines()
    ]
    assert {(row["barrio"], row["extraction_date"]) for row in rejected} == {
        (None, "2025-03-01")
    }
    counts_by_date = collect_tuples(
        lake.read_quarantine().groupBy("run_date").agg(count_distinct("id"))
    )
    assert_same_rows(
        counts_by_date, [(RUN_TIME.date(), 1), (NEXT_DAY_RUN_TIME.date(), 60_000)]
    )
