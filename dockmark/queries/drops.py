"""Queries over ``drop_lines`` (the drop folder archive) and ``bronze_history``.

Audit queries read the archive directly. The others restore it as a folder or replay it as a
stream, run the production job against a fresh storage root and return the persisted output.
"""

from __future__ import annotations

from contextlib import suppress
from datetime import timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, when

from dockmark.concurrency import run_concurrently
from dockmark.functions.times import timestamp_literal
from dockmark.operators.stations import audits, history, ingest
from dockmark.operators.stations.batch import open_batch
from dockmark.operators.stations.columns import (
    KEY_COLUMNS,
    LINEAGE_COLUMNS,
    PAYLOAD_COLUMNS,
    REASON_COLUMN,
)
from dockmark.operators.stations.extra_fields import (
    unpivot_extra_fields,
    pivot_extra_fields,
)
from dockmark.operators.stations.quality import clean_readings, validate
from dockmark.plans.station_etl import run_station_etl
from dockmark.queries.clock import EARLIER_RUN_TIME, RUN_TIME
from dockmark.sources.archive import replay_as_stream, restore_drop_folder
from dockmark.sources.drops import read_drop_lines, with_line_positions
from dockmark.sources.lake import StationLake
from dockmark.sources.tables import repartition_if_small, read_table
from dockmark.streaming import drops as drop_stream
from dockmark.workspace import new_work_folder

_READING_COLUMNS = (*KEY_COLUMNS, "barrio", "estado", "slots_libres")


def _read_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "drop_lines")


def _read_positioned_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_line_positions(repartition_if_small(_read_archive(spark, data_dir)))


def _parse(lines: DataFrame) -> DataFrame:
    return ingest.parse_readings(
        lines, timestamp_literal(RUN_TIME), ingest.new_batch_id(RUN_TIME)
    )


def _create_root_with_history(spark: SparkSession, data_dir: str) -> str:
    """Create a storage root and seed its bronze folder with ``bronze_history`` as plain partitioned Parquet."""
    root = new_work_folder(spark, "lake")
    bronze_history = read_table(spark, data_dir, "bronze_history").hint(
        "rebalance", "ingest_date"
    )
    bronze_history.write.partitionBy("ingest_date").parquet(
        StationLake(spark, root).bronze.root
    )
    return root


def _read_bronze(lake: StationLake) -> DataFrame:
    """Read bronze, adding the legacy ``operador`` column as null if it is missing."""
    bronze = lake.read_bronze()
    return (
        bronze
        if "operador" in bronze.columns
        else bronze.withColumn("operador", lit(None).cast("string"))
    )


def malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines skipped during ingestion, with the reason for each."""
    return ingest.malformed_lines(_read_archive(spark, data_dir)).select(
        "line_id", "source_file", "problem", "line_text"
    )


def drop_schema_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every field in the drop files with its observed JSON types."""
    return ingest.discover_schema(_read_positioned_lines(spark, data_dir))


def run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return input, retained and quarantined row counts and coverage for one run over all drop files."""
    batch_id = ingest.new_batch_id(RUN_TIME)
    readings = ingest.parse_readings(
        _read_positioned_lines(spark, data_dir), timestamp_literal(RUN_TIME), batch_id
    )
    return audits.summarise_run(validate(readings), batch_id)


def drop_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise line-level ingestion outcomes for each file in the drop folder."""
    return audits.audit_files(
        _read_positioned_lines(spark, data_dir), timestamp_literal(RUN_TIME)
    )


def drop_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the drop folder into one table of raw readings with lineage columns."""
    folder = restore_drop_folder(_read_archive(spark, data_dir))
    return _parse(read_drop_lines(spark, folder)).select(
        *PAYLOAD_COLUMNS, *LINEAGE_COLUMNS
    )


def bronze_restore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the string-typed bronze layer, restoring timestamps, dates and nulls."""
    lake = StationLake(spark, _create_root_with_history(spark, data_dir))
    return _read_bronze(lake).select(
        *PAYLOAD_COLUMNS, "operador", *LINEAGE_COLUMNS, "ingest_date"
    )


def silver_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover clean readings from the bronze history when the source files are no longer available."""
    bronze_history = history.from_text(
        history.restore_nulls(read_table(spark, data_dir, "bronze_history"))
    )
    return history.recover_clean_readings(bronze_history).select(
        *_READING_COLUMNS, "_ingest_ts", "_source_file"
    )


def bronze_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all drop files into the bronze history and return the result."""
    lake = StationLake(spark, _create_root_with_history(spark, data_dir))
    with open_batch(validate(_parse(_read_positioned_lines(spark, data_dir)))) as batch:
        lake.bronze.publish(lake.draft_bronze(batch))
    return _read_bronze(lake).select(
        *_READING_COLUMNS, "operador", "_ingest_ts", "_source_file", "ingest_date"
    )


def silver_extra_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the values stored in silver for fields that appear in only some drop files."""
    lake = StationLake(spark, new_work_folder(spark, "lake"))
    with open_batch(validate(_parse(_read_positioned_lines(spark, data_dir)))) as batch:
        if batch.valid_days:
            clean = clean_readings(batch.checked, gather_by="extraction_date")
            lake.silver.publish(
                lake.draft_silver(
                    pivot_extra_fields(clean, batch.fields), is_gathered=True
                )
            )
    return unpivot_extra_fields(lake.read_silver())


def _prepare_drop_folder_and_root(spark: SparkSession, data_dir: str) -> list[str]:
    return run_concurrently(
        spark,
        partial(restore_drop_folder, _read_archive(spark, data_dir)),
        partial(_create_root_with_history, spark, data_dir),
    )


def station_etl_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full batch job on top of the bronze history and return the gold layer."""
    folder, root = _prepare_drop_folder_and_root(spark, data_dir)
    return (
        run_station_etl(spark, folder, root, RUN_TIME)
        .lake.read_gold()
        .select("barrio", "disponibilidad_media")
    )


def availability_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch job and return the facts in its Markdown report."""
    folder = restore_drop_folder(_read_archive(spark, data_dir))
    facts = run_station_etl(
        spark, folder, new_work_folder(spark, "lake"), RUN_TIME
    ).report_facts
    if facts is None:
        return spark.createDataFrame(
            [],
            "section string, position int, label string, amount double, detail string",
        )
    return facts


def gold_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one gold snapshot per run date, after one run on the earlier date and two on the later date."""
    lines = _read_archive(spark, data_dir)
    early_lines = lines.where(col("arrived_at") < timestamp_literal(EARLIER_RUN_TIME))
    early_folder, full_folder = run_concurrently(
        spark, *(partial(restore_drop_folder, df) for df in (early_lines, lines))
    )
    root = new_work_folder(spark, "lake")
    run_station_etl(spark, early_folder, root, EARLIER_RUN_TIME)
    run_station_etl(spark, full_folder, root, RUN_TIME)
    run_station_etl(spark, full_folder, root, RUN_TIME + timedelta(hours=1))
    return (
        StationLake(spark, root)
        .read_gold()
        .select("run_date", "barrio", "disponibilidad_media")
    )


def etl_rerun_new_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts per partition after two runs, with the drop folder emptied in between."""
    lines = _read_archive(spark, data_dir)
    is_early = col("arrived_at") < timestamp_literal(EARLIER_RUN_TIME)
    folders = run_concurrently(
        spark,
        *(
            partial(restore_drop_folder, lines.where(predicate))
            for predicate in (is_early, ~is_early)
        ),
    )
    root = new_work_folder(spark, "lake")
    for folder, run_time in zip(folders, (EARLIER_RUN_TIME, RUN_TIME), strict=True):
        run_station_etl(spark, folder, root, run_time)
    return _get_partition_stats(StationLake(spark, root)).drop("station_count")


class _InjectedFailure(Exception):
    """Raised to abort a run when testing failure recovery."""


def etl_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test failure recovery: return row counts per partition after two aborted runs and a successful one.

    The first attempt fails after bronze is written but before it is published; the second does the same for silver.
    """

    def inject_failure(failing_layer: str, layer: str) -> None:
        if layer == failing_layer:
            raise _InjectedFailure(layer)

    folder, root = _prepare_drop_folder_and_root(spark, data_dir)
    for failing_layer in ("bronze", "silver"):
        with suppress(_InjectedFailure):
            run_station_etl(
                spark,
                folder,
                root,
                RUN_TIME,
                before_commit=partial(inject_failure, failing_layer),
            )
    return _get_partition_stats(run_station_etl(spark, folder, root, RUN_TIME).lake)


def _get_partition_stats(lake: StationLake) -> DataFrame:
    null_station_id = lit(None).cast("string")
    layers = [
        lake.read_bronze().select(lit("bronze"), "ingest_date", "id"),
        lake.read_silver().select(lit("silver"), "extraction_date", "id"),
        lake.read_quarantine().select(lit("quarantine"), "run_date", "id"),
        lake.read_gold().select(lit("gold"), "run_date", null_station_id),
    ]
    rows = reduce(DataFrame.union, layers).toDF("layer", "partition_date", "id")
    return rows.groupBy("layer", "partition_date").agg(
        count("*").alias("row_count"),
        when(col("layer") != "gold", count_distinct("id")).alias("station_count"),
    )


def _stream_into_lake(
    root: str, spark: SparkSession, data_dir: str, *sinks: drop_stream.Sink
) -> StationLake:
    lake = StationLake(spark, root)
    start_stream = partial(drop_stream.stream_drops, lake=lake, sinks=sinks)
    replay_as_stream(_read_archive(spark, data_dir), "line_id", start_stream)
    return lake


def stream_bronze_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert drop files into the bronze history as they arrive and return the result."""
    lake = _stream_into_lake(
        _create_root_with_history(spark, data_dir),
        spark,
        data_dir,
        drop_stream.update_bronze,
    )
    return lake.read_bronze().select(
        *_READING_COLUMNS, "_ingest_ts", "_source_file", "ingest_date"
    )


def stream_drops_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and upsert drop files into silver as they arrive and return the result."""
    sinks = drop_stream.update_quarantine, drop_stream.update_silver
    lake = _stream_into_lake(new_work_folder(spark, "lake"), spark, data_dir, *sinks)
    return lake.read_silver().select(*_READING_COLUMNS, "_ingest_ts", "_source_file")


def stream_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows rejected by the stream per ingest date and reason."""
    lake = _stream_into_lake(
        new_work_folder(spark, "lake"), spark, data_dir, drop_stream.update_quarantine
    )
    return (
        lake.read_stream_quarantine()
        .groupBy("ingest_date", REASON_COLUMN)
        .agg(
            count("*").alias("row_count"),
            count_distinct("id").alias("stations"),
            F.min("extraction_date").alias("oldest_date"),
        )
    )


def stream_gold_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean free docks per district, updated by the stream as late corrections arrive."""
    lake = _stream_into_lake(
        new_work_folder(spark, "lake"),
        spark,
        data_dir,
        drop_stream.update_silver_and_gold,
    )
    return lake.read_live_gold()
