"""Storage layers of the station pipeline, under a single root path."""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import array, collect_set, lit
from pyspark.sql.types import StringType, StructField, StructType

from dockmark.operators.relational import split_by_keys
from dockmark.operators.stations import history
from dockmark.operators.stations.batch import Batch
from dockmark.operators.stations.columns import (
    KEY_COLUMNS,
    POSITION_COLUMN,
    STANDARD_COLUMNS,
)
from dockmark.operators.stations.extra_fields import pivot_extra_fields
from dockmark.operators.stations.quality import select_raw_readings
from dockmark.sources import files
from dockmark.sources.batch_log import BatchLog
from dockmark.sources.versioned import (
    Commit,
    VersionedFolder,
    VersionedTable,
    create_empty_df,
)

REPORT_NAME = "reporte.md"

# Above this many output partitions, range-partitioning to write fewer files is worth the sampling cost.
_PARTITION_COUNT_THRESHOLD = 3

# Above this row count, range-partitioning always pays off because rows from the same day compress well together.
_FEW_ROWS = 500_000

# Quarantine output up to this many rows (about 20 MB of JSON) stays uncompressed for easy inspection.
_PLAIN_QUARANTINE_ROWS = 50_000

# Schemas of the empty DataFrames returned for layers that have never been written.
_LINEAGE_SCHEMA = (
    "extraction_date date, _ingest_ts timestamp, _source_file string, _batch_id string"
)
_EMPTY_SILVER_SCHEMA = (
    f"id string, barrio string, estado string, slots_libres bigint, {_LINEAGE_SCHEMA}"
)
_EMPTY_QUARANTINE_SCHEMA = (
    f"id string, barrio string, estado string, slots_libres double, {_LINEAGE_SCHEMA}, ingest_date date, "
    "_quarantine_reason string, _raw_slots_libres string"
)
_EMPTY_GOLD_SCHEMA = "barrio string, disponibilidad_media double, station_days bigint"


class StationLake:
    """Storage for bronze (raw history), quarantine (rejected rows), silver (clean rows), gold (means) and the report.

    The ``draft_`` methods stage a layer's next version, which the layer's ``publish`` then commits.
    ``before_commit`` is called between the two with the layer name, and may raise to abort the run.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        before_commit: Callable[[str], None] | None = None,
    ):
        root = root.rstrip("/")

        def make_hook(layer: str) -> Callable[[], None] | None:
            return before_commit and partial(before_commit, layer)

        def open_table(
            layer: str, partition_by: str | None = None, file_format: str = "parquet"
        ) -> VersionedTable:
            return VersionedTable(
                spark, f"{root}/{layer}", partition_by, file_format, make_hook(layer)
            )

        self.spark = spark
        self.bronze = open_table("bronze", "ingest_date")
        self.quarantine = open_table("quarantine", "run_date", "json")
        self.silver = open_table("silver", "extraction_date")
        self.gold = open_table("gold", "run_date")
        self.report = VersionedFolder(spark, f"{root}/report", make_hook("report"))
        self.stream_quarantine = BatchLog(spark, f"{root}/stream_quarantine")
        self.daily_totals = open_table("daily_totals")
        self.live_gold = open_table("live_gold")

    def read_bronze(self) -> DataFrame:
        """Read the history with its types restored. Return no rows if it is missing; raise if it is unreadable.

        Until the first merge, plain Parquet partitioned by ``ingest_date`` in the bronze folder
        is treated as the history, so a legacy layer written by pandas can be migrated in place.
        """
        if self.bronze.exists():
            return history.from_text(self.bronze.read())
        if not self._has_plain_history():
            return history.from_text(
                create_empty_df(self.spark, _build_string_schema(STANDARD_COLUMNS))
            )
        root = files.escape_glob(self.bronze.root)
        cols = self.spark.read.option("mergeSchema", True).parquet(root).columns
        return history.from_text(
            history.restore_nulls(
                self.spark.read.schema(_build_string_schema(cols)).parquet(root)
            )
        )

    def _has_plain_history(self) -> bool:
        return bool(files.find(self.spark, self.bronze.root, "[^_.]*"))

    def draft_bronze(self, batch: Batch, keep_positions: bool = False) -> Commit:
        """Stage an upsert of all readings in ``batch`` into the history.

        Only partitions that contain one of the batch's days or receive new rows are rewritten. The first
        merge rewrites all partitions, because a legacy history may contain duplicate keys. Streams can
        receive one file across several micro-batches, so they need ``keep_positions`` to break later ties.
        """
        partitions = {
            *map(str, batch.ingest_days),
            *self._bronze_partitions_with(batch.days),
        }
        if self.bronze.exists():
            current_df = history.from_text(self.bronze.read(partitions))
            (target_df, unmatched_df), is_legacy = (
                split_by_keys(current_df, batch.checked, KEY_COLUMNS, batch.rows_read),
                False,
            )
        else:
            target_df = self.read_bronze()
            is_legacy = self._has_plain_history()
            unmatched_df = target_df.limit(0)
        incoming_df = pivot_extra_fields(
            select_raw_readings(batch.checked), batch.fields, target_df.columns
        )
        # Each snapshot day spans few partitions, so a task that merges a range of days writes few files.
        cluster_by_date = (
            is_legacy
            or len(partitions) > _PARTITION_COUNT_THRESHOLD
            or batch.rows_read > _FEW_ROWS
        )
        merged_df = history.merge_history(
            target_df, incoming_df, "extraction_date" if cluster_by_date else None
        )
        df = merged_df.unionByName(unmatched_df, allowMissingColumns=True)
        return self._draft_bronze_partitions(
            history.to_text(df if keep_positions else df.drop(POSITION_COLUMN)),
            partitions,
        )

    def _bronze_days(self) -> list[list[str | None]]:
        """Return the history's distinct ``[partition, snapshot day]`` pairs, cached in the commit to avoid a scan."""
        commit = self.bronze.current()
        if "days" in commit.properties or not commit.number:
            return commit.properties.get("days", [])
        return self.bronze.read().agg(_collect_partition_dates()).first()[0]

    def _bronze_partitions_with(self, days: Collection[date]) -> set[str | None]:
        target_days = set(map(str, days))
        return {
            partition for partition, day in self._bronze_days() if day in target_days
        }

    def _draft_bronze_partitions(
        self, df: DataFrame, partitions: set[str | None]
    ) -> Commit:
        unchanged_pairs = [
            pair for pair in self._bronze_days() if pair[0] not in partitions
        ]
        observation = Observation()
        draft = self.bronze.draft_partitions(
            df.observe(observation, _collect_partition_dates().alias("days")),
            partitions,
        )
        return replace(
            draft,
            properties=draft.properties
            | {"days": unchanged_pairs + observation.get["days"]},
        )

    def retire(self) -> None:
        """Move superseded data out of all layers; see :meth:`VersionedOutput.retire`.

        Migrated legacy history is moved too, so reading the bronze folder directly can't return its stale rows.
        """
        bronze = self.bronze
        if bronze.exists() and (
            legacy_names := files.find(self.spark, bronze.root, "[^_.]*")
        ):
            archive_folder = f"{bronze.retired_folder()}/adopted"
            files.move_all(
                self.spark,
                {
                    f"{bronze.root}/{name}": f"{archive_folder}/{name}"
                    for name in legacy_names
                },
            )
        for layer in (
            bronze,
            self.quarantine,
            self.silver,
            self.gold,
            self.report,
            self.daily_totals,
            self.live_gold,
        ):
            layer.retire()

    def draft_quarantine(
        self, rejected_df: DataFrame, run_date: date, row_count: int | None = None
    ) -> Commit:
        """Stage the rejected rows for ``run_date``, overwriting those from an earlier run on the same day.

        Every JSON line repeats the column names and lineage, so large outputs are stored as ``.json.gz``.
        Pass ``row_count`` if known to avoid an extra count job.
        """
        compression = (
            "gzip"
            if (row_count or rejected_df.count()) > _PLAIN_QUARANTINE_ROWS
            else None
        )
        quarantine_df = rejected_df.withColumn("run_date", lit(run_date))
        return self.quarantine.draft_partitions(quarantine_df, compression=compression)

    def draft_silver(self, clean_df: DataFrame, is_gathered: bool = False) -> Commit:
        """Stage a full overwrite of the silver layer.

        Set ``is_gathered`` to skip the shuffle if the rows are already clustered by ``extraction_date``.
        """
        df = clean_df.drop("ingest_date")
        return self.silver.draft(df if is_gathered else self.silver.gathered(df))

    def draft_gold(self, means_df: DataFrame, run_date: date) -> Commit:
        """Stage an overwrite of the gold partition for ``run_date``, leaving other partitions unchanged."""
        return self.gold.draft_partitions(
            means_df.withColumn("run_date", lit(run_date)), also_clear=[run_date]
        )

    def draft_report(self, lines_df: DataFrame) -> Commit:
        """Stage ``lines_df`` as a single report file."""
        draft = self.report.draft()
        folder = self.report.path(draft)
        lines_df.coalesce(1).sortWithinPartitions("section", "position").select(
            "line"
        ).write.text(folder)
        files.rename_single_part_file(self.spark, folder, REPORT_NAME)
        return draft

    def report_path(self) -> str:
        """Return the path of the current report."""
        return f"{self.report.path()}/{REPORT_NAME}"

    def read_quarantine(self) -> DataFrame:
        """Read the rows rejected by batch runs, with their ``run_date``."""
        return self._read(self.quarantine, f"{_EMPTY_QUARANTINE_SCHEMA}, run_date date")

    def read_stream_quarantine(self) -> DataFrame:
        """Read the rows rejected by the streaming job."""
        log = self.stream_quarantine
        return (
            log.read()
            if log.exists()
            else create_empty_df(
                self.spark, StructType.fromDDL(_EMPTY_QUARANTINE_SCHEMA)
            )
        )

    def read_silver(self, days: Collection[date] | None = None) -> DataFrame:
        """Read the clean readings, optionally filtered to the given snapshot days."""
        return self._read(self.silver, _EMPTY_SILVER_SCHEMA, days)

    def read_gold(self) -> DataFrame:
        """Read the district means for every ``run_date``."""
        return self._read(self.gold, f"{_EMPTY_GOLD_SCHEMA}, run_date date")

    def read_live_gold(self) -> DataFrame:
        """Read the district means maintained by the streaming job."""
        return self._read(self.live_gold, _EMPTY_GOLD_SCHEMA)

    def _read(
        self,
        layer: VersionedTable,
        empty_schema: str,
        partitions: Collection[date] | None = None,
    ) -> DataFrame:
        return (
            layer.read(partitions)
            if layer.exists()
            else create_empty_df(self.spark, StructType.fromDDL(empty_schema))
        )


def _collect_partition_dates() -> Column:
    return collect_set(array("ingest_date", "extraction_date"))


def _build_string_schema(col_names: Collection[str]) -> StructType:
    return StructType([StructField(name, StringType()) for name in col_names])
