"""Batch ETL job that loads a drop folder into bronze, quarantine, silver and gold, and writes the report."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from dockmark.concurrency import run_concurrently
from dockmark.functions.times import as_utc, timestamp_literal
from dockmark.operators.stations import report
from dockmark.operators.stations.availability import mean_by_district
from dockmark.operators.stations.batch import Batch, open_batch
from dockmark.operators.stations.extra_fields import pivot_extra_fields
from dockmark.operators.stations.ingest import (
    DATE_IN_NAME,
    new_batch_id,
    parse_readings,
)
from dockmark.operators.stations.quality import (
    Rule,
    clean_readings,
    select_rejected_readings,
    validate,
)
from dockmark.sources.drops import read_drop_lines
from dockmark.sources.lake import StationLake
from dockmark.sources.versioned import Commit, VersionedOutput
from dockmark.workspace import checkpoint

DraftWriters = dict[VersionedOutput, Callable[[], Commit]]


@dataclass(frozen=True)
class RunResult:
    """Summary of an ETL run. If no row was valid, no report is written and ``report_facts`` is None."""

    lake: StationLake
    batch_id: str
    rows_read: int
    rows_rejected: int
    report_facts: DataFrame | None


def run_station_etl(
    spark: SparkSession,
    drop_folder: str,
    storage_root: str,
    clock: datetime,
    *,
    date_pattern: str = DATE_IN_NAME,
    more_rules: Sequence[Rule] = (),
    before_commit: Callable[[str], None] | None = None,
) -> RunResult:
    """Process every drop file in ``drop_folder``, using ``clock`` as the run timestamp.

    Bronze accumulates across runs. Silver is rebuilt from the files currently in the folder,
    never from bronze. Empty input writes nothing, and input with no valid rows leaves silver, gold
    and the report unchanged. Each layer is published atomically and every step is idempotent,
    so an interrupted run can safely be restarted.

    The first capture group of ``date_pattern`` extracts the snapshot date from the file name.
    ``more_rules`` are applied after the built-in rules. See :class:`StationLake` for ``before_commit``.
    """
    lake = StationLake(spark, storage_root, before_commit)
    batch_id = new_batch_id(clock)
    readings = parse_readings(
        read_drop_lines(spark, drop_folder),
        timestamp_literal(clock),
        batch_id,
        date_pattern,
    )
    with open_batch(validate(readings, more_rules)) as batch:
        _write_reading_layers(lake, batch, clock)
    facts = (
        _write_gold_and_report(lake, batch, clock, batch_id)
        if batch.valid_days
        else None
    )
    lake.retire()
    return RunResult(lake, batch_id, batch.rows_read, batch.rows_rejected, facts)


def _write_reading_layers(lake: StationLake, batch: Batch, clock: datetime) -> None:
    writers: DraftWriters = {}
    if batch.rows_read:
        writers[lake.bronze] = lambda: lake.draft_bronze(batch)
    if batch.rows_rejected:
        rejected = pivot_extra_fields(
            select_rejected_readings(batch.checked),
            batch.fields,
            lake.quarantine.stored_schema().names,
        )
        writers[lake.quarantine] = lambda: lake.draft_quarantine(
            rejected, as_utc(clock).date(), batch.rows_rejected
        )
    if batch.valid_days:
        writers[lake.silver] = lambda: lake.draft_silver(
            pivot_extra_fields(
                clean_readings(batch.checked, gather_by="extraction_date"), batch.fields
            ),
            is_gathered=True,
        )
    _write_and_publish(lake.spark, writers)


def _write_gold_and_report(
    lake: StationLake, batch: Batch, clock: datetime, batch_id: str
) -> DataFrame:
    summary = checkpoint(report.summarise_silver(lake.read_silver()))
    facts = report.report_facts(summary, batch.rows_read, batch.rows_rejected)
    writers: DraftWriters = {
        lake.gold: lambda: lake.draft_gold(
            mean_by_district(summary), as_utc(clock).date()
        ),
        lake.report: lambda: lake.draft_report(
            report.render_markdown_lines(facts, clock, batch_id)
        ),
    }
    _write_and_publish(lake.spark, writers)
    return facts


def _write_and_publish(spark: SparkSession, writers: DraftWriters) -> None:
    """Write the layer drafts concurrently, then publish them in order once all writes have finished."""
    for layer, draft in zip(
        writers, run_concurrently(spark, *writers.values()), strict=True
    ):
        layer.publish(draft)
