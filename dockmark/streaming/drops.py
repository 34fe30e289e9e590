"""Streaming station pipeline that merges file drops into the lake layers as they arrive.

Corrections can arrive arbitrarily late, so there is no watermark and the tables themselves
hold the state. Each sink is idempotent on batch replay and rewrites only the affected
partitions. Within those, only rows whose key appears in the batch are shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from dockmark.concurrency import run_concurrently
from dockmark.operators.relational import split_by_keys
from dockmark.operators.stations.availability import (
    mean_by_district,
    aggregate_slot_totals,
)
from dockmark.operators.stations.batch import Batch, open_batch
from dockmark.operators.stations.columns import KEY_COLUMNS
from dockmark.operators.stations.extra_fields import pivot_extra_fields
from dockmark.operators.stations.ingest import DATE_IN_NAME, parse_readings
from dockmark.operators.stations.quality import (
    Rule,
    select_latest_readings,
    select_rejected_readings,
    select_valid_readings,
    validate,
)
from dockmark.sources.drops import (
    spool_hidden_drops,
    stream_drop_lines,
    with_line_positions,
)
from dockmark.sources.lake import StationLake
from dockmark.streaming.triggers import start_foreach_batch

Sink = Callable[[StationLake, Batch], None]

_POLL_INTERVAL_SECONDS = 10


def update_bronze(lake: StationLake, batch: Batch) -> None:
    """Upsert all readings, including invalid ones, into the bronze history."""
    if batch.rows_read:
        lake.bronze.publish(lake.draft_bronze(batch, keep_positions=True))


def update_quarantine(lake: StationLake, batch: Batch) -> None:
    """Quarantine rejected readings under their batch ID, which is stable across replays."""
    if batch.rows_rejected:
        rejected_df = pivot_extra_fields(
            select_rejected_readings(batch.checked),
            batch.fields,
            lake.stream_quarantine.stored_schema().names,
        )
        lake.stream_quarantine.append(batch.batch_id, rejected_df)


def update_silver(lake: StationLake, batch: Batch) -> None:
    """Upsert the valid readings by station and day."""
    if batch.valid_days:
        existing_df = lake.read_silver(batch.valid_days)
        incoming_df = pivot_extra_fields(
            select_valid_readings(batch.checked), batch.fields, existing_df.columns
        ).drop("ingest_date")
        matched_df, unmatched_df = split_by_keys(
            existing_df, incoming_df, KEY_COLUMNS, batch.rows_read
        )
        merged_df = lake.silver.gathered(
            select_latest_readings(
                matched_df.unionByName(incoming_df, allowMissingColumns=True)
            )
        )
        lake.silver.replace_partitions(
            merged_df.unionByName(unmatched_df, allowMissingColumns=True)
        )


def update_silver_and_gold(lake: StationLake, batch: Batch) -> None:
    """Upsert silver and refresh the district means from daily totals per district.

    Only days whose silver partition changed since the totals were written are re-aggregated,
    which also retracts readings superseded by a correction.
    """
    update_silver(lake, batch)
    if not batch.valid_days:
        return
    silver_commit = lake.silver.current().number
    last_aggregated_commit = lake.daily_totals.current().properties.get(
        "silver_commit", 0
    )
    unchanged_days, changed_days = lake.silver.partitions_by_age(last_aggregated_commit)
    totals_df = aggregate_slot_totals(
        lake.silver.read(changed_days), "barrio", "extraction_date"
    )
    if unchanged_days:
        is_unchanged = col("extraction_date").cast("string").isin(*unchanged_days)
        totals_df = totals_df.unionByName(lake.daily_totals.read().where(is_unchanged))
    lake.daily_totals.replace(totals_df.hint("rebalance"), silver_commit=silver_commit)
    lake.live_gold.replace(mean_by_district(lake.daily_totals.read()))


ALL_SINKS = (update_bronze, update_quarantine, update_silver_and_gold)


def stream_drops(
    lines: DataFrame,
    checkpoint_location: str,
    lake: StationLake,
    sinks: Sequence[Sink] = ALL_SINKS,
    interval: str | None = None,
    *,
    date_pattern: str = DATE_IN_NAME,
    more_rules: Sequence[Rule] = (),
) -> StreamingQuery:
    """Start merging a stream of drop file lines into ``lake``, using arrival time as the ingest time.

    See :func:`start_foreach_batch` for ``checkpoint_location`` and ``interval``, and :func:`run_station_etl`
    for ``date_pattern`` and ``more_rules``.
    """

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        readings = parse_readings(
            with_line_positions(batch_df), col("arrived_at"), batch_id, date_pattern
        )
        with open_batch(validate(readings, more_rules)) as batch:
            run_concurrently(
                lake.spark, *(partial(sink, lake, batch) for sink in sinks)
            )
        lake.retire()

    return start_foreach_batch(lines, process_batch, checkpoint_location, interval)


def follow_drop_folder(
    folder: str,
    checkpoint_location: str,
    lake: StationLake,
    interval: str | None = None,
    files_per_batch: int | None = None,
    **options: Any,
) -> None:
    """Run :func:`stream_drops` with ``options`` on the same files the batch job would read.

    Blocks until all available data is processed or, if ``interval`` is set, until the query is stopped.
    """
    spool_folder = f"{checkpoint_location}/hidden-drops"
    lines = stream_drop_lines(lake.spark, folder, spool_folder, files_per_batch)
    query = stream_drops(lines, checkpoint_location, lake, interval=interval, **options)
    while not query.awaitTermination(_POLL_INTERVAL_SECONDS):
        spool_hidden_drops(lake.spark, folder, spool_folder)
