"""Incrementally track station outages (periods with no bikes or no free docks) from observations.

Observations can arrive arbitrarily late, so there is no watermark and state is stored in two
tables. Each batch recomputes a station only from its earliest new observation, or from the start
of the outage containing that observation, and writes only the rows that changed.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros
from pyspark.sql.streaming import StreamingQuery

from dockmark.concurrency import run_concurrently
from dockmark.operators.relational import broadcast_if_small, skew_join, row_bytes
from dockmark.operators.stations.quality import (
    IS_VALID_COLUMN,
    select_rejected_readings,
    select_valid_readings,
    validate,
)
from dockmark.operators.stations.shortages import (
    OUTAGE_KEY,
    STATE_KEY,
    find_outages,
    select_latest_states,
    derive_station_states,
)
from dockmark.sources.batch_log import BatchLog
from dockmark.sources.keyed import KeyedTable
from dockmark.streaming.triggers import start_foreach_batch
from dockmark.workspace import checkpoint, checkpoint_and_count, save_with_metrics

_EMPTY_STATE_SCHEMA = (
    "station_id bigint, observed_at timestamp, barrio string, lacks string"
)


class OutageWatch:
    """Maintains the outage, state and quarantine tables under ``root`` for the stations in ``station_registry``."""

    def __init__(self, spark: SparkSession, root: str, station_registry: DataFrame):
        self._spark = spark
        self._register = station_registry
        self._states = KeyedTable(spark, f"{root}/states", STATE_KEY)
        self._outages = KeyedTable(spark, f"{root}/outages", OUTAGE_KEY)
        self.quarantine = BatchLog(spark, f"{root}/quarantine")

    def start(
        self,
        observations: DataFrame,
        checkpoint_location: str,
        interval: str | None = None,
    ) -> StreamingQuery:
        """Start processing a stream of observations; see :func:`start_foreach_batch` for the other arguments."""
        return start_foreach_batch(
            observations, self.apply, checkpoint_location, interval
        )

    def outages(self) -> DataFrame:
        """Return the current outage table, as produced by :func:`find_outages`."""
        if not self._outages.versions.exists():
            return find_outages(self._spark.createDataFrame([], _EMPTY_STATE_SCHEMA))
        return self._outages.read()

    def apply(self, observations: DataFrame, batch_id: str) -> None:
        """Merge one batch. A batch that fails at any point can safely be retried with the same ID."""
        validated_df, rejected_count = checkpoint_and_count(
            validate(observations), ~col(IS_VALID_COLUMN)
        )
        if rejected_count:
            self.quarantine.append(batch_id, select_rejected_readings(validated_df))
        incoming_states = checkpoint(
            derive_station_states(select_valid_readings(validated_df), self._register)
        )
        if self._outages.versions.exists():
            self._merge(incoming_states)
        else:
            self._states.replace(incoming_states)
            self._outages.replace(find_outages(incoming_states))

    def _merge(self, incoming_states: DataFrame) -> None:
        keys_df = incoming_states.select(*STATE_KEY)
        affected_outages = _rows_since(self._outages, "ended_at", keys_df)
        existing_states = _rows_since(
            self._states,
            "observed_at",
            keys_df.union(affected_outages.select(*OUTAGE_KEY)),
        )
        merged_states = checkpoint(
            select_latest_states(existing_states.unionByName(incoming_states))
        )
        run_concurrently(
            self._spark,
            partial(self._states.update, existing_states, merged_states),
            partial(
                self._outages.update, affected_outages, find_outages(merged_states)
            ),
        )
        self._states.compact()
        self._outages.compact()


def _rows_since(
    table: KeyedTable, time_column: str, timestamps_df: DataFrame
) -> DataFrame:
    """Read rows whose ``time_column`` is null or at or after their station's earliest time in ``timestamps_df``."""
    cutoffs_df, metrics = save_with_metrics(
        timestamps_df.groupBy("station_id").agg(F.min("observed_at").alias("since")),
        size=F.sum(row_bytes()),
        micros=F.min(unix_micros("since")),
    )
    cutoffs_df, ts = broadcast_if_small(cutoffs_df, metrics["size"]), col(time_column)

    def filter_by_cutoff(df: DataFrame) -> DataFrame:
        # The first predicate is pushed down to the scan, which skips files with only older timestamps.
        pruned_df = df.where(
            ts.isNull() | (ts >= timestamp_micros(lit(metrics["micros"]).cast("long")))
        )
        return skew_join(pruned_df, cutoffs_df, ["station_id"]).where(
            ts.isNull() | (ts >= col("since"))
        )

    def filter_by_station(df: DataFrame) -> DataFrame:
        return df.join(cutoffs_df, "station_id", "left_semi")

    # A non-key timestamp can differ between versions of a row, so filter it only after resolving the latest version.
    df = (
        table.read(filter_by_cutoff)
        if time_column in table.keys
        else filter_by_cutoff(table.read(filter_by_station))
    )
    return checkpoint(df.select(table.columns()))
