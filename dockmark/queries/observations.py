"""Queries over ``station_observations`` (intraday station readings) and ``station_register``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dockmark.operators.stations import shortages
from dockmark.operators.stations.quality import select_valid_readings, validate
from dockmark.sources.archive import replay_as_stream
from dockmark.sources.tables import read_table
from dockmark.streaming.outages import OutageWatch
from dockmark.workspace import new_work_folder


def hourly_emptying(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bike stockouts per district and UTC hour of day."""
    valid = select_valid_readings(
        validate(read_table(spark, data_dir, "station_observations"))
    )
    return shortages.count_stockouts_by_hour(
        shortages.derive_station_states(
            valid, read_table(spark, data_dir, "station_register")
        )
    )


def stream_station_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods when a station had no bikes or no free docks, updated by the stream as late rows arrive."""
    watcher = OutageWatch(
        spark,
        new_work_folder(spark, "outages"),
        read_table(spark, data_dir, "station_register"),
    )
    replay_as_stream(
        read_table(spark, data_dir, "station_observations"), "seq", watcher.start
    )
    return watcher.outages()
