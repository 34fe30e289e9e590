"""Stockout and outage analysis for stations that run out of bikes or free docks.

A *state* is a station's shortage status at a point in time: ``station_id``, ``observed_at``, ``barrio`` and ``lacks``
(``bikes``, ``docks`` or null). The data may be skewed by station, so a station's full history is never sorted in one
task. Windows are partitioned by station and day first, and only the day-boundary rows are then combined per station.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lag,
    lead,
    lit,
    max_by,
    row_number,
    weekday,
    when,
)

from dockmark.functions.times import hour_in_zone, utc_date
from dockmark.operators.relational import dedup_latest, skew_join

STATE_KEY = ("station_id", "observed_at")
OUTAGE_KEY = ("station_id", "started_at")


def derive_station_states(
    valid_observations: DataFrame, registry: DataFrame
) -> DataFrame:
    """Derive states from valid observations, keeping the latest arrival and its ``seq`` per station and timestamp.

    Observations are dropped if they have no timestamp or their station has no docks in ``registry``.
    """
    observations = valid_observations.select(*STATE_KEY, "seq", "slots_libres").dropna(
        subset=STATE_KEY
    )
    return _with_shortage_type(
        select_latest_states(observations), registry, "station_id"
    ).select(*STATE_KEY, "seq", "barrio", "lacks")


def select_latest_states(df: DataFrame) -> DataFrame:
    """Deduplicate by station and timestamp, keeping the row with the highest ``seq``."""
    return dedup_latest(df, STATE_KEY, ["seq"])


def _with_shortage_type(df: DataFrame, registry: DataFrame, join_key: str) -> DataFrame:
    free_docks = col("slots_libres")
    joined = skew_join(df, registry.where(col("docks") > 0), [join_key])
    return joined.withColumn(
        "lacks",
        when(free_docks >= col("docks"), "bikes").when(free_docks == 0, "docks"),
    )


def count_stockouts_by_hour(states: DataFrame, time_zone: str = "UTC") -> DataFrame:
    """Count empty observations (no bikes) and stockouts (transitions to empty) per district and hour of day."""
    daily_window = Window.partitionBy(
        "station_id", utc_date(col("observed_at"))
    ).orderBy("observed_at")
    flagged = states.withColumns(
        {
            "was_empty": lag(_is_empty()).over(daily_window),
            "ends_day": lead(_is_empty()).over(daily_window).isNull(),
        }
    )
    is_day_start = col("was_empty").isNull()
    prev_boundary_empty = lag(_is_empty()).over(
        Window.partitionBy("station_id").orderBy("observed_at")
    )
    day_starts = (
        flagged.where(is_day_start | col("ends_day"))
        .withColumn("overnight", prev_boundary_empty)
        .where(is_day_start)
    )
    day_starts = day_starts.withColumn("was_empty", col("overnight")).drop("overnight")
    lagged_states = flagged.where(~is_day_start).union(day_starts)
    return _count_stockouts(
        lagged_states, "hour_of_day", hour_in_zone(col("observed_at"), time_zone)
    )


def count_stockouts_by_weekday(clean_df: DataFrame, registry: DataFrame) -> DataFrame:
    """Count stockouts in the clean daily snapshots by ISO ``weekday`` (Monday = 1). See :func:`count_stockouts_by_hour`."""
    stations = registry.withColumn("id", col("station_id").cast("string"))
    daily_states = _with_shortage_type(
        clean_df.select("id", "extraction_date", "slots_libres"), stations, "id"
    )
    was_empty = lag(_is_empty()).over(
        Window.partitionBy("id").orderBy("extraction_date")
    )
    return _count_stockouts(
        daily_states.withColumn("was_empty", was_empty),
        "weekday",
        weekday("extraction_date") + 1,
    )


def _is_empty() -> Column:
    return col("lacks").eqNullSafe("bikes")


def _count_stockouts(
    lagged_states: DataFrame, period_name: str, period: Column
) -> DataFrame:
    """Count transitions from non-empty to empty. ``position`` ranks each district's periods by this count, highest first."""
    is_stockout = _is_empty() & ~col("was_empty")
    grouped = lagged_states.where(col("barrio").isNotNull()).groupBy(
        "barrio", period.alias(period_name)
    )
    counts = grouped.agg(
        count("*").alias("observations"),
        count_if(_is_empty()).alias("empty_observations"),
        count_if(is_stockout).alias("emptyings"),
        count_distinct(when(is_stockout, col("station_id"))).alias("stations_emptied"),
        (count_if(_is_empty()) / count("*")).alias("empty_share"),
    )
    rank_window = Window.partitionBy("barrio").orderBy(desc("emptyings"), period_name)
    return counts.withColumn("position", row_number().over(rank_window))


def find_outages(states: DataFrame) -> DataFrame:
    """Return one row per run of a station's consecutive states with the same shortage type, ignoring reporting gaps.

    ``ended_at`` is the timestamp of the next state, or null if the outage is ongoing.
    """
    observed_at = col("observed_at")
    initial_bounds = {
        "started_at": observed_at,
        "last_seen_at": observed_at,
        "ended_at": lit(None).cast("timestamp"),
    }
    daily_runs = _merge_adjacent_runs(
        states.withColumns(
            initial_bounds | {"observations": lit(1), "day": utc_date(observed_at)}
        ),
        "day",
    )
    is_day_boundary = (col("run") == 1) | col("ended_at").isNull()
    runs = (
        daily_runs.where(~is_day_boundary)
        .drop("day")
        .unionByName(_merge_adjacent_runs(daily_runs.where(is_day_boundary)))
    )
    outages = runs.where(col("lacks").isNotNull())
    return outages.select(
        *OUTAGE_KEY, "barrio", "lacks", "last_seen_at", "ended_at", "observations"
    )


def _merge_adjacent_runs(runs: DataFrame, *partition_by: str) -> DataFrame:
    """Merge each open run with the next if their shortage types match; otherwise close it when the next one starts."""
    window = Window.partitionBy("station_id", *partition_by).orderBy("started_at")
    prev_is_open = lag(col("ended_at").isNull(), default=False).over(window)
    flagged = runs.withColumns(
        {
            "starts_run": ~(
                prev_is_open & lag("lacks").over(window).eqNullSafe(col("lacks"))
            ),
            "ended_at": coalesce("ended_at", lead("started_at").over(window)),
        }
    )
    numbered = flagged.withColumn("run", count_if("starts_run").over(window))
    return numbered.groupBy("station_id", *partition_by, "run", "lacks").agg(
        F.min("started_at").alias("started_at"),
        F.max("last_seen_at").alias("last_seen_at"),
        *(max_by(name, "started_at").alias(name) for name in ("ended_at", "barrio")),
        F.sum("observations").alias("observations"),
    )
