"""Station health metrics: current state, reporting gaps and days with only invalid readings.

Every window in this module runs over one row per station and day, so a high-volume station
does not cause data skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    desc,
    lag,
    lead,
    unix_date,
    when,
)

from dockmark.operators.relational import top_per_group
from dockmark.operators.stations.quality import (
    select_latest_readings,
    aggregate_station_days,
    select_valid_readings,
)


def get_current_state(validated: DataFrame) -> DataFrame:
    """Return each station's latest clean reading, its staleness and the change in free docks since the previous one."""
    valid = select_valid_readings(validated)
    global_max_date = valid.agg(F.max("extraction_date")).scalar()
    date_desc = [desc("extraction_date")]
    latest_two = top_per_group(
        select_latest_readings(valid.where(col("id").isNotNull())), ["id"], date_desc, 2
    )
    prev_slots = lead("slots_libres").over(Window.partitionBy("id").orderBy(*date_desc))
    return (
        latest_two.withColumn("slots_change", col("slots_libres") - prev_slots)
        .where(col("position") == 1)
        .select(
            "id",
            col("extraction_date").alias("last_date"),
            "barrio",
            "estado",
            "slots_libres",
            datediff(global_max_date, "extraction_date").alias("stale_days"),
            "slots_change",
        )
    )


def find_faulty_stations(validated: DataFrame) -> DataFrame:
    """Return stations that have bad days (only invalid rows), with their longest run of consecutive bad days."""
    is_bad = col("is_bad")
    day = col("extraction_date")
    cumulative_bad_days = count_if(is_bad).over(Window.partitionBy("id").orderBy(day))
    # Gaps and islands: the day number minus the cumulative bad day count is constant within a run of bad days.
    runs = (
        aggregate_station_days(validated)
        .withColumn("run", when(is_bad, unix_date(day) - cumulative_bad_days))
        .groupBy("id", "run")
        .agg(
            count("*").alias("days"),
            count_if(is_bad).alias("bad"),
            F.max(when(is_bad, day)).alias("end"),
        )
    )
    return (
        runs.groupBy("id")
        .agg(
            F.sum("days").alias("reported_days"),
            F.sum("bad").alias("bad_days"),
            (F.sum("bad") / F.sum("days")).alias("bad_share"),
            F.max("bad").alias("longest_bad_run"),
            F.max("end").alias("last_bad_date"),
        )
        .where(col("bad_days") > 0)
    )


def find_reporting_gaps(validated: DataFrame) -> DataFrame:
    """Return the gaps between each station's valid days, with counts of rejected days and days without data."""
    day = col("extraction_date")
    station_window = Window.partitionBy("id").orderBy(day)
    valid_days = (
        aggregate_station_days(validated)
        .withColumn("bad_so_far", count_if("is_bad").over(station_window))
        .where(~col("is_bad"))
    )
    prev_valid_day = lag(day).over(station_window)
    gaps = valid_days.select(
        "id",
        date_add(prev_valid_day, 1).alias("gap_start"),
        date_sub(day, 1).alias("gap_end"),
        (datediff(day, prev_valid_day) - 1).alias("gap_days"),
        (col("bad_so_far") - lag("bad_so_far").over(station_window))
        .cast("int")
        .alias("rejected_days"),
    )
    return gaps.where(col("gap_days") > 0).withColumn(
        "silent_days", col("gap_days") - col("rejected_days")
    )
