"""Availability metrics over clean readings (one valid row per station and day)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    date_sub,
    desc,
    explode,
    lit,
    percentile_approx,
    row_number,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    unix_date,
    weekday,
    when,
    xxhash64,
)

from dockmark.functions.numbers import round_to_hundredths
from dockmark.operators.relational import top_per_group


def aggregate_slot_totals(clean_df: DataFrame, *group_cols: str) -> DataFrame:
    """Count readings and sum free docks per group. The totals are additive across disjoint groups.

    Docks are summed as doubles to avoid overflow, since a valid count can reach the maximum long value.
    """
    return clean_df.groupBy(*group_cols).agg(
        count("*").alias("station_days"),
        F.sum(col("slots_libres").cast("double")).alias("slots_sum"),
    )


def mean_slots(slots_sum: Column, station_days: Column) -> Column:
    """Return mean free docks, rounded to two decimals for reporting."""
    return round_to_hundredths(slots_sum / station_days)


def mean_by_district(totals: DataFrame) -> DataFrame:
    """Compute mean free docks per district from :func:`aggregate_slot_totals` output at district grain or finer."""
    mean = mean_slots(F.sum("slots_sum"), F.sum("station_days"))
    district_totals = totals.where(col("barrio").isNotNull())
    return district_totals.groupBy("barrio").agg(
        mean.alias("disponibilidad_media"), F.sum("station_days").alias("station_days")
    )


def compute_district_means(clean_df: DataFrame) -> DataFrame:
    """Compute the gold-layer metric: mean free docks per district over all days and both statuses."""
    return mean_by_district(aggregate_slot_totals(clean_df, "barrio"))


def count_statuses(clean_df: DataFrame) -> DataFrame:
    """Count station-days and distinct stations per status, ranked by station-days."""
    counts = clean_df.groupBy("estado").agg(
        count("*").alias("station_days"), count_distinct("id").alias("stations")
    )
    # The unpartitioned window is safe because it sees only one row per valid status.
    return counts.withColumn(
        "position", row_number().over(Window.orderBy(desc("station_days"), "estado"))
    )


def aggregate_daily_by_district(
    clean_df: DataFrame, trailing_days: int = 7
) -> DataFrame:
    """Aggregate availability and occupancy per district and day, with a rolling mean over trailing calendar days."""
    daily_totals = (
        clean_df.where(col("barrio").isNotNull())
        .groupBy("barrio", "extraction_date")
        .agg(
            count("*").alias("stations"),
            F.sum(col("slots_libres").cast("double")).alias("slots_sum"),
            count_if(col("estado") == "ocupado").alias("occupied"),
            count_if(col("slots_libres") == 0).alias("full_stations"),
        )
    )
    rolling_window = (
        Window.partitionBy("barrio")
        .orderBy(unix_date("extraction_date"))
        .rangeBetween(1 - trailing_days, 0)
    )
    return daily_totals.select(
        "barrio",
        "extraction_date",
        "stations",
        (col("slots_sum") / col("stations")).alias("mean_slots"),
        (col("occupied") / col("stations")).alias("occupied_share"),
        "full_stations",
        (
            F.sum("slots_sum").over(rolling_window)
            / F.sum("stations").over(rolling_window)
        ).alias("week_mean_slots"),
    )


def build_rebalancing_lists(clean_df: DataFrame, limit: int = 10) -> DataFrame:
    """Return each district's top ``limit`` stations needing ``bikes`` (most free docks) and ``docks`` (fewest)."""
    stations = (
        clean_df.where(col("id").isNotNull() & col("barrio").isNotNull())
        .groupBy("barrio", "id")
        .agg(avg("slots_libres").alias("mean_slots"), count("*").alias("days"))
        .withColumn("need", explode(array(lit("bikes"), lit("docks"))))
    )
    urgency = when(col("need") == "bikes", col("mean_slots")).otherwise(
        -col("mean_slots")
    )
    ranked = top_per_group(
        stations.withColumn("urgency", urgency),
        ["barrio", "need"],
        [desc("urgency"), desc("days"), asc("id")],
        limit,
    )
    return ranked.select("barrio", "need", "position", "id", "mean_slots", "days")


def estimate_distinct_stations(
    valid_df: DataFrame, log_sketch_size: int = 14
) -> DataFrame:
    """Estimate distinct stations per district and week, and per district overall (null ``week_start``).

    Weekly theta sketches are merged for the district total, so the readings are scanned once.
    A sketch retains the smallest hashes, so row order and duplicates do not affect the result;
    at the default size it is exact up to 16,384 stations and has a 0.8% standard error above that.
    """
    day = col("extraction_date")
    weekly_sketches = (
        valid_df.where(col("id").isNotNull() & col("barrio").isNotNull()).groupBy(
            "barrio", date_sub(day, weekday(day)).alias("week_start")
        )
        # Sketches ignore empty strings, so hash the IDs first to count an empty ID as a station.
        .agg(
            theta_sketch_agg(xxhash64("id"), log_sketch_size).alias("ids"),
            count("*").alias("readings"),
        )
    )
    return weekly_sketches.groupingSets(
        [["barrio", "week_start"], ["barrio"]], "barrio", "week_start"
    ).agg(
        theta_sketch_estimate(theta_union_agg("ids", log_sketch_size)).alias(
            "stations"
        ),
        F.sum("readings").alias("readings"),
    )


def estimate_slot_quantiles(
    clean_df: DataFrame, percentiles: Sequence[int] = (10, 50, 90), accuracy: int = 1000
) -> DataFrame:
    """Estimate percentiles of free docks per district, with a rank error of at most 1 / ``accuracy``."""
    quantiles = percentile_approx(
        "slots_libres", [p / 100 for p in percentiles], accuracy
    )
    return (
        clean_df.where(col("barrio").isNotNull())
        .groupBy("barrio")
        .agg(
            count("*").alias("station_days"),
            *(quantiles[i].alias(f"p{p}") for i, p in enumerate(percentiles)),
        )
    )
