"""Queries over ``station_readings``: parsed but unvalidated rows from earlier runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from dockmark.functions.times import utc_date
from dockmark.operators.stations import (
    audits,
    availability,
    health,
    models,
    quality,
    shortages,
)
from dockmark.operators.stations.columns import (
    LINEAGE_COLUMNS,
    PAYLOAD_COLUMNS,
    POSITION_COLUMN,
    REASON_COLUMN,
)
from dockmark.queries.clock import RUN_TIME
from dockmark.sources.lake import StationLake
from dockmark.sources.tables import read_table
from dockmark.workspace import new_work_folder


def _read_validated_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    readings = read_table(spark, data_dir, "station_readings").withColumnRenamed(
        "seq", POSITION_COLUMN
    )
    return quality.validate(
        readings.withColumn("ingest_date", utc_date(col("_ingest_ts")))
    )


def _read_clean_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.clean_readings(_read_validated_readings(spark, data_dir))


def reading_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading's validation result, with all the rules it fails."""
    return _read_validated_readings(spark, data_dir).select(
        col(POSITION_COLUMN).alias("seq"),
        col(quality.SLOTS_NUMBER_COLUMN).alias("slots_value"),
        col(REASON_COLUMN).alias("reasons"),
        col(quality.IS_VALID_COLUMN).alias("is_valid"),
        when(
            col(quality.IS_VALID_COLUMN), col(quality.SLOTS_NUMBER_COLUMN).cast("long")
        ).alias("slots"),
    )


def quarantine_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the rejected readings as JSON, with reasons, raw values and lineage, and read them back."""
    lake = StationLake(spark, new_work_folder(spark, "lake"))
    rejected = quality.select_rejected_readings(
        _read_validated_readings(spark, data_dir).withColumn(
            "seq", col(POSITION_COLUMN)
        )
    )
    if rejected.isEmpty():
        quarantined = rejected.withColumn("run_date", lit(RUN_TIME.date()))
    else:
        lake.quarantine.publish(lake.draft_quarantine(rejected, RUN_TIME.date()))
        quarantined = lake.read_quarantine()
    return quarantined.select(
        "seq",
        *PAYLOAD_COLUMNS,
        "_raw_slots_libres",
        *LINEAGE_COLUMNS,
        REASON_COLUMN,
        "run_date",
    )


def silver_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the silver layer with one clean reading per station and day, and read it back."""
    lake = StationLake(spark, new_work_folder(spark, "lake"))
    validated = _read_validated_readings(spark, data_dir)
    if not quality.select_valid_readings(validated).isEmpty():
        clean = quality.clean_readings(validated, gather_by="extraction_date")
        lake.silver.publish(lake.draft_silver(clean, is_gathered=True))
    return lake.read_silver().select(
        "id",
        "extraction_date",
        "barrio",
        "estado",
        "slots_libres",
        "_ingest_ts",
        "_source_file",
        "_batch_id",
    )


def district_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the primary metric: mean free docks per district, excluding invalid and duplicate readings."""
    return availability.compute_district_means(_read_clean_readings(spark, data_dir))


def status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clean station-days and stations per status, in descending order."""
    return availability.count_statuses(_read_clean_readings(spark, data_dir))


def district_daily_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate availability and demand per district and day, with a seven-day rolling mean."""
    return availability.aggregate_daily_by_district(
        _read_clean_readings(spark, data_dir)
    )


def rebalancing_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each district's top ten stations needing bikes and top ten needing docks."""
    return availability.build_rebalancing_lists(_read_clean_readings(spark, data_dir))


def weekday_emptying(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bike stockouts per district and day of week, using capacities from the station register."""
    return shortages.count_stockouts_by_weekday(
        _read_clean_readings(spark, data_dir),
        read_table(spark, data_dir, "station_register"),
    )


def approx_reporting_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct stations with valid readings per district, both weekly and overall."""
    return availability.estimate_distinct_stations(
        quality.select_valid_readings(_read_validated_readings(spark, data_dir))
    )


def approx_slot_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentiles of free docks per district."""
    return availability.estimate_slot_quantiles(_read_clean_readings(spark, data_dir))


def station_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's latest clean state and its staleness."""
    return health.get_current_state(_read_validated_readings(spark, data_dir))


def station_reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each station's clean readings, distinguishing missing data from rejected data."""
    return health.find_reporting_gaps(_read_validated_readings(spark, data_dir))


def faulty_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stations with days on which every reading was invalid."""
    return health.find_faulty_stations(_read_validated_readings(spark, data_dir))


def batch_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise row outcomes and arrival lag for each past batch."""
    return audits.reconcile_batches(_read_validated_readings(spark, data_dir))


def quarantine_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejections and affected stations per rule and raw value."""
    return audits.summarise_rejection_causes(_read_validated_readings(spark, data_dir))


def quarantine_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rejected station-days with no valid reading in any delivery."""
    return audits.find_quarantine_backlog(_read_validated_readings(spark, data_dir))


def reading_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find station-day readings that were changed by a later delivery."""
    return audits.find_corrections(_read_validated_readings(spark, data_dir))


def availability_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast free docks one day ahead for the last seven days, using a model trained on earlier data."""
    return models.forecast_free_docks(_read_clean_readings(spark, data_dir))


def station_fault_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each station's probability of a day with only invalid readings, for the last seven days."""
    return models.predict_fault_risk(
        quality.aggregate_station_days(_read_validated_readings(spark, data_dir))
    )


def station_week_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stations into four clusters by weekly usage pattern."""
    return models.cluster_weekly_patterns(_read_clean_readings(spark, data_dir))
