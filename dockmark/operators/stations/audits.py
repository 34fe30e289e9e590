"""Audit and reconciliation reports for ingested lines and rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    create_map,
    datediff,
    desc,
    first,
    floor,
    inline,
    lag,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    when,
)

from dockmark.operators.stations.columns import (
    KEY_COLUMNS,
    POSITION_COLUMN,
    REASON_COLUMN,
)
from dockmark.operators.stations.ingest import (
    parse_file_date,
    is_drop,
    with_lineage,
    with_payload,
)
from dockmark.operators.stations.quality import (
    ARRIVAL_ORDER,
    IS_VALID_COLUMN,
    Rule,
    station_rules,
    select_valid_readings,
    validate,
)


def summarise_run(validated_df: DataFrame, batch_id: str) -> DataFrame:
    """Return a one-row summary of a single run, where read = kept + quarantined + duplicates."""
    is_valid = col(IS_VALID_COLUMN)
    # Rows in a run share an ingest timestamp, so deduplication keeps the row whose file name sorts last.
    key_stats = validated_df.groupBy(*KEY_COLUMNS).agg(
        count("*").alias("rows"),
        count_if(is_valid).alias("valid"),
        F.max(when(is_valid, col("_source_file"))).alias("winner"),
    )
    read_count = _sum_or_zero(col("rows"))
    valid_count = _sum_or_zero(col("valid"))
    retained_count = count("winner")
    valid_date = when(col("valid") > 0, col("extraction_date"))
    return key_stats.agg(
        lit(batch_id).alias("id_batch"),
        read_count.alias("total_leidos"),
        retained_count.alias("total_validos"),
        (read_count - valid_count).alias("total_invalidos"),
        (valid_count - retained_count).alias("total_duplicados"),
        count_distinct("winner").alias("source_files"),
        F.min(valid_date).alias("period_start"),
        F.max(valid_date).alias("period_end"),
    )


def audit_files(lines: DataFrame, ingest_ts: Column) -> DataFrame:
    """Count the skipped, quarantined, superseded and retained lines of each file in the drop folder.

    Files that the run doesn't ingest report only their line count.
    """
    validated_df = validate(with_lineage(with_payload(lines), ingest_ts, batch_id=""))
    is_read = is_drop(col("source_file"))
    file_key_stats = validated_df.groupBy("source_file", *KEY_COLUMNS).agg(
        count("*").alias("lines"),
        count_if("is_object").alias("objects"),
        count_if(col(IS_VALID_COLUMN) & is_read).alias("valid"),
    )
    # Pre-aggregation limits the window to one row per key and file, regardless of the line count.
    latest_valid_file = F.max(when(col("valid") > 0, col("source_file"))).over(
        Window.partitionBy(*KEY_COLUMNS)
    )
    retained_count = count_if(col("winner") == col("source_file"))
    metrics = {
        "extraction_date": F.max("extraction_date"),
        "date_from_name": parse_file_date(col("source_file")).isNotNull(),
        "skipped": F.sum("lines") - F.sum("objects"),
        "quarantined": F.sum("objects") - F.sum("valid"),
        "superseded": F.sum("valid") - retained_count,
        "in_silver": retained_count,
    }
    return (
        file_key_stats.withColumn("winner", latest_valid_file)
        .groupBy("source_file")
        .agg(
            is_read.alias("is_read"),
            F.sum("lines").alias("line_count"),
            *(when(is_read, value).alias(name) for name, value in metrics.items()),
        )
    )


def reconcile_batches(validated_df: DataFrame) -> DataFrame:
    """Return each batch's quarantined, retained and superseded row counts and its maximum ingestion delay."""
    is_valid = col(IS_VALID_COLUMN)
    load_stats = validated_df.groupBy(
        *KEY_COLUMNS, "_batch_id", "_ingest_ts", "_source_file", "ingest_date"
    ).agg(
        count("*").alias("rows"),
        count_if(is_valid).alias("valid"),
        F.max(when(is_valid, col(POSITION_COLUMN))).alias("last_valid"),
    )
    # Pre-aggregation limits the window to one row per key and file load, regardless of the reading count.
    dedup_window = Window.partitionBy(*KEY_COLUMNS).orderBy(
        (col("valid") > 0).desc(),
        desc("_ingest_ts"),
        desc("_source_file"),
        desc("last_valid"),
    )
    flagged_loads = load_stats.withColumns(
        {
            "wins": (row_number().over(dedup_window) == 1) & (col("valid") > 0),
            "batch_wins": first("_batch_id").over(dedup_window) == col("_batch_id"),
        }
    )
    retained_count = count_if("wins")
    latest_batch_valid_count = _sum_or_zero(when(col("batch_wins"), col("valid")))
    return flagged_loads.groupBy("_batch_id").agg(
        F.sum("rows").alias("rows_read"),
        (F.sum("rows") - F.sum("valid")).alias("quarantined"),
        retained_count.alias("kept"),
        (latest_batch_valid_count - retained_count).alias("superseded_within"),
        (F.sum("valid") - latest_batch_valid_count).alias("superseded_by_other"),
        count_distinct("_source_file").alias("files"),
        F.max(datediff("ingest_date", "extraction_date")).alias("max_delay_days"),
    )


def summarise_rejection_causes(
    validated_df: DataFrame, extra_rules: Sequence[Rule] = ()
) -> DataFrame:
    """Return the row count, station count and share of the rule's violations for each rule and invalid raw value."""
    rules = [*station_rules(), *extra_rules]
    rejected_df = validated_df.where(~col(IS_VALID_COLUMN))

    def build_violation(rule: Rule) -> Column:
        cause = struct(
            lit(rule.code).alias("reason"), col(rule.column).alias("raw_value")
        )
        return when(rule.holds, None).otherwise(cause)

    causes = (
        rejected_df.select(*KEY_COLUMNS, inline(array(*map(build_violation, rules))))
        .where(col("reason").isNotNull())
        .groupBy("reason", "raw_value")
        .agg(
            count("*").alias("row_count"),
            count_distinct("id").alias("stations"),
            F.min("extraction_date").alias("first_date"),
            F.max("extraction_date").alias("last_date"),
        )
    )
    # The number of invalid values per rule is unbounded, so compute totals with a subquery instead of a window.
    rule_totals = create_map(
        *(
            arg
            for rule in rules
            for arg in (lit(rule.code), count(build_violation(rule)))
        )
    )
    return causes.withColumn(
        "share", col("row_count") / rejected_df.agg(rule_totals).scalar()[col("reason")]
    )


def find_quarantine_backlog(validated_df: DataFrame) -> DataFrame:
    """Return the station-days that have no valid reading and need resending, with their latest rejected row."""
    latest_row = F.max(struct(*ARRIVAL_ORDER, REASON_COLUMN, "estado", "slots_libres"))
    key_stats = validated_df.groupBy(*KEY_COLUMNS).agg(
        bool_or(IS_VALID_COLUMN).alias("is_mended"),
        count("*").alias("rejected_rows"),
        latest_row.alias("last"),
    )
    detail_cols = (
        f"last.{name}"
        for name in (
            REASON_COLUMN,
            "estado",
            "slots_libres",
            "_source_file",
            "_ingest_ts",
        )
    )
    return key_stats.where(~col("is_mended")).select(
        *KEY_COLUMNS, "rejected_rows", *detail_cols
    )


def find_corrections(validated_df: DataFrame, chunk_size: int = 100_000) -> DataFrame:
    """Return the keys whose last valid reading differs from their first, with the number of changes.

    Reading positions must be unique numbers. Each key's readings are compared within chunks of
    at most ``chunk_size`` positions, then across chunk boundaries, so a hot key with many
    retries is distributed across tasks.
    """
    chunk_cols = ["_ingest_ts", "_source_file", "stretch"]
    reading = col("reading")
    versions = select_valid_readings(validated_df).withColumns(
        {
            "stretch": floor(col(POSITION_COLUMN) / chunk_size),
            "reading": struct("barrio", "estado", "slots_libres"),
        }
    )
    chunk_stats = (
        versions.withColumn(
            "before",
            lag(reading).over(
                Window.partitionBy(*KEY_COLUMNS, *chunk_cols).orderBy(POSITION_COLUMN)
            ),
        )
        .groupBy(*KEY_COLUMNS, *chunk_cols)
        .agg(
            count("*").alias("versions"),
            count_if(col("before") != reading).alias("changes"),
            min_by(reading, POSITION_COLUMN).alias("first"),
            max_by(reading, POSITION_COLUMN).alias("last"),
        )
    )
    sort_key = struct(*chunk_cols)
    key_stats = (
        chunk_stats.withColumn(
            "before",
            lag("last").over(Window.partitionBy(*KEY_COLUMNS).orderBy(*chunk_cols)),
        )
        .groupBy(*KEY_COLUMNS)
        .agg(
            F.sum("versions").alias("versions"),
            (F.sum("changes") + count_if(col("before") != col("first"))).alias(
                "changes"
            ),
            min_by("first", sort_key).alias("first"),
            max_by("last", sort_key).alias("last"),
            max_by("_source_file", sort_key).alias("last_source_file"),
        )
    )
    aliases = {"barrio": "barrio", "estado": "estado", "slots_libres": "slots"}
    first_last_cols = [
        col(version)[name].alias(f"{version}_{alias}")
        for name, alias in aliases.items()
        for version in ("first", "last")
    ]
    return key_stats.where(col("first") != col("last")).select(
        *KEY_COLUMNS, "versions", "changes", *first_last_cols, "last_source_file"
    )


def _sum_or_zero(column: Column) -> Column:
    return coalesce(F.sum(column), lit(0))
