"""Bronze history table: the latest raw row per station and day, valid or not, stored as strings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, col, split, when

from dockmark.functions.names import quoted
from dockmark.functions.times import format_timestamp, parse_date, parse_timestamp
from dockmark.operators.relational import dedup_latest
from dockmark.operators.stations.columns import (
    KEY_COLUMNS,
    LINEAGE_COLUMNS,
    PAYLOAD_COLUMNS,
    POSITION_COLUMN,
    STANDARD_COLUMNS,
)
from dockmark.operators.stations.quality import (
    ARRIVAL_ORDER,
    Rule,
    select_valid_readings,
    validate,
)

# Placeholders that pandas produces for missing values when a column is cast to string.
MISSING_VALUE_TEXTS = ("nan", "None")


def merge_history(
    history: DataFrame, batch: DataFrame, gather_by: str | None = None
) -> DataFrame:
    """Upsert ``batch`` into ``history``, matching columns by name and adding new columns to the schema.

    On a tie, a new row replaces an existing row that has no position. See :func:`dedup_latest` for ``gather_by``.
    """
    return _dedup_history(
        history.unionByName(batch, allowMissingColumns=True), history.columns, gather_by
    )


def recover_clean_readings(
    history: DataFrame, extra_rules: Sequence[Rule] = ()
) -> DataFrame:
    """Rebuild silver rows from the history for days whose drop files are gone. Rows with an unparseable date are skipped.

    The history keeps the latest row per key even if it is invalid, in which case that key has no clean reading.
    """
    dated = history.where(col("extraction_date").isNotNull())
    return _dedup_history(
        select_valid_readings(validate(dated, extra_rules)), history.columns
    ).drop(POSITION_COLUMN, "ingest_date")


def _dedup_history(
    df: DataFrame, existing_columns: Sequence[str], gather_by: str | None = None
) -> DataFrame:
    """Keep the latest row per key, breaking arrival ties by value so the result is independent of partitioning."""
    arrival_columns = [name for name in ARRIVAL_ORDER if name in df.columns]
    extra_columns = map(
        quoted, sorted(set(existing_columns) - {*STANDARD_COLUMNS, POSITION_COLUMN})
    )
    order_by = [
        *arrival_columns,
        "barrio",
        "estado",
        "slots_libres",
        *extra_columns,
        "ingest_date",
        "_batch_id",
    ]
    return dedup_latest(df, KEY_COLUMNS, order_by, gather_by)


def to_text(history: DataFrame) -> DataFrame:
    """Serialize all columns to strings so that changes in the feed cannot break the stored schema."""
    string_columns = {
        name: col(name).cast("string")
        for name in (*PAYLOAD_COLUMNS, "extraction_date", "ingest_date")
    }
    string_columns["_ingest_ts"] = format_timestamp(col("_ingest_ts"))
    if POSITION_COLUMN in history.columns:
        string_columns[POSITION_COLUMN] = array_join(POSITION_COLUMN, ":")
    return history.withColumns(string_columns)


def from_text(history: DataFrame) -> DataFrame:
    """Deserialize the output of :func:`to_text`. Unparseable timestamps and dates become null; no rows are dropped."""
    typed_columns = {
        name: parse_date(col(name)) for name in ("extraction_date", "ingest_date")
    }
    typed_columns["_ingest_ts"] = parse_timestamp(col("_ingest_ts"))
    if POSITION_COLUMN in history.columns:
        typed_columns[POSITION_COLUMN] = split(POSITION_COLUMN, ":").cast(
            "array<bigint>"
        )
    return history.withColumns(typed_columns)


def restore_nulls(history: DataFrame) -> DataFrame:
    """Replace missing-value placeholders in payload columns with nulls."""
    payload = {
        name: col(quoted(name))
        for name in history.columns
        if name not in (*LINEAGE_COLUMNS, "ingest_date")
    }
    return history.withColumns(
        {
            name: when(~column.isin(*MISSING_VALUE_TEXTS), column)
            for name, column in payload.items()
        }
    )
