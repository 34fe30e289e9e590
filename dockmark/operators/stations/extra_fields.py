"""Schema drift handling: extra fields are processed as one map and stored as separate columns."""

from __future__ import annotations

import re
import zlib
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, inline, lit, map_keys, struct

from dockmark.operators.stations.columns import (
    EXTRA_FIELDS_COLUMN,
    KEY_COLUMNS,
    STANDARD_COLUMNS,
)

_FIELD_NAME = "field"
_PLAIN_NAME = re.compile(r"[^\W_][\w -]*")


def discover_fields(readings: DataFrame) -> list[str]:
    """Return the sorted names of all extra fields in ``readings``, to be pivoted into columns."""
    return sorted(
        row[0]
        for row in readings.select(explode(map_keys(EXTRA_FIELDS_COLUMN)))
        .distinct()
        .collect()
    )


def pivot_extra_fields(
    readings: DataFrame, fields: Sequence[str], existing_columns: Collection[str] = ()
) -> DataFrame:
    """Pivot the extra fields map into string columns aligned with ``existing_columns``.

    Spark column names are case-insensitive, and the ``_`` prefix is reserved for internal columns.
    A conflicting field name gets a checksum suffix; the original name is kept in the column metadata.
    """
    extra_fields = col(EXTRA_FIELDS_COLUMN)
    used_names = {
        name.lower() for name in (*STANDARD_COLUMNS, "run_date", *existing_columns)
    }
    columns = []
    for name in fields:
        is_available = name in existing_columns or name.lower() not in used_names
        column_name = (
            name
            if is_available and _PLAIN_NAME.fullmatch(name)
            else _unique_column_name(name)
        )
        used_names.add(column_name.lower())
        columns.append(
            extra_fields[name].alias(column_name, metadata={_FIELD_NAME: name})
        )
    return readings.select("*", *columns).drop(EXTRA_FIELDS_COLUMN)


def _unique_column_name(name: str) -> str:
    sanitized = re.sub(r"\W", "_", name)
    return f"{sanitized}_{zlib.crc32(name.encode()):08x}"


def unpivot_extra_fields(wide_df: DataFrame) -> DataFrame:
    """Unpivot a wide table into one row per reading and non-null extra field.

    Case variants of standard fields, such as ``Estado``, are excluded.
    """
    entries = array(
        *(
            struct(
                lit(column.metadata[_FIELD_NAME]).alias("key"),
                col(column.name).alias("value"),
            )
            for column in wide_df.schema
            if _FIELD_NAME in column.metadata
        )
    ).cast("array<struct<key:string,value:string>>")
    long_df = wide_df.select(
        *KEY_COLUMNS, inline(entries).alias("field", "field_value")
    )
    return long_df.where(
        col("field_value").isNotNull()
        & ~col("field").rlike(rf"(?i)\A(?:{'|'.join(STANDARD_COLUMNS)})\z")
    )
