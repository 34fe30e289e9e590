"""Parse the lines of drop files into readings with lineage columns.

A ``lines`` DataFrame has ``source_file``, ``line_text``, ``arrived_at`` and ``_position``, a
numeric array that orders the lines within each file.
"""

from __future__ import annotations

import uuid
from datetime import datetime
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    inline,
    lit,
    ltrim,
    map_filter,
    regexp_extract,
    struct,
    substring,
    when,
)

from dockmark.functions import json_text
from dockmark.functions.json_nesting import flatten_json
from dockmark.functions.text import let
from dockmark.functions.times import as_utc, utc_date
from dockmark.operators.relational import with_non_inlined_column
from dockmark.operators.stations.columns import (
    EXTRA_FIELDS_COLUMN,
    PAYLOAD_COLUMNS,
    POSITION_COLUMN,
    STANDARD_COLUMNS,
)

# Captures the snapshot date (YYYYMMDD) from a drop file name.
DATE_IN_NAME = r"estaciones_(\d{8})"

_USUAL_LAYOUT = json_text.FixedLayoutParser(PAYLOAD_COLUMNS)
_BYTE_ORDER_MARK = "\ufeff"


def new_batch_id(run_time: datetime) -> str:
    """Generate a unique batch ID for the run that starts at ``run_time``."""
    return f"batch_{as_utc(run_time):%Y%m%d%H%M%S}_{uuid.uuid4().hex[:8]}"


def is_drop(source_file: Column) -> Column:
    """Return whether a path in the drop folder is a top-level ``.json`` file. Only these are ingested."""
    return source_file.endswith(".json") & ~source_file.contains("/")


def parse_file_date(source_file: Column, pattern: str = DATE_IN_NAME) -> Column:
    """Parse the snapshot date from a drop file name, returning null if it is missing or invalid."""
    digits = regexp_extract(source_file, pattern, 1)
    parts = substring(digits, 1, 4), substring(digits, 5, 2), substring(digits, 7, 2)
    return when(digits > "0001", concat_ws("-", *parts).try_cast("date"))


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Return the drop file lines that are not exactly one JSON object.

    The ``problem`` column is ``blank``, ``not_object`` (valid JSON of another type) or ``bad_json``.
    """
    flattened = col("_flat")
    error_type = (
        when(json_text.is_blank(flattened), "blank")
        .when(json_text.is_json_value(flattened), "not_object")
        .otherwise("bad_json")
    )
    matches_layout = _USUAL_LAYOUT.fits(_line_without_bom()).eqNullSafe(True)
    unmatched = _with_flat_line(
        lines.where(is_drop(col("source_file")) & ~matches_layout)
    )
    return unmatched.where(~json_text.is_json_object(flattened)).select(
        *lines.columns, error_type.alias("problem")
    )


def with_payload(lines: DataFrame) -> DataFrame:
    """Add ``is_object``, string payload columns and the extra fields map. Parsed values are null for non-object lines."""
    parsed = with_non_inlined_column(
        _with_spellings(lines), "_payload", _parse_payload()
    )
    return parsed.select(
        *lines.columns, col("_payload").isNotNull().alias("is_object"), "_payload.*"
    )


def _line_without_bom() -> Column:
    """Strip leading byte-order marks. Only some readers remove them, and parsing must be consistent across readers."""
    text = col("line_text")
    return when(
        text.startswith(_BYTE_ORDER_MARK), ltrim(text, lit(_BYTE_ORDER_MARK))
    ).otherwise(text)


def _with_flat_line(lines: DataFrame) -> DataFrame:
    return with_non_inlined_column(lines, "_flat", flatten_json(_line_without_bom()))


def _with_spellings(lines: DataFrame) -> DataFrame:
    return with_non_inlined_column(
        _with_flat_line(lines), "_spellings", _USUAL_LAYOUT.spellings(col("_flat.line"))
    )


@cache
def _parse_payload() -> Column:
    def build_payload_struct(fields: Column) -> Column:
        extra_fields = map_filter(fields, lambda name, _: ~name.isin(*STANDARD_COLUMNS))
        return when(
            fields.isNotNull(),
            struct(
                *(fields[name].alias(name) for name in PAYLOAD_COLUMNS),
                extra_fields.alias(EXTRA_FIELDS_COLUMN),
            ),
        )

    raw_tokens = col("_spellings")
    values = [
        _USUAL_LAYOUT.value(raw_tokens, name).alias(name) for name in PAYLOAD_COLUMNS
    ]
    fast_path = struct(
        *values,
        _USUAL_LAYOUT.other_fields(raw_tokens, except_for=STANDARD_COLUMNS).alias(
            EXTRA_FIELDS_COLUMN
        ),
    )
    fallback = let(
        json_text.parse_field_values(col("_flat"), keep_spacing=PAYLOAD_COLUMNS),
        build_payload_struct,
    )
    return when(_USUAL_LAYOUT.has_fitted(raw_tokens), fast_path).otherwise(fallback)


def with_lineage(
    lines: DataFrame, ingest_ts: Column, batch_id: str, date_pattern: str = DATE_IN_NAME
) -> DataFrame:
    """Add lineage columns. ``extraction_date`` falls back to the date of ``ingest_ts`` if the file date is unparseable."""
    return lines.withColumns(
        {
            "extraction_date": coalesce(
                parse_file_date(col("source_file"), date_pattern), utc_date(ingest_ts)
            ),
            "_ingest_ts": ingest_ts,
            "_source_file": col("source_file"),
            "_batch_id": lit(batch_id),
            "ingest_date": utc_date(ingest_ts),
        }
    )


def parse_readings(
    lines: DataFrame, ingest_ts: Column, batch_id: str, date_pattern: str = DATE_IN_NAME
) -> DataFrame:
    """Parse each JSON object line in the drop files into an unvalidated reading, skipping other lines."""
    parsed = with_payload(lines.where(is_drop(col("source_file")))).where("is_object")
    return with_lineage(parsed, ingest_ts, batch_id, date_pattern).select(
        *STANDARD_COLUMNS, EXTRA_FIELDS_COLUMN, POSITION_COLUMN
    )


def discover_schema(lines: DataFrame) -> DataFrame:
    """Return the line count, file count and first arrival time per top-level field and JSON type in the drop files."""
    raw_tokens = col("_spellings")
    fallback_types = json_text.infer_field_types(col("_flat"))
    types = when(
        _USUAL_LAYOUT.has_fitted(raw_tokens), _USUAL_LAYOUT.types(raw_tokens)
    ).otherwise(fallback_types)
    return (
        _with_spellings(lines.where(is_drop(col("source_file"))))
        .select(inline(types).alias("field", "json_type"), "source_file", "arrived_at")
        .groupBy("field", "json_type")
        .agg(
            count("*").alias("line_count"),
            count_distinct("source_file").alias("file_count"),
            F.min("arrived_at").alias("first_arrival"),
        )
    )
