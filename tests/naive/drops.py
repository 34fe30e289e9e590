"""Pure-Python reference implementation of the station pipeline."""

from __future__ import annotations

import json
import re
from collections import Counter
from contextlib import suppress
from datetime import UTC, date, datetime

from dockmark.queries.clock import EARLIER_RUN_TIME, RUN_TIME
from tests.support import Tables, group

PAYLOAD_COLUMNS = ("id", "barrio", "estado", "slots_libres")
STANDARD_COLUMNS = (
    *PAYLOAD_COLUMNS,
    "extraction_date",
    "ingest_date",
    "_ingest_ts",
    "_source_file",
    "_batch_id",
)
READING_COLUMNS = ("id", "extraction_date", "barrio", "estado", "slots_libres")
JSON_TYPES = {
    str: "string",
    int: "number",
    float: "number",
    bool: "boolean",
    list: "array",
    dict: "object",
}


def select_columns(rows, *columns):
    return [tuple(row.get(column) for column in columns) for row in rows]


def is_drop(name):
    return name.endswith(".json") and "/" not in name


def problem(text):
    if not (text or "").strip(" \t\r\n"):
        return "blank"
    try:
        return None if isinstance(json.loads(text), dict) else "not_object"
    except ValueError:
        return "bad_json"


def members(text):
    """Map each top-level key of a JSON object to its parsed value and raw JSON text."""
    decoder, fields = json.JSONDecoder(), {}
    remaining = text.strip()[1:].lstrip()
    while not remaining.startswith("}"):
        name, end = decoder.raw_decode(remaining)
        remaining = remaining[end:].lstrip()[1:].lstrip()
        value, end = decoder.raw_decode(remaining)
        fields[name] = value, remaining[:end]
        remaining = remaining[end:].lstrip().removeprefix(",").lstrip()
    return fields


def minify_json(written):
    chars, in_string, escaped = [], False, False
    for char in written:
        if in_string or not char.isspace():
            chars.append(char)
        if char == '"' and not escaped:
            in_string = not in_string
        escaped = char == "\\" and not escaped
    return "".join(chars)


def parse_file_date(name):
    with suppress(ValueError, TypeError):
        digits = re.search("estaciones_([0-9]{8})", name)[1]
        return date(int(digits[:4]), int(digits[4:6]), int(digits[6:]))


def ingest(lines, clock=None):
    """Parse lines into readings timestamped with ``clock`` (batch) or, if omitted, their arrival time (streaming)."""
    rows = []
    for line in lines:
        if is_drop(line["source_file"]) and not problem(line["line_text"]):
            ingest_ts = clock or line["arrived_at"]
            row = dict.fromkeys(PAYLOAD_COLUMNS)
            for name, (value, raw_json) in members(line["line_text"]).items():
                serialized = (
                    raw_json if name in PAYLOAD_COLUMNS else minify_json(raw_json)
                )
                row[name] = value if isinstance(value, str | None) else serialized
            row["fields"] = dict(row)
            row["extraction_date"] = (
                parse_file_date(line["source_file"]) or ingest_ts.date()
            )
            row.update(
                _ingest_ts=ingest_ts,
                _source_file=line["source_file"],
                ingest_date=ingest_ts.date(),
            )
            rows.append(row | {"line_id": line["line_id"]})
    return rows


def number(text):
    text = (text or "").strip(" \t\n\r\f\v")
    with suppress(ValueError):
        if set(text) <= set("0123456789+-.eE") and abs(float(text)) < 2**63:
            return float(text)


def reasons(row):
    value = number(row["slots_libres"])
    checks = {
        "estado_invalido": row["estado"] not in ("libre", "ocupado"),
        "slots_no_numerico": value is None,
        "slots_negativo": value is not None and value < 0,
    }
    return ";".join(code for code, failed in checks.items() if failed)


def get_latest_readings(rows):
    order_by = (
        "_ingest_ts",
        "_source_file",
        "line_id",
        "barrio",
        "estado",
        "slots_libres",
        "operador",
        "ingest_date",
    )

    def nulls_first_key(row):
        return [(row.get(column) is not None, row.get(column)) for column in order_by]

    return [
        max(versions, key=nulls_first_key)
        for versions in group(rows, lambda r: (r["id"], r["extraction_date"])).values()
    ]


def silver(rows):
    return get_latest_readings(
        row | {"slots_libres": int(number(row["slots_libres"]))}
        for row in rows
        if not reasons(row)
    )


def gold(silver_rows):
    by_district = group(
        (row for row in silver_rows if row["barrio"] is not None),
        lambda row: row["barrio"],
    )
    return [
        (
            barrio,
            round(sum(row["slots_libres"] for row in rows) / len(rows) * 100) / 100,
            len(rows),
        )
        for barrio, rows in sorted(by_district.items())
    ]


def history(tables):
    def try_parse(text, pattern, convert):
        with suppress(ValueError):
            return convert(text) if re.fullmatch(pattern, text) else None

    rows = tables.bronze_history
    for row in rows:
        row.update(
            {
                column: None
                for column in (*PAYLOAD_COLUMNS, "operador")
                if row[column] in ("nan", "None")
            }
        )
        for column in ("extraction_date", "ingest_date"):
            row[column] = try_parse(row[column], r"\d{4}-\d\d-\d\d", date.fromisoformat)
        row["_ingest_ts"] = try_parse(
            row["_ingest_ts"],
            r".{10} .{8}(\.\d+)?[+-]\d\d:\d\d",
            lambda t: datetime.fromisoformat(t).astimezone(UTC),
        )
    return rows


def station_count(rows):
    return len({row["id"] for row in rows} - {None})


def get_partition_stats(bronze_rows, runs):
    """Return row and station counts per layer and partition after applying each (clock, lines) run."""
    entries, silver_rows = [], []
    for clock, lines in runs:
        rows = ingest(lines, clock)
        bronze_rows = get_latest_readings(bronze_rows + rows) if rows else bronze_rows
        silver_rows = silver(rows) or silver_rows
        entries += [("quarantine", clock.date(), row) for row in rows if reasons(row)]
        entries += [("gold", clock.date(), None) for _ in gold(silver(rows))]
    entries += [("bronze", row["ingest_date"], row) for row in bronze_rows]
    entries += [("silver", row["extraction_date"], row) for row in silver_rows]
    return [
        (
            layer,
            day,
            len(partition),
            None if layer == "gold" else station_count(row for _, _, row in partition),
        )
        for (layer, day), partition in group(entries, lambda entry: entry[:2]).items()
    ]


def malformed_lines(tables: Tables):
    lines = [
        line | {"problem": problem(line["line_text"])} for line in tables.drop_lines
    ]
    malformed = [
        line for line in lines if is_drop(line["source_file"]) and line["problem"]
    ]
    return select_columns(malformed, "line_id", "source_file", "problem", "line_text")


def drop_schema_discovery(tables: Tables):
    field_occurrences = [
        line | {"field": (name, JSON_TYPES.get(type(value), "null"))}
        for line in tables.drop_lines
        if is_drop(line["source_file"]) and not problem(line["line_text"])
        for name, (value, _) in members(line["line_text"]).items()
    ]
    return [
        (
            *field,
            len(lines),
            len({line["source_file"] for line in lines}),
            min(line["arrived_at"] for line in lines),
        )
        for field, lines in group(field_occurrences, lambda line: line["field"]).items()
    ]


def drop_ingest(tables: Tables):
    return select_columns(
        ingest(tables.drop_lines, RUN_TIME),
        *PAYLOAD_COLUMNS,
        "extraction_date",
        "_ingest_ts",
        "_source_file",
    )


def run_metrics(tables: Tables):
    rows = ingest(tables.drop_lines, RUN_TIME)
    silver_rows = silver(rows)
    invalid_count = sum(bool(reasons(row)) for row in rows)
    extraction_dates = [row["extraction_date"] for row in silver_rows]
    file_count = len({row["_source_file"] for row in silver_rows})
    counts = (
        len(rows),
        len(silver_rows),
        invalid_count,
        len(rows) - len(silver_rows) - invalid_count,
    )
    return [
        (
            *counts,
            file_count,
            min(extraction_dates, default=None),
            max(extraction_dates, default=None),
        )
    ]


def drop_file_audit(tables: Tables):
    silver_counts = Counter(
        row["_source_file"] for row in silver(ingest(tables.drop_lines, RUN_TIME))
    )
    for name, lines in group(
        tables.drop_lines, lambda line: line["source_file"]
    ).items():
        rows = ingest(lines, RUN_TIME)
        invalid_count = sum(bool(reasons(row)) for row in rows)
        date_fields = (
            parse_file_date(name) or RUN_TIME.date(),
            parse_file_date(name) is not None,
        )
        counts = (
            len(lines) - len(rows),
            invalid_count,
            len(rows) - invalid_count - silver_counts[name],
            silver_counts[name],
        )
        yield name, is_drop(name), len(lines), *(
            (*date_fields, *counts) if is_drop(name) else [None] * 6
        )


def bronze_restore(tables: Tables):
    lineage_columns = (
        "extraction_date",
        "_ingest_ts",
        "_source_file",
        "_batch_id",
        "ingest_date",
    )
    return select_columns(
        history(tables), *PAYLOAD_COLUMNS, "operador", *lineage_columns
    )


def silver_backfill(tables: Tables):
    dated_rows = [row for row in history(tables) if row["extraction_date"]]
    return select_columns(
        silver(dated_rows), *READING_COLUMNS, "_ingest_ts", "_source_file"
    )


def bronze_upsert(tables: Tables):
    merged = get_latest_readings(history(tables) + ingest(tables.drop_lines, RUN_TIME))
    return select_columns(
        merged,
        *READING_COLUMNS,
        "operador",
        "_ingest_ts",
        "_source_file",
        "ingest_date",
    )


def silver_extra_fields(tables: Tables):
    return [
        (row["id"], row["extraction_date"], name, value)
        for row in silver(ingest(tables.drop_lines, RUN_TIME))
        for name, value in row["fields"].items()
        if value is not None and name.lower() not in STANDARD_COLUMNS
    ]


def station_etl_run(tables: Tables):
    return [row[:2] for row in gold(silver(ingest(tables.drop_lines, RUN_TIME)))]


def availability_report(tables: Tables):
    silver_rows = silver(ingest(tables.drop_lines, RUN_TIME))
    if not silver_rows:
        return []
    ((read_count, valid_count, invalid_count, _, _, start_date, end_date),) = (
        run_metrics(tables)
    )
    status_counts = Counter(row["estado"] for row in silver_rows)
    sections = {
        "1": [
            ("Total Registros Leídos", read_count),
            ("Registros Válidos", valid_count),
            ("Registros en Cuarentena", invalid_count),
        ],
        "3.1": [row[:2] for row in gold(silver_rows)],
        "3.2": sorted(status_counts.items(), key=lambda item: (-item[1], item[0])),
    }
    return [
        (
            "2",
            1,
            "Fuentes de Datos",
            None,
            ", ".join(sorted({row["_source_file"] for row in silver_rows})),
        ),
        ("2", 2, "Periodo Analizado", None, f"De {start_date} a {end_date}"),
        *(
            (section, position, label, float(value), None)
            for section, metrics in sections.items()
            for position, (label, value) in enumerate(metrics, 1)
        ),
    ]


def gold_snapshots(tables: Tables):
    first_run_lines = [
        line for line in tables.drop_lines if line["arrived_at"] < EARLIER_RUN_TIME
    ]
    runs = (EARLIER_RUN_TIME, first_run_lines), (RUN_TIME, tables.drop_lines)
    return [
        (clock.date(), *row[:2])
        for clock, lines in runs
        for row in gold(silver(ingest(lines, clock)))
    ]


def etl_rerun_new_drops(tables: Tables):
    batches = group(
        tables.drop_lines, lambda line: line["arrived_at"] < EARLIER_RUN_TIME
    )
    runs = [
        (EARLIER_RUN_TIME, batches.get(True, [])),
        (RUN_TIME, batches.get(False, [])),
    ]
    return [row[:3] for row in get_partition_stats([], runs)]


def etl_restart(tables: Tables):
    return get_partition_stats(history(tables), [(RUN_TIME, tables.drop_lines)])


def stream_bronze_upsert(tables: Tables):
    merged = get_latest_readings(history(tables) + ingest(tables.drop_lines))
    return select_columns(
        merged, *READING_COLUMNS, "_ingest_ts", "_source_file", "ingest_date"
    )


def stream_drops_to_silver(tables: Tables):
    return select_columns(
        silver(ingest(tables.drop_lines)),
        *READING_COLUMNS,
        "_ingest_ts",
        "_source_file",
    )


def stream_quarantine(tables: Tables):
    by_date_and_reason = group(
        ingest(tables.drop_lines), lambda row: (row["ingest_date"], reasons(row))
    )
    return [
        (
            ingest_date,
            reason,
            len(rows),
            station_count(rows),
            min(row["extraction_date"] for row in rows),
        )
        for (ingest_date, reason), rows in by_date_and_reason.items()
        if reason
    ]


def stream_gold_availability(tables: Tables):
    return gold(silver(ingest(tables.drop_lines)))
