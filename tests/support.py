"""Test helpers for reading, writing and comparing small tables."""

from __future__ import annotations

import json
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable
from datetime import UTC, datetime
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame


class Tables:
    """Expose each Parquet table in a folder as an attribute that returns a list of dicts."""

    def __init__(self, folder: str | Path):
        self.folder = Path(folder)

    def __getattr__(self, name: str) -> list[dict]:
        return pq.read_table(self.folder / f"{name}.parquet").to_pylist()


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect the rows of ``df`` as dicts with timezone-aware timestamps."""
    return df.toArrow().to_pylist()


def collect_tuples(df: DataFrame) -> list[tuple]:
    return [tuple(row.values()) for row in collect_dicts(df)]


def get_executed_plan(df: DataFrame) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_scanned_rows(df: DataFrame) -> int:
    """Execute ``df`` and return the total number of rows output by its Parquet scans."""

    def sum_scan_rows(node) -> int:
        name = node.nodeName()
        if name == "AdaptiveSparkPlan" or name.endswith("QueryStage"):
            return sum_scan_rows(
                node.executedPlan() if name == "AdaptiveSparkPlan" else node.plan()
            )
        row_count = (
            node.metrics().apply("numOutputRows").value()
            if name.startswith("Scan parquet")
            else 0
        )
        return row_count + sum(
            sum_scan_rows(node.children().apply(i))
            for i in range(node.children().size())
        )

    df.collect()
    return sum_scan_rows(df._jdf.queryExecution().executedPlan())


def make_drop_line(station_id: str | None, free_slots: object, **fields: object) -> str:
    """Build a JSON line for a drop file, with valid defaults that ``fields`` can override."""
    return json.dumps(
        {
            "id": station_id,
            "barrio": "Centro",
            "estado": "libre",
            "slots_libres": free_slots,
        }
        | fields
    )


def write_files(folder: Path, files: dict[str, str]) -> str:
    for name, text in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(text.encode())
    return str(folder)


def write_drops(folder: Path, drops: dict[str, list[str]]) -> str:
    return write_files(
        folder, {name: "\n".join(lines) for name, lines in drops.items()}
    )


def group(rows: Iterable, key: Callable) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return dict(groups)


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows are equal as multisets, comparing floats to nine significant digits."""
    actual_counts = Counter(map(_round_if_float, actual))
    expected_counts = Counter(map(_round_if_float, expected))
    unexpected = sorted(actual_counts - expected_counts, key=repr)
    missing = sorted(expected_counts - actual_counts, key=repr)
    assert (
        not unexpected and not missing
    ), f"{len(unexpected)} unexpected rows: {unexpected[:2]}\n{len(missing)} missing rows:    {missing[:2]}"


def _round_if_float(value):
    if isinstance(value, list | tuple):
        return tuple(map(_round_if_float, value))
    if isinstance(value, datetime):
        return value.astimezone(UTC).isoformat()
    return float(f"{value:.9g}") if isinstance(value, float) else value
