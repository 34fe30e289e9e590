"""Fuzz tests comparing ingestion with Python's JSON parser on randomly corrupted synthetic lines."""

from __future__ import annotations

from random import Random

import pytest

from dockmark.queries import drops
from tests.naive import drops as naive
from tests.odd_tables import TIMESTAMPS, write_table
from tests.support import Tables, assert_same_rows, make_drop_line, collect_tuples

VALID_LINES = [
    make_drop_line("7", 12),
    make_drop_line("8", -0.5, barrio='Ñu "a" \\ b', bateria=80),
    make_drop_line(None, float("nan"), nota="x\ty"),
    make_drop_line("9", float("-inf"), sensor={"t": [1e100, {"ok": True}]}, nota=None),
]
CORRUPTION_TOKENS = [
    *"{}[]\",:\\ \t\r\f\x00+-.0e1u'/",
    "",
    "",
    "",
    "null",
    "INF",
    "-INF",
    "+Infinity",
    ', "id": 1',
]


@pytest.fixture(scope="module")
def damaged_dir(spark, tmp_path_factory):
    rng = Random(3)

    def corrupt(text):
        for _ in range(rng.choice([1, 1, 2])):
            offset = rng.randrange(len(text) + 1)
            text = (
                text[:offset]
                + rng.choice(CORRUPTION_TOKENS)
                + text[offset + rng.randrange(4) :]
            )
        return text

    folder = tmp_path_factory.mktemp("damaged")
    lines = [
        (line_id, "a.json", TIMESTAMPS[0], corrupt(rng.choice(VALID_LINES)))
        for line_id in range(20_000)
    ]
    write_table(folder, "drop_lines", lines)
    return str(folder)


@pytest.mark.parametrize(
    "name", ["malformed_lines", "drop_ingest", "drop_schema_discovery"]
)
def test_matches_python_json_parser(spark, damaged_dir, name):
    actual_df = getattr(drops, name)(spark, damaged_dir).drop("_batch_id")
    assert_same_rows(
        collect_tuples(actual_df), getattr(naive, name)(Tables(damaged_dir))
    )
