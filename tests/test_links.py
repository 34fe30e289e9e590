"""Test each link resolution strategy against hand-checked URLs."""

from __future__ import annotations

import pytest

from dockmark.operators.notes import linking
from dockmark.operators.notes.metadata import extract_metadata
from dockmark.operators.notes.scan import scan_files
from tests.support import collect_tuples

OTHER_FILES = [
    "index.md",
    "shop/tools/index.md",
    "shop/tools/Pump.md",
    "routes/Map.pdf",
    "a/Twin.md",
    "b/Twin.md",
]

# Maps each link in shop/tools/Stand.md to its URL under the shortest, absolute and relative strategies.
EXPECTED_HREFS = {
    "[[Pump]]": ("../../shop/tools/Pump", "../../Pump", "./Pump"),
    "[[Twin]]": ("../../Twin", "../../Twin", "./Twin"),
    "[[index#First Steps!]]": (
        "../../#first-steps",
        "../../#first-steps",
        "./#first-steps",
    ),
    "[[shop/tools/index]]": ("../../shop/tools/", "../../shop/tools/", "./shop/tools/"),
    "[[Map.pdf#page=3]]": (
        "../../routes/Map.pdf#page=3",
        "../../Map.pdf#page=3",
        "./Map.pdf#page=3",
    ),
    "[[index.png]]": ("../../index.png", "../../index.png", "./index.png"),
    "[](../Pump.md#A%C3%B1o%201)": (
        "../../Pump#año-1",
        "../../Pump#año-1",
        "../Pump#año-1",
    ),
    "[](../../../)": ("../../", "../../", "../../../"),
    "[](/new%20folder/)": ("../../new-folder/", "../../new-folder/", "./new-folder/"),
}


@pytest.fixture(scope="module")
def listed(spark):
    rows = [
        ("shop/tools/Stand.md", " ".join(EXPECTED_HREFS)),
        *((path, "") for path in OTHER_FILES),
    ]
    return linking.with_links(
        extract_metadata(scan_files(spark.createDataFrame(rows, ["file_path", "body"])))
    )


def test_shortest_strategy_resolves_unique_file_names(listed):
    resolved_df = linking.resolve_shortest(listed, listed)
    assert dict(collect_tuples(resolved_df.select("link", "url"))) == {
        link: urls[0] for link, urls in EXPECTED_HREFS.items()
    }


@pytest.mark.parametrize(("strategy", "column"), [("absolute", 1), ("relative", 2)])
def test_path_strategies_resolve_from_root_or_note_folder(listed, strategy, column):
    resolved_df = linking.resolve_by_path(listed, listed, [strategy])
    assert dict(collect_tuples(resolved_df.select("link", "url"))) == {
        link: urls[column] for link, urls in EXPECTED_HREFS.items()
    }
