"""Test the folder tree, folder listings, breadcrumbs and link graph on a hand-written site."""

from __future__ import annotations

from datetime import UTC, datetime

import pytest
from pyspark.sql.functions import col, reverse

from dockmark.operators.site import graph, tree
from tests.support import assert_same_rows, collect_tuples

CLOCK, JANUARY, MARCH = (datetime(2025, month, 1, tzinfo=UTC) for month in (6, 1, 3))

# Rows are (slug, file_path, title, modified_at). The "Tool Shed" and "far/away" folders have no index page.
PAGES = [
    ("welcome", "welcome.md", "Welcome", JANUARY),
    ("rides/index", "rides/index.md", "All rides", None),
    ("rides/route-10", "rides/route 10.md", "Route 10", MARCH),
    ("rides/route-9", "rides/route 9.md", "route 9", JANUARY),
    ("rides/undated", "rides/undated.md", "Ágora", None),
    ("rides/Tool-Shed/pump", "rides/Tool Shed/pump.md", "Floor-pump", MARCH),
    ("rides/far/away/end", "rides/far/away/end.md", "End", JANUARY),
    ("plain/index", "plain/index.md", "index", None),
    ("tags/repair", "tags/repair.md", "Repair", None),
]


@pytest.fixture(scope="module")
def pages(spark):
    return spark.createDataFrame(
        PAGES, "slug string, file_path string, title string, modified_at timestamp"
    )


def test_folders_are_inferred_and_named_from_index_page_or_path(pages):
    folders_df = (
        tree.build_folder_tree(pages)
        .where("is_folder")
        .select("node", "parent", "name", "file_path", "child_count")
    )
    assert_same_rows(
        collect_tuples(folders_df),
        [
            ("index", None, "", None, 4),
            ("rides/index", "index", "All rides", "rides/index.md", 5),
            ("rides/Tool-Shed/index", "rides/index", "Tool Shed", None, 1),
            ("rides/far/index", "rides/index", "far", None, 1),
            ("rides/far/away/index", "rides/far/index", "away", None, 1),
            ("plain/index", "index", "plain", "plain/index.md", 0),
            ("tags/index", "index", "tags", None, 1),
        ],
    )


def test_empty_site_has_only_root_node(pages):
    assert collect_tuples(
        tree.build_folder_tree(pages.limit(0)).select("node", "child_count")
    ) == [("index", 0)]


def test_listing_sorts_subfolders_first_with_dates_from_direct_children(pages):
    listing_df = (
        tree.build_folder_listing(pages, CLOCK)
        .where("folder = 'rides/index'")
        .orderBy("position")
    )
    expected = [
        ("far", CLOCK),
        ("Tool Shed", MARCH),
        ("Route 10", MARCH),
        ("route 9", JANUARY),
        ("Ágora", None),
    ]
    assert collect_tuples(listing_df.select("title", "modified_at")) == expected


def test_breadcrumbs_start_at_home_and_include_inferred_folders(pages):
    def get_breadcrumbs(slug):
        return collect_tuples(
            tree.build_breadcrumbs(pages)
            .where(col("slug") == slug)
            .orderBy("depth")
            .select("crumb", "href")
        )

    assert get_breadcrumbs("rides/index") == [("Home", "../"), ("All rides", "")]
    assert get_breadcrumbs("rides/Tool-Shed/pump") == [
        ("Home", "../../"),
        ("All rides", "../../rides/"),
        ("Tool Shed", "../../rides/Tool-Shed/"),
        ("Floor pump", ""),
    ]


def test_navigation_sorts_folders_first_then_in_natural_order(pages):
    nav_df = (
        tree.build_navigation_tree(pages)
        .where(col("parent").isin("index", "rides/index"))
        .orderBy("parent", "position")
    )
    expected = [
        "All rides",
        "plain",
        "Welcome",
        "far",
        "Tool Shed",
        "Ágora",
        "route 9",
        "Route 10",
    ]
    assert [name for (name,) in collect_tuples(nav_df.select("name"))] == expected


def test_navigation_prunes_hidden_subtrees_and_sorts_by_custom_label(pages):
    nav_df = tree.build_navigation_tree(
        pages, hidden_segments=["rides", "welcome"], label=reverse("name")
    )
    expected = [
        ("index", 1, "nialp"),
        ("index", 2, "sgat"),
        ("tags/index", 1, "riapeR"),
    ]
    assert_same_rows(
        collect_tuples(nav_df.select("parent", "position", "name")), expected
    )


def test_link_graph_excludes_removed_tags(spark):
    pages_df = spark.createDataFrame(
        [("a", ["a"], ["kept", "noise", "noise/loud"])], ["slug", "links", "tags"]
    )
    edges_df = graph.build_link_graph(pages_df, remove_tags=["noise"])
    assert_same_rows(
        collect_tuples(edges_df.select("dst")),
        [("a",), ("tags/kept",), ("tags/noise/loud",)],
    )
