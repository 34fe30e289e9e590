"""Tests for building a site from an on-disk folder of synthetic notes."""

from __future__ import annotations

import json
from datetime import UTC, datetime
from pathlib import Path
from xml.etree import ElementTree

import pytest

from dockmark.operators.notes.records import (
    build_content_index,
    parse_records,
    with_page_text,
)
from dockmark.operators.notes.scan import scan_files
from dockmark.plans.site_build import SiteSettings, build_site, read_site_table
from dockmark.sources import feeds
from dockmark.sources.content_folder import read_content_folder
from tests.naive import notes as naive
from tests.support import Tables, assert_same_rows, collect_tuples, write_files

BUILD_TIME = datetime(2025, 4, 1, 6, tzinfo=UTC)
SITEMAP_NAMESPACE = "{http://www.sitemaps.org/schemas/sitemap/0.9}"
CONTENT = {
    "index.md": "---\ntitle: Home & <more>\ndate: 2024-01-01\npublish: true\n---\nSee [[Año uno]].",
    "guides/deep/_index.md": "---\ndate: 2024-02-01\n---\n",
    "guides/Año uno.md": "---\ndate: 2024-03-01\naliases: [first]\n---\nAbout #bikes/repair here.",
    "guides/broken.md": "---\ntitle: [unclosed\n---\nStill built.",
    "guides/withheld.md": "---\ndraft: true\naliases: [withheld-alias]\n---\n#withheld",
    "private/withheld.md": "#withheld",
    ".trash/withheld.md": "#withheld",
    "guides/map.png": "not really an image",
}


@pytest.fixture(scope="module")
def content(tmp_path_factory):
    return write_files(tmp_path_factory.mktemp("content"), CONTENT)


@pytest.fixture(scope="module")
def output(tmp_path_factory):
    return str(tmp_path_factory.mktemp("site"))


@pytest.fixture(scope="module")
def built(spark, content, output):
    return Path(build_site(spark, content, output, BUILD_TIME))


def test_folder_scan_matches_reference_table_scan(spark, odd_dir, tmp_path):
    tables = Tables(odd_dir)
    bodies = {row["file_path"]: row["body"] or "" for row in tables.vault_files}
    folder = write_files(tmp_path / "my notes 100%", bodies)
    scanned_df = scan_files(read_content_folder(spark, folder)).select(
        "file_path", "kind", "source"
    )
    assert_same_rows(collect_tuples(scanned_df), naive.vault_scan(tables))


def test_ignore_patterns_are_globs_relative_to_content_root(spark):
    included_paths = [
        "private/a.md",
        "a/old1/b.md",
        "old/b.md",
        "a/b.tmp.md",
        "a+b/c.md",
    ]
    ignored_paths = [
        "old1/a.md",
        "old2/deep/a.png",
        "x.tmp",
        "a/b/x.tmp",
        "wip/a.md",
        "a/wip/b/c.md",
        "a+b/one (1).md",
    ]
    files_df = spark.createDataFrame(
        [(path, "") for path in included_paths + ignored_paths],
        "file_path string, body string",
    )
    scanned_df = scan_files(files_df, ["old?", "**/*.tmp", "**/wip/", "a+b/one (1).md"])
    assert {row["file_path"] for row in scanned_df.collect()} == set(included_paths)
    assert scan_files(files_df, []).count() == len(included_paths + ignored_paths)


@pytest.mark.parametrize(
    ("strategy", "targets"),
    [
        ("shortest", ["e", "f/", "x/d"]),
        ("absolute", ["d", "e", "f/"]),
        ("relative", ["a/b/d", "a/b/f/", "a/e"]),
    ],
)
def test_links_resolve_with_configured_strategy(spark, strategy, targets):
    files_df = spark.createDataFrame(
        [("a/b/c.md", "[[d]] [[../e]] [](f/)"), ("x/d.md", "")], ["file_path", "body"]
    )
    index_df = build_content_index(parse_records(scan_files(files_df), strategy))
    assert collect_tuples(index_df.where("slug = 'a/b/c'").select("links")) == [
        (targets,)
    ]


def test_content_index_is_json_with_resolved_links(built):
    lines = [
        line
        for part in built.glob("content_index/part-*")
        for line in part.read_text("utf-8").splitlines()
    ]
    index = {entry["slug"]: entry for entry in map(json.loads, lines)}
    assert index.keys() == {
        "index",
        "guides/deep/index",
        "guides/Año-uno",
        "guides/broken",
    }
    assert (index["index"]["links"], index["index"]["content"]) == (
        ["guides/Año-uno"],
        "See Año uno.",
    )
    assert index["guides/Año-uno"]["links"] == ["tags/bikes/repair"]


def test_listings_and_redirects_are_stored(spark, built):
    def read_sorted_rows(table_name, *columns):
        return sorted(
            collect_tuples(spark.read.parquet(str(built / table_name)).select(*columns))
        )

    assert read_sorted_rows("folder_listings", "position", "title") == [
        (1, "_index"),
        (2, "broken"),
        (3, "Año uno"),
    ]
    assert read_sorted_rows("tag_listings", "tag", "slug") == [
        ("bikes", "guides/Año-uno"),
        ("bikes/repair", "guides/Año-uno"),
    ]
    assert read_sorted_rows("redirects", "alias_slug", "redirect_url") == [
        ("first", "./guides/Año-uno")
    ]


def test_sitemap_and_feed_are_well_formed(built):
    sitemaps = [
        ElementTree.parse(part).getroot() for part in built.glob("sitemap/part-*")
    ]
    assert {sitemap.tag for sitemap in sitemaps} == {f"{SITEMAP_NAMESPACE}urlset"}
    lastmod_by_url = {
        url.findtext(f"{SITEMAP_NAMESPACE}loc"): url.findtext(
            f"{SITEMAP_NAMESPACE}lastmod"
        )
        for sitemap in sitemaps
        for url in sitemap
    }
    assert len(lastmod_by_url) == 4
    assert (
        lastmod_by_url["https://notes.example.org/guides/A%C3%B1o-uno"]
        == "2024-03-01T00:00:00.000Z"
    )
    sitemap_urls = {
        entry.text
        for entry in ElementTree.parse(built / "sitemap.xml").iter(
            f"{SITEMAP_NAMESPACE}loc"
        )
    }
    assert sitemap_urls == {
        f"https://notes.example.org/sitemap/{part.name}"
        for part in built.glob("sitemap/part-*")
    }

    (feed,) = [ElementTree.parse(part).getroot() for part in built.glob("feed/*.xml")]
    assert (feed.tag, feed.get("version")) == ("rss", "2.0")
    assert [(field.tag, field.text) for field in feed.findall("channel/item")[-1]] == [
        ("title", "Home & <more>"),
        ("link", "https://notes.example.org/"),
        ("guid", "https://notes.example.org/"),
        ("description", "See Año uno."),
        ("pubDate", "Mon, 01 Jan 2024 00:00:00 GMT"),
    ]


def test_drafts_and_ignored_files_are_excluded_from_outputs(spark, built):
    for part in [*built.glob("*/part-*"), built / "feed" / feeds.FEED_NAME]:
        text = (
            str(spark.read.parquet(str(part)).collect())
            if part.suffix == ".parquet"
            else part.read_text("utf-8")
        )
        assert "withheld" not in text


def test_rebuild_replaces_previous_build(spark, built, content, output):
    build_site(
        spark, content, output, BUILD_TIME, settings=SiteSettings(require_opt_in=True)
    )
    manifest_df = read_site_table(spark, output, "manifest").select(
        "kind", "output_path"
    )
    expected = [
        ("page", "index.html"),
        ("tag", "tags/index.html"),
        ("asset", "guides/map.png"),
    ]
    assert_same_rows(collect_tuples(manifest_df), expected)


def test_rebuild_unpublishes_new_draft_only_on_success(spark, tmp_path, monkeypatch):
    def build(body):
        content_dir = write_files(
            tmp_path / "content", {"plan.md": body, "other.md": "Stays."}
        )
        build_site(spark, content_dir, str(output_dir), BUILD_TIME)

    def find_embargoed_files():
        return [
            path
            for path in output_dir.rglob("*")
            if path.is_file() and b"embargoed" in path.read_bytes()
        ]

    output_dir = tmp_path / "site"
    draft_body = "---\ndraft: true\n---\nThe embargoed plan."
    build("The embargoed plan.")
    assert find_embargoed_files()
    with monkeypatch.context() as patched, pytest.raises(ZeroDivisionError):
        patched.setattr(feeds, "write_feed", lambda *_: 1 / 0)
        build(draft_body)
    assert read_site_table(spark, str(output_dir), "pages").count() == 2
    build(draft_body)
    assert collect_tuples(
        read_site_table(spark, str(output_dir), "pages").select("slug")
    ) == [("other",)]
    assert not find_embargoed_files() and len(list(output_dir.glob("_versions/*"))) == 1


def test_build_respects_gitignore_and_date_priority_settings(spark, tmp_path):
    bodies = {
        ".gitignore": "local/",
        "local/a.md": "",
        "b.md": "---\ndate: 2024-01-01\n---",
    }
    committed_at = datetime(2025, 2, 2, tzinfo=UTC)
    commits_df = spark.createDataFrame(
        [("b.md", committed_at)], "file_path string, committed_at timestamp"
    )
    settings = SiteSettings(use_gitignore=True, date_priority=("history", "header"))
    build_site(
        spark,
        write_files(tmp_path / "content", bodies),
        f"{tmp_path}/site",
        BUILD_TIME,
        commits_df,
        settings,
    )
    pages_df = read_site_table(spark, f"{tmp_path}/site", "pages").select(
        "slug", "created_at", "modified_at"
    )
    assert collect_tuples(pages_df) == [
        ("b", datetime(2024, 1, 1, tzinfo=UTC), committed_at)
    ]


def test_content_index_can_exclude_empty_notes(spark):
    files_df = spark.createDataFrame(
        [("full.md", "Text."), ("empty.md", "%%only a comment%%")],
        ["file_path", "body"],
    )
    parsed_df = with_page_text(parse_records(scan_files(files_df)))
    assert build_content_index(parsed_df).count() == 2
    assert collect_tuples(
        build_content_index(parsed_df, include_empty=False).select("slug")
    ) == [("full",)]


def test_large_sitemap_is_split_at_protocol_url_limit(spark, tmp_path):
    entries_df = spark.range(50_001, numPartitions=1).selectExpr(
        "string(id) AS loc", "'2025' AS lastmod"
    )
    feeds.write_sitemap(entries_df, f"{tmp_path}/sitemap")
    assert sorted(
        len(ElementTree.parse(part).getroot())
        for part in tmp_path.glob("sitemap/part-*")
    ) == [1, 50_000]


def test_feed_text_round_trips_through_xml(spark, tmp_path):
    titles = [
        "",
        " ",
        " a\tb\n",
        "a\r\nb",
        "</channel>",
        "]]>",
        "&amp;",
        "null",
        "🚲",
        "bell\a",
    ]
    items = [
        (position, title, "link", title, "date")
        for position, title in enumerate(titles, 1)
    ]
    schema = (
        "position int, title string, link string, description string, pub_date string"
    )
    feeds.write_feed(
        spark.createDataFrame(items, schema),
        f"{tmp_path}/feed",
        "Notes",
        "https://example.org",
    )
    actual_titles = [
        row[1] for row in collect_tuples(feeds.read_feed(spark, f"{tmp_path}/feed"))
    ]
    assert actual_titles == [*titles[:-1], "bell\N{REPLACEMENT CHARACTER}"]
