"""Test parsing of raw HTML, reference links, setext headings and hosted media on hand-checked notes."""

from __future__ import annotations

import pytest

from dockmark.operators.notes import linking, other_links
from dockmark.operators.notes.metadata import extract_metadata
from dockmark.operators.notes.players import extract_hosted_media
from dockmark.operators.notes.scan import scan_files
from dockmark.operators.notes.sections import extract_sections
from dockmark.workspace import checkpoint
from tests.support import assert_same_rows, collect_tuples


@pytest.fixture
def listed(spark):
    def build_notes(*lines, others=()):
        rows = [("note.md", "\n".join(lines)), *((path, None) for path in others)]
        files_df = spark.createDataFrame(rows, "file_path string, body string")
        return checkpoint(linking.with_links(extract_metadata(scan_files(files_df))))

    return build_notes


def collect_in_order(df):
    return [row[2:] for row in sorted(collect_tuples(df), key=lambda row: row[1])]


def test_resolves_html_and_reference_links(listed):
    notes_df = listed(
        "[Guide][G] ![map][] [g] [unknown] - [ ] <IMG alt='a > b' src=map.png> 3 <4",
        '`[g]` [g](inline) [[g]] <!-- <a href="hidden"> --> [<a href="#top">](x) [x][y][g]',
        '<a href="https://example.org/?a=1&amp;b=2">out</a> <a name="none">',
        "```",
        "[unknown]: in/code",
        "```",
        "[g]: Guide#part 'title'",
        "[G]: second",
        "[map]: missing.png",
        others=["deep/Guide.md", "art/map.png"],
    )
    guide_link = ("reference", False, "Guide#part", "internal", "deep/Guide", True)
    assert collect_in_order(other_links.resolve_other_links(notes_df, notes_df)) == [
        guide_link,
        ("reference", True, "missing.png", "internal", "missing.png", False),
        guide_link,
        ("html", True, "map.png", "internal", "art/map.png", True),
        ("html", False, "#top", "in_page", None, None),
        guide_link,
        ("html", False, "https://example.org/?a=1&b=2", "external", None, None),
    ]


def test_asset_referenced_only_by_img_tag_counts_as_used(listed):
    assets = ["a/pic.png", "doc.pdf", "b.gif"]
    notes_df = listed(
        '<img src="pic.png"> <img src="pic.png"> [x][r]', "[r]: doc.pdf", others=assets
    )
    expected = [
        ("a/pic.png", 0, 0, 1, 0, True),
        ("doc.pdf", 0, 0, 0, 1, True),
        ("b.gif", 0, 0, 0, 0, False),
    ]
    assert_same_rows(
        collect_tuples(other_links.compute_asset_usage(notes_df).drop("slug")), expected
    )


def test_extracts_sections(listed):
    notes_df = listed(
        *[
            "*Top* #lead",
            "=====",
            "[[a]] `[[b]]` #z #b #z",
            "no heading, for want of a blank line",
            "---",
        ],
        *[
            "### Deep",
            "~~~~",
            "# code [[c]]",
            "~~~",
            "```",
            "~~~~~",
            "after code",
            "===",
            " ",
        ],
        *["Top", "-", "", "# Top", "---"],
    )
    assert collect_in_order(extract_sections(notes_df)) == [
        (1, "Top #lead", "top-lead", None, 1, ["b", "lead", "z"]),
        (3, "Deep", "deep", 1, 0, []),
        (2, "Top", "top", 1, 0, []),
        (1, "Top", "top-1", None, 0, []),
    ]


def test_extracts_hosted_media(listed):
    short_url = "https://youtu.be/abcdefghijk"
    long_url = "https://example.org/watch?v=ABCDEFGHIJK&list=L1"
    notes_df = listed(
        f"  {{{{[[VIDEO]]: {short_url}?list=#t}}}} ",
        f"{{{{[[pdf]]: {short_url}}}}}",
        f"see {{{{[[video]]: {short_url}}}}} `![]({short_url})` [link]({short_url}) ![]({short_url}x) ![clip]({long_url}#t=3)",
        "{{[[video]]: ftp://example.org/a}}",
        "![](https://example.org/p?list=only)",
    )
    assert collect_in_order(extract_hosted_media(notes_df)) == [
        ("outliner", "video", f"{short_url}?list=#t", "abcdefghijk", None),
        ("outliner", "pdf", short_url, None, None),
        ("embed", "video", long_url, "ABCDEFGHIJK", "L1"),
        ("embed", "video", "https://example.org/p?list=only", None, "only"),
    ]


@pytest.mark.parametrize("unit", ['<a x="', "<a ", "[", "[a]", "x\n\n"])
def test_long_note_is_fully_parsed(listed, unit):
    notes_df = listed(
        "# Start",
        unit * 100_000,
        '""',
        "",
        "End",
        "===",
        "<img src=end.png>",
        "![](x:?list=end)",
    )
    assert [
        row[2]
        for row in collect_in_order(other_links.resolve_other_links(notes_df, notes_df))
    ] == ["end.png"]
    assert (
        extract_sections(notes_df).count(),
        extract_hosted_media(notes_df).count(),
    ) == (2, 1)
