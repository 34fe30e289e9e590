"""Test column functions on hand-checked examples and on inputs large enough to expose slow patterns.

The malformed lines, front matter and markup are synthetic test data.
"""

from __future__ import annotations

import time
from datetime import UTC, datetime

import pytest
from pyspark.sql.functions import col, concat, element_at, lit, repeat

from dockmark.functions import (
    dialects,
    front_matter,
    html_text,
    json_text,
    links,
    markdown,
    slugs,
    times,
    urls,
)
from dockmark.functions.json_nesting import flatten_json
from dockmark.functions.numbers import parse_number, round_to_hundredths
from dockmark.functions.plain_text import plain_text
from dockmark.workspace import checkpoint
from tests.support import collect_tuples


@pytest.fixture
def check(spark):
    def assert_outputs(column_fn, examples):
        df = spark.createDataFrame([(text,) for text in examples], "text string")
        assert (
            dict(collect_tuples(df.select("text", column_fn(col("text"))))) == examples
        )

    return assert_outputs


def test_number_parsing_and_rounding(check):
    valid = {
        " 12 ": 12,
        "+5": 5,
        ".5": 0.5,
        "007": 7,
        "1e2": 100,
        "9223372036854774784": 2**63 - 1024,
    }
    invalid = [
        None,
        "",
        "NaN",
        "inf",
        "true",
        "1d",
        "1_0",
        "0x1A",
        "3,5",
        "1e30",
        ".",
        "9223372036854775807",
    ]
    check(parse_number, valid | dict.fromkeys(invalid))
    check(lambda text: parse_number(text).cast("string"), {"-0": "0.0"})
    check(
        lambda text: round_to_hundredths(text.cast("double")),
        {"0.125": 0.12, "0.375": 0.38, "1.015": 1.01},
    )


def test_timestamp_parsing_and_formatting(check):
    noon = datetime(2024, 3, 10, 12, tzinfo=UTC)
    valid = ["2024-03-10 12:00", "2024-03-10T14:00+02:00", "2024-03-10T12:00:00.000Z"]
    invalid = [
        "2023-02-29",
        "10/03/2024",
        "2024-03-10T12",
        "0000-01-01",
        "2024-03-10 24:00",
    ]
    check(
        times.parse_loose_instant, dict.fromkeys(valid, noon) | dict.fromkeys(invalid)
    )
    # The first wall-clock time falls in a DST gap in the test session's time zone.
    timestamps = [
        "2024-03-10 02:30:00.000001+00:00",
        "1969-12-31 23:59:59.999999+00:00",
    ]
    check(
        lambda text: times.format_timestamp(times.parse_timestamp(text)),
        {text: text for text in timestamps},
    )


def flatten_lines(spark, lines):
    df = spark.createDataFrame([(text,) for text in lines], "text string")
    return df.withColumn("flat", flatten_json(col("text")))


def test_json_values_preserve_literal_format(spark):
    examples = {
        '{"a": 1e2}': "1e2",
        '{"a": NaN}': "NaN",
        '{"a": [1.50, {"b c": -0}]}': '[1.50,{"b c":-0}]',
        '{"a": 1, "b": {"a": 2}, "a": "x\\ty"}': "x\ty",
        '{"b": [], "a": "[0]"}': "[0]",
        f'{{"b": [{"9" * 5000}], "a": 1}}': "1",
        '{"a": 1} {"a": 2}': None,
        '{"a": 1, "b": [[1 2]]}': None,
    }
    lines_df = checkpoint(flatten_lines(spark, examples))
    assert (
        dict(
            collect_tuples(
                lines_df.select("text", json_text.parse_field_values(col("flat"))["a"])
            )
        )
        == examples
    )


@pytest.mark.parametrize("depth", [25, 200, 50_000])
def test_fields_after_deeply_nested_value_preserve_format_and_type(spark, depth):
    nested_json = '{"k":[' * depth + "1.50" + "]}" * depth
    lines_df = checkpoint(
        flatten_lines(
            spark, [f'{{"deep": {nested_json}, "id": 1e2, "barrio": "Norte"}}']
        )
    )
    values, types = lines_df.select(
        json_text.parse_field_values(col("flat")),
        json_text.infer_field_types(col("flat")),
    ).first()
    assert values == {"deep": nested_json, "id": "1e2", "barrio": "Norte"}
    assert dict(types) == {"deep": "object", "id": "number", "barrio": "string"}


def test_slugs(check):
    check(
        slugs.slug_of,
        {
            "a/b & c?.md": "a/b--and--c",
            "a/_index.md": "a/index",
            "a/my_index.md": "a/my_index",
            "a/index.html": "a/index",
            "v1.2.3.md": "v1.2.3",
            "80% done #3.MD": "80-percent-done-3.MD",
            "clip one.mp4": "clip-one.mp4",
        },
    )
    check(
        slugs.simple_slug,
        {"index": "/", "a/index": "a/", "reindex": "reindex", "index/a": "index/a"},
    )
    check(
        lambda slug: slugs.relative_href(slug, lit("x/index")),
        {"index": "./x/", "a/index": "../x/", "a/b/c": "../../x/"},
    )
    check(slugs.normalise, {"a/./b//../c": "a/c", "../../a": "a", "a/..": ""})


def test_percent_encoding(check):
    check(
        urls.percent_decode,
        {"a+b%20%C3%B1": "a+b ñ", "%2F%2541": "/%41", "5%": "5%", "%20%C3": "%20%C3"},
    )
    safe_chars = "~!*'();/?:@&=$,#"
    check(
        urls.percent_encode,
        {"a b+ñ%2B": "a%20b+%C3%B1%252B", safe_chars: safe_chars, "[]": "%5B%5D"},
    )


def test_front_matter_parsing(check):
    check(
        lambda source: front_matter.get_text_field(
            front_matter.parse_front_matter(source), "a"
        ),
        {
            "---\na: no\n---": "no",
            "---\na: 2024-01-02\n---": "2024-01-02",
            "---\nb: &x 7\na: *x\n---": "7",
            "---\na: 1\na: 2\n---": None,
            "---\na: &x [*x, y]\n---": "y",
            "+++\na = 2024-01-02T03:04:05Z\n+++": "2024-01-02T03:04:05+00:00",
            "---\na: b\n----": None,
            f"---\na: long\nb: [{'[x], ' * 2000}]\n---": "long",
            f"---\nb:\n{'- ' * 200_000}&x deep\na: *x\n---": "deep",
            f"+++\nb = {'[' * 20_000}{']' * 20_000}\na = 'deep'\n+++": "deep",
            f"---\nb: {'9' * 5000}\na: +007\n---": "7",
            "---\nb: *unknown\na: 1\n---": None,
        },
    )


def test_duplicate_anchors_get_smallest_unused_suffix(check):
    check(
        lambda content: markdown.build_unique_anchors(
            markdown.extract_heading_lines(content)
        ),
        {
            "# A\n# A\n# A 1": ["a", "a-1", "a-1-1"],
            "# A 1\n# A\n# A\n```\n# A": ["a-1", "a", "a-2"],
            "": [],
        },
    )


def test_plain_text(check):
    check(
        plain_text,
        {
            "# **Big** ==news==\n> [!tip]- Try\n- [x] it ^id": "Big news Try it",
            "[[a/b/]] [[a#part]] [[a|`x`]] ![[gone|`y`]] `z`": "b part x z",
            "```py\n# *kept*\n```\n`[[kept]]` <b>": "# *kept* [[kept]] &lt;b&gt;",
            "see https://example.org/p?id=1, ok": "see example.org/p ok",
        },
    )


def test_removes_only_last_heading_id_from_long_line(check):
    check(dialects.exported_source, {"a" + " {#x}" * 100_000: "a" + " {#x}" * 99_999})


@pytest.mark.parametrize(
    "opener",
    ["{{", "[", "\\\\(", "\\\\[\n", " {#", "\\begin{equation}", '< figure src="'],
)
def test_large_unclosed_markup_is_preserved_without_excessive_backtracking(
    spark, opener
):
    df = spark.range(1).select(
        repeat(lit(opener), col("id") + 2**20 // len(opener)).alias("text")
    )
    text, start_time = col("text"), time.monotonic()
    checks_df = df.select(
        dialects.exported_source(text) == text,
        dialects.outliner_prose(text)["text"] == text,
    )
    assert all(checks_df.first())
    assert time.monotonic() - start_time < 30


def test_html_text_and_link_extraction(check):
    check(
        html_text.visible_text,
        {"a<!-- open": "a", "a<script>open": "a", "a<b c='>'>d": "a d"},
    )
    oversized_entity, padded_entity = f"&#{'9' * 5000};", f"&#{'0' * 5000}65;"
    check(
        html_text.visible_text,
        {
            "&amp;lt;": "&amp;lt;",
            oversized_entity: "\N{REPLACEMENT CHARACTER}",
            padded_entity: "A",
        },
    )
    check(
        lambda html: html_text.extract_tag_target(html_text.extract_link_tags(html)[0]),
        {
            "<a href='?a&copy=1&amp;b&#38;'>": "?a&copy=1&b&",
            "<a hreflang=en href=x>": "x",
        },
    )


@pytest.mark.parametrize(
    "unit",
    ["word ", "line\n", "> quote\n", "`a` ", "[[a]] #b ", "<i a='b'>", " ", "\n"],
)
def test_long_texts_are_not_truncated(spark, unit):
    text = col("text")
    filler = repeat(lit(unit), col("id") + 50_000)
    long_text_df = spark.range(1).select(concat(filler, lit("\n#end [[end]] ^end")))
    checks_df = long_text_df.toDF("text").select(
        plain_text(text).endswith("#end end"),
        element_at(links.written_links(text), -1) == "[[end]]",
        element_at(links.text_tags(text), -1) == "end",
        element_at(markdown.block_definitions(text), -1)["block_id"] == "end",
        dialects.exported_source(text) == text,
        html_text.visible_text(text).endswith("^end"),
    )
    assert all(checks_df.first())
