"""Search returns the same hits regardless of the execution strategy chosen for the input size."""

from __future__ import annotations

import re

import pytest
from pyspark.sql.functions import array, col, concat_ws, format_string, lit, when

from dockmark.operators import relational
from dockmark.operators.site import search
from dockmark.queries import site
from dockmark.sources.tables import SCHEMAS
from dockmark.workspace import save_table
from tests.naive import site as naive
from tests.support import (
    Tables,
    assert_same_rows,
    get_executed_plan,
    count_scanned_rows,
    collect_tuples,
)

WORDS = [f"w{number:03d}" for number in range(130)]


@pytest.fixture
def pages(spark):
    words_by_slug = {"all": WORDS, "nearly": WORDS[:63] + WORDS[64:]}
    rows = [(slug, "", [], " ".join(words)) for slug, words in words_by_slug.items()]
    return spark.createDataFrame(
        rows, "slug string, title string, tags array<string>, page_text string"
    )


@pytest.fixture
def asking(spark):
    return lambda *queries: spark.createDataFrame(
        list(enumerate(queries)), SCHEMAS["search_requests"]
    )


@pytest.mark.parametrize("length", [64, 65, 130])
def test_long_query_requires_all_terms_to_match(pages, asking, length):
    hits_df = search.search_without_index(pages, asking(" ".join(WORDS[:length])))
    assert collect_tuples(hits_df) == [(0, 1, "all", "content")]


def test_queries_without_terms_return_no_hits(pages, asking):
    assert (
        collect_tuples(search.search_without_index(pages, asking(None, " ", "#"))) == []
    )


@pytest.mark.parametrize("token_ranges", [1, 2, 128])
def test_merging_terms_into_ranges_preserves_hits(
    spark, asking, monkeypatch, token_ranges
):
    monkeypatch.setattr(search, "_TOKEN_RANGES", token_ranges)
    words = ["a", "ab", "az", "a🚲", "b", "\ud7ffx", "\U0010ffff", "\U0010ffffx"]
    schema = "slug string, title string, tags array<string>, page_text string"
    pages_df = spark.createDataFrame([(word, "", [], word) for word in words], schema)
    index_df = save_table(search.search_index(pages_df))
    for requests_df in (
        asking("a", "ab"),
        asking(None),
        asking("AB", "\ud7ff", "\U0010ffff"),
    ):
        expected = collect_tuples(search.search_without_index(pages_df, requests_df))
        assert_same_rows(
            collect_tuples(search.search(index_df, pages_df, requests_df)), expected
        )


def test_many_rare_terms_scan_small_fraction_of_stored_index(spark, asking, tmp_path):
    common_terms = lit(
        " ".join(f"{letter}common" for letter in "abcdefghijklmnopqrstuvwxyz")
    )
    rare_term = format_string(
        "%srare%05d", when(col("id") % 2 == 0, "c").otherwise("t"), "id"
    )
    columns = {
        "slug": col("id").cast("string"),
        "title": lit(""),
        "tags": array(lit("")),
    }
    pages_df = spark.range(4000).withColumns(
        columns | {"page_text": concat_ws(" ", common_terms, rare_term)}
    )
    search.search_index(pages_df).write.option("maxRecordsPerFile", 2000).parquet(
        f"{tmp_path}/index"
    )
    index_df = spark.read.parquet(f"{tmp_path}/index")

    page_ids = range(0, 3700, 37)
    hits_df = search.search(
        index_df,
        pages_df,
        asking(*(f"{'ct'[page_id % 2]}rare{page_id:05d}" for page_id in page_ids)),
    )
    assert count_scanned_rows(hits_df) < index_df.count() / 8
    assert_same_rows(
        collect_tuples(hits_df),
        [(i, 1, str(page_id), "content") for i, page_id in enumerate(page_ids)],
    )


@pytest.fixture
def alike_pages(spark):
    columns = {
        "slug": format_string("%03d", "id"),
        "title": lit(""),
        "tags": array(lit("")),
    }
    return spark.range(200).withColumns(columns | {"page_text": lit("common " * 100)})


def test_common_term_matches_are_repartitioned_by_slug(
    alike_pages, asking, monkeypatch
):
    monkeypatch.setattr(search, "_CANDIDATES_PER_TASK", 50, raising=False)
    hits_df = search.search(
        save_table(search.search_index(alike_pages)),
        alike_pages,
        asking("c", "com", "common"),
    )
    exchange_match = re.search(
        r"Exchange hashpartitioning\(slug#\d+, (\d+)\)", get_executed_plan(hits_df)
    )
    assert exchange_match and int(exchange_match[1]) >= 3 * 200 / 50
    expected = [
        (request_id, i + 1, f"{i:03d}", "content")
        for request_id in range(3)
        for i in range(8)
    ]
    assert_same_rows(collect_tuples(hits_df), expected)


def test_index_partition_count_scales_with_text_size(alike_pages, monkeypatch):
    monkeypatch.setattr(search, "_TEXT_BYTES_PER_TASK", 10_000, raising=False)
    index_df = search.search_index(alike_pages)
    assert index_df.rdd.getNumPartitions() >= 200 * 700 / 10_000
    assert collect_tuples(index_df) == [
        ("content", "common", f"{i:03d}", 0, 100) for i in range(200)
    ]


def test_requests_too_large_to_broadcast_return_same_hits(
    spark, odd_dir, set_options, monkeypatch
):
    monkeypatch.setattr(relational, "BROADCAST_BYTE_LIMIT", 0)
    set_options({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert "Broadcast" not in get_executed_plan(site.search_pages(spark, odd_dir))
    assert_same_rows(
        collect_tuples(site.search_snippets(spark, odd_dir)),
        naive.search_snippets(Tables(odd_dir)),
    )
