"""Page listings by tag and date, page summaries and reading times."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    asc,
    ceil,
    coalesce,
    col,
    concat,
    count,
    count_if,
    greatest,
    inline,
    lit,
    row_number,
    struct,
    transform,
    when,
)

from dockmark.functions import slugs
from dockmark.functions.excerpts import truncate_to_sentences
from dockmark.functions.ordering import newest_first
from dockmark.functions.text import shorten_urls, word_count
from dockmark.operators.relational import number_within_groups, top_per_group


def explode_tag_hierarchy(pages: DataFrame) -> DataFrame:
    """Return one row per page and ``tag``; ``is_direct`` is false for ancestors only implied by a nested tag."""

    def to_tag_structs(tags: Column, is_direct: bool) -> Column:
        return transform(
            tags,
            lambda tag: struct(tag.alias("tag"), lit(is_direct).alias("is_direct")),
        )

    direct_tags = array_distinct(array_compact("tags"))
    implied_tags = slugs.ancestor_tags(col("tags"))
    return pages.select(
        "*",
        inline(
            concat(
                to_tag_structs(direct_tags, True), to_tag_structs(implied_tags, False)
            )
        ),
    )


def build_tag_rollup(pages: DataFrame) -> DataFrame:
    """Count pages at every level of the tag hierarchy and add the description from each tag's page."""
    counts = explode_tag_hierarchy(pages).groupBy("tag")
    counts = counts.agg(
        count("*").alias("page_count"), count_if("is_direct").alias("direct_count")
    )
    tag_pages = pages.where(col("slug").startswith(f"{slugs.TAG_FOLDER}/")).select(
        "slug", "description"
    )
    return counts.join(
        tag_pages, slugs.tag_slug(col("tag")) == col("slug"), "left"
    ).select(
        "tag",
        (slugs.folder_depth(col("tag")) + 1).alias("level"),
        "page_count",
        "direct_count",
        col("slug").isNotNull().alias("has_page"),
        "description",
    )


def list_pages_per_tag(pages: DataFrame, limit: int | None = None) -> DataFrame:
    """List each tag's pages, up to ``limit`` if given: folder index pages first, then newest first."""
    tagged_pages = explode_tag_hierarchy(pages).select(
        "tag", "slug", "file_path", "title", "modified_at"
    )
    sort_order = [slugs.is_index(col("slug")).desc(), *_page_order("modified_at")]
    if limit is None:
        ranked = number_within_groups(tagged_pages, "tag", sort_order)
    else:
        group_sizes = tagged_pages.groupBy("tag").agg(count("*").alias("group_size"))
        ranked = top_per_group(tagged_pages, ["tag"], sort_order, limit).join(
            group_sizes, "tag"
        )
    return ranked.select(
        "tag",
        "position",
        "slug",
        "title",
        "modified_at",
        col("group_size").alias("page_count"),
    )


def list_newest_pages(
    pages: DataFrame, limit: int, date_col: str = "modified_at"
) -> DataFrame:
    """Return the ``limit`` newest pages by ``date_col``, with their rank in ``position``."""
    sort_order = _page_order(date_col)
    # The unpartitioned window is safe because it sees at most `limit` rows.
    return (
        pages.orderBy(*sort_order)
        .limit(limit)
        .withColumn("position", row_number().over(Window.orderBy(*sort_order)))
    )


def list_recent_pages(
    pages: DataFrame, limit: int = 3, date_col: str = "modified_at"
) -> DataFrame:
    """Return the newest pages with a count of the remaining pages."""
    remaining = greatest(pages.agg(count("*")).scalar() - limit, lit(0))
    return list_newest_pages(pages, limit, date_col).select(
        "position", "slug", "title", date_col, remaining.alias("remaining")
    )


def _page_order(date_col: str) -> list[Column]:
    return [*newest_first(date_col), asc("file_path"), asc("slug")]


def with_summaries(
    pages: DataFrame, target_length: int = 150, max_length: int = 300
) -> DataFrame:
    """Add ``summary``: the author's description (flagged by ``from_author``), or else the leading sentences."""
    from_author = coalesce(col("description") != "", lit(False))
    summary = when(from_author, shorten_urls(col("description")))
    summary = summary.otherwise(
        truncate_to_sentences(col("page_text"), target_length, max_length)
    )
    return pages.withColumns({"summary": summary, "from_author": from_author})


def compute_reading_stats(pages: DataFrame, words_per_minute: int = 200) -> DataFrame:
    """Return the word count and reading time, rounded up to whole minutes, of each non-empty page."""
    word_counts = pages.where(col("page_text") != "").select(
        "slug", word_count(col("page_text")).alias("words")
    )
    return word_counts.withColumn("minutes", ceil(col("words") / words_per_minute))
