"""Build note records with all the fields downstream jobs need, so that each file is parsed only once."""

from __future__ import annotations

from functools import cache
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_union,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    lit,
    sort_array,
    substr,
    transform,
    when,
)

from dockmark.functions import links, slugs
from dockmark.functions.plain_text import plain_text
from dockmark.functions.text import let
from dockmark.functions.urls import percent_decode
from dockmark.operators.notes.linking import build_catalog_entries, build_name_lookup
from dockmark.operators.notes.metadata import extract_metadata, is_published
from dockmark.operators.relational import dedup_latest, skew_join

RECORD_COLUMNS = (
    "file_path",
    "kind",
    "slug",
    "title",
    "is_draft",
    "opted_in",
    "aliases",
    "tags",
    "link_names",
)

# How links are resolved: by unique file name, falling back to the root (shortest); from the root
# (absolute); or from the note's folder (relative).
LinkStrategy = Literal["shortest", "absolute", "relative"]


def parse_records(files: DataFrame, strategy: LinkStrategy = "shortest") -> DataFrame:
    """Add metadata, ``tags`` (front matter and inline) and ``link_names`` to a file listing.

    Link names stay unresolved because the target of a bare name depends on which other files exist.
    A name that starts with ``/`` is an absolute path instead.
    """
    parsed = extract_metadata(files).withColumn(
        "text_tags", links.text_tags(col("content"))
    )
    tags = sort_array(array_union("tags", "text_tags"))
    return parsed.withColumns({"tags": tags, "link_names": _link_names(strategy)})


@cache
def _link_names(strategy: LinkStrategy) -> Column:
    raw_links = array_distinct(links.written_links(col("content")))
    page_links = transform(raw_links, lambda link: _page_link_name(link, strategy))
    tag_links = transform(
        "text_tags", lambda tag: _to_absolute_path(slugs.tag_slug(tag))
    )
    return array_union(array_compact(page_links), tag_links)


def with_page_text(records: DataFrame) -> DataFrame:
    """Add ``page_text``, the plain text of each note."""
    return records.withColumn("page_text", _page_text())


@cache
def _page_text() -> Column:
    return plain_text(col("content"))


def _page_link_name(link: Column, strategy: LinkStrategy) -> Column:
    """Return a link's normalized target name, or null for external links, in-page links and media embeds."""
    parts = links.parse_link(link)

    def normalize_target(decoded_target: Column) -> Column:
        def apply_strategy(name: Column) -> Column:
            is_path = (
                name.contains("/")
                | (name == slugs.INDEX)
                | links.has_parent_segment(decoded_target)
            )
            return {
                "shortest": when(is_path, _to_absolute_path(name)).otherwise(name),
                "absolute": _to_absolute_path(name),
                "relative": _to_absolute_path(
                    links.resolve_relative_slug(
                        col("slug"), links.extract_dot_segments(decoded_target), name
                    )
                ),
            }[strategy]

        return let(
            let(links.normalize_target_path(decoded_target), slugs.slug_of),
            apply_strategy,
        )

    def to_link_name(target: Column) -> Column:
        is_media_embed = parts["is_embed"] & (
            links.media_type(parts["syntax"], target) != "transclusion"
        )
        is_page_link = (links.classify_link(target) == "internal") & ~is_media_embed
        return when(is_page_link, let(percent_decode(target), normalize_target))

    return let(parts["target"], to_link_name)


def _to_absolute_path(slug: Column) -> Column:
    return concat(lit("/"), slug)


def is_bare_name(link_name: Column) -> Column:
    """Check whether a link name is a bare file name, which resolves to a file in any folder if the match is unique."""
    return ~link_name.startswith("/")


def literal_slug(link_name: Column) -> Column:
    """Convert a link name directly to a slug, without a name lookup."""
    return when(is_bare_name(link_name), link_name).otherwise(substr(link_name, lit(2)))


def select_published_pages(
    records: DataFrame, require_opt_in: bool = False
) -> DataFrame:
    """Return published notes deduplicated by slug, keeping the one with the greatest file path."""
    return dedup_latest(
        records.where(is_published(require_opt_in)), ["slug"], ["file_path"]
    )


def resolve_page_links(pages: DataFrame, name_lookup: DataFrame) -> DataFrame:
    """Return ``slug`` and ``target`` (a simple slug) for each link name in ``pages``, without deduplicating targets."""
    names = pages.select("slug", explode("link_names").alias("name"))
    target_slug = coalesce("only_match", literal_slug(col("name")))
    joined = skew_join(
        names, name_lookup.where(col("only_match").isNotNull()), ["name"], "left"
    )
    return joined.select("slug", slugs.simple_slug(target_slug).alias("target"))


def build_content_index(
    records: DataFrame, require_opt_in: bool = False, include_empty: bool = True
) -> DataFrame:
    """Return published pages with their sorted ``links``, resolved against all files including drafts."""
    pages = select_published_pages(records, require_opt_in)
    targets = resolve_page_links(
        pages, build_name_lookup(build_catalog_entries(records))
    )
    # collect_set is bounded here: each page's targets were exploded from a single row.
    link_lists = targets.groupBy("slug").agg(
        sort_array(collect_set("target")).alias("links")
    )
    index = pages.join(link_lists, "slug", "left").withColumn(
        "links", coalesce("links", array())
    )
    return index if include_empty else index.where(col("page_text") != "")


def select_index_entries(pages: DataFrame) -> DataFrame:
    """Select the content index columns used by search, graph and navigation."""
    return pages.select(
        "slug", "file_path", "title", "tags", "links", col("page_text").alias("content")
    )
