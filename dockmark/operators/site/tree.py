"""The site's tree of folders and pages, and the navigation built on it.

Nodes are identified by slug. A folder uses the slug of its index page, ``folder/index``, whether
or not that page exists; the root is ``index``.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    asc,
    coalesce,
    col,
    concat,
    count,
    desc,
    explode,
    get,
    lit,
    nullif,
    replace,
    sequence,
    split,
    struct,
    when,
)

from dockmark.functions import slugs
from dockmark.functions.ordering import natural_sort_key, newest_first
from dockmark.functions.text import null_if_empty
from dockmark.functions.times import timestamp_literal
from dockmark.operators.relational import skew_join, number_within_groups

ROOT = slugs.INDEX


def build_tree_nodes(pages: DataFrame) -> DataFrame:
    """Return every node with ``parent``, ``depth``, ``is_folder``, ``name`` and its page's columns, if any.

    Folders also get ``latest_child``, the latest modification time among their direct children's pages.
    """
    slug = col("slug")
    name = coalesce(_title_as_name(col("title")), slugs.last_segment(slug))
    leaves = pages.where(~slugs.is_index(slug)).select(
        slug.alias("node"), name.alias("name"), "file_path", "title", "modified_at"
    )
    node = col("node")
    return leaves.unionByName(
        _aggregate_folders(pages), allowMissingColumns=True
    ).withColumns(
        {
            "parent": when(node != ROOT, _ancestor(node, _depth(node) - 1)),
            "depth": _depth(node),
            "is_folder": slugs.is_index(node),
        }
    )


def _aggregate_folders(pages: DataFrame) -> DataFrame:
    """Roll pages up to every ancestor folder, relying on partial aggregation to limit skew from large folders."""
    slug, level = col("slug"), col("level")
    page_ancestors = pages.withColumn(
        "level", explode(sequence(lit(0), slugs.folder_depth(slug)))
    ).select(
        _ancestor(slug, level).alias("node"),
        "file_path",
        when(_depth(slug) == level, struct("file_path", "title", "modified_at")).alias(
            "page"
        ),
        when(_depth(slug) == level + 1, col("modified_at")).alias("child_date"),
    )
    root = pages.sparkSession.range(1, numPartitions=1).select(lit(ROOT).alias("node"))
    folders = (
        page_ancestors.unionByName(root, allowMissingColumns=True)
        .groupBy("node")
        .agg(
            F.max("file_path").alias("below"),
            F.max("page").alias("page"),
            F.max("child_date").alias("latest_child"),
        )
    )
    node = col("node")
    path_segment, slug_segment = (
        get(split(path_col, "/"), _depth(node) - 1) for path_col in ("below", "node")
    )
    name = coalesce(
        _title_as_name(col("page.title")),
        null_if_empty(path_segment),
        slug_segment,
        lit(""),
    )
    return folders.select(node, name.alias("name"), "page.*", "latest_child")


def _title_as_name(title: Column) -> Column:
    """Return the title, or null if it is ``index``, the filename fallback for an untitled folder page."""
    return nullif(title, lit(slugs.INDEX))


def _depth(node: Column) -> Column:
    return slugs.folder_depth(node) + (~slugs.is_index(node)).cast("int")


def _ancestor(node: Column, depth: Column) -> Column:
    return when(depth == 0, ROOT).otherwise(
        concat(slugs.first_segments(node, depth), lit(f"/{slugs.INDEX}"))
    )


def build_folder_tree(pages: DataFrame) -> DataFrame:
    """Return one row per tree node, with its child count."""
    nodes = build_tree_nodes(pages).select(
        "node", "parent", "depth", "is_folder", "name", "file_path"
    )
    child_counts = nodes.groupBy(col("parent").alias("node")).agg(
        count("*").alias("child_count")
    )
    return nodes.join(child_counts, "node", "left").fillna({"child_count": 0})


def build_folder_listing(pages: DataFrame, fallback_ts: datetime) -> DataFrame:
    """List the children of every folder except the root and tag folders: subfolders first, then newest first.

    A subfolder without an index page uses its name and its latest child's date, defaulting to ``fallback_ts``.
    """
    has_page = col("file_path").isNotNull()
    modified_at = when(has_page, col("modified_at")).otherwise(
        coalesce("latest_child", timestamp_literal(fallback_ts))
    )
    nodes = build_tree_nodes(pages).where(
        ~col("parent").isin(ROOT, f"{slugs.TAG_FOLDER}/{slugs.INDEX}")
    )
    children = nodes.select(
        col("parent").alias("folder"),
        col("node").alias("child"),
        "is_folder",
        coalesce("title", "name").alias("title"),
        modified_at.alias("modified_at"),
    )
    ranked = number_within_groups(
        children, "folder", [desc("is_folder"), *newest_first(), asc("child")]
    )
    return ranked.select(
        "folder",
        "position",
        "child",
        "is_folder",
        "title",
        "modified_at",
        col("group_size").alias("item_count"),
    )


def build_breadcrumbs(pages: DataFrame, root_label: str = "Home") -> DataFrame:
    """Build the breadcrumbs from the root to each page; the last breadcrumb has an empty ``href``."""
    slug = col("slug")
    depth = col("depth")
    node = col("node")
    is_last = depth == _depth(slug)
    path_nodes = pages.select(
        slug, "title", explode(sequence(lit(0), _depth(slug))).alias("depth")
    ).select(
        slug,
        depth,
        when(is_last, slug).otherwise(_ancestor(slug, depth)).alias("node"),
        when(
            is_last, coalesce(_title_as_name(col("title")), slugs.last_segment(slug))
        ).alias("page_name"),
    )
    named_nodes = skew_join(
        path_nodes, _aggregate_folders(pages).select("node", "name"), ["node"], "left"
    )
    label = when(depth == 0, root_label).otherwise(
        replace(coalesce("name", "page_name"), lit("-"), lit(" "))
    )
    href = when(is_last, "").otherwise(slugs.relative_href(slug, node))
    return named_nodes.select(
        slug, depth, node, label.alias("crumb"), href.alias("href")
    )


def build_navigation_tree(
    pages: DataFrame,
    hidden_segments: Sequence[str] = (slugs.TAG_FOLDER,),
    label: Column | None = None,
) -> DataFrame:
    """Build the navigation tree, ordering siblings with folders first, then by name in natural sort order.

    Nodes whose path contains any of ``hidden_segments`` are excluded, along with their descendants.
    ``label`` optionally computes the display name from the columns of :func:`build_tree_nodes`.
    """
    is_hidden = arrays_overlap(
        split("node", "/"), lit(list(hidden_segments)).cast("array<string>")
    )
    visible_nodes = build_tree_nodes(pages).where((col("node") != ROOT) & ~is_hidden)
    visible_nodes = visible_nodes.select(
        "node",
        "parent",
        "is_folder",
        (col("name") if label is None else label).alias("name"),
    )
    with_sort_key = visible_nodes.withColumn("sort_key", natural_sort_key(col("name")))
    ranked = number_within_groups(
        with_sort_key, "parent", [desc("is_folder"), asc("sort_key"), asc("node")]
    )
    return ranked.select("node", "parent", "position", "is_folder", "name")
