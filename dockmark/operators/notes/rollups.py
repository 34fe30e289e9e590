"""Incrementally maintained counts by tag, folder and link target.

Each rollup has two steps: compute deltas for the keys affected by ``changes``, then merge those
deltas into the stored rows. ``changes`` holds the note records of the affected slugs, with ``sign``
-1 for the old version and 1 for the new one. An initial build passes all records with sign 1.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    bool_or,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    lit,
    when,
    zeroifnull,
)

from dockmark.functions import slugs
from dockmark.operators.notes.linking import addresses
from dockmark.operators.notes.metadata import is_published
from dockmark.operators.notes.records import is_bare_name, literal_slug
from dockmark.operators.relational import dedup_latest, skew_join
from dockmark.operators.site.listings import explode_tag_hierarchy

# Maps each link target counter to the reference kinds it counts.
_LINK_COUNTERS = {
    "claims": ["claim"],
    "pages": ["page"],
    "by_path": ["path", "both"],
    "by_name": ["name"],
    "by_both": ["both"],
}


def _dedup_page_changes(changes: DataFrame) -> DataFrame:
    return dedup_latest(changes.where(is_published()), ["slug", "sign"], ["file_path"])


def _net_count(condition: Column) -> Column:
    return F.sum(when(condition, col("sign")).otherwise(0))


def tag_differences(changes: DataFrame) -> DataFrame:
    """Compute each tag's published note count deltas, including and excluding nested tags."""
    tagged = explode_tag_hierarchy(changes.where(is_published()))
    return tagged.groupBy("tag").agg(
        F.sum("sign").alias("note_count"),
        _net_count(col("is_direct")).alias("direct_count"),
    )


def add_counts(stored: DataFrame, deltas: DataFrame) -> DataFrame:
    """Add deltas to the stored counts by key, dropping keys whose first count reaches zero."""
    key, *count_cols = deltas.columns
    totals = (
        stored.unionByName(deltas)
        .groupBy(key)
        .agg(*(F.sum(name).alias(name) for name in count_cols))
    )
    return totals.where(col(count_cols[0]) > 0)


def folder_differences(changes: DataFrame) -> DataFrame:
    """Compute each folder's direct and recursive page count deltas, and its new title if its index changed."""
    slug, folder = col("slug"), col("folder")
    is_folder_index = slug == slugs.folder_index_slug(folder)
    return (
        _dedup_page_changes(changes)
        .withColumn("folder", explode(slugs.folders_above(slug)))
        .groupBy("folder")
        .agg(
            _net_count((slugs.parent_folder(slug) == folder) & ~is_folder_index).alias(
                "page_count"
            ),
            lit(0).cast("long").alias("subfolder_count"),
            F.sum("sign").alias("total_pages"),
            F.max(when(is_folder_index & (col("sign") > 0), col("title"))).alias(
                "index_title"
            ),
            bool_or(is_folder_index).alias("index_changed"),
        )
    )


def add_folder_counts(stored: DataFrame, deltas: DataFrame) -> DataFrame:
    """Apply :func:`folder_differences`. New or emptied folders also update their parent's subfolder count."""

    def updated_count(name: str) -> Column:
        return (zeroifnull(f"old.{name}") + zeroifnull(f"new.{name}")).alias(name)

    merged = stored.alias("old").join(deltas.alias("new"), "folder", "full")
    merged = merged.select(
        "folder",
        *map(updated_count, ("page_count", "subfolder_count", "total_pages")),
        when(col("new.index_changed"), col("new.index_title"))
        .otherwise(col("old.index_title"))
        .alias("title"),
        col("old.total_pages").isNotNull().alias("existed"),
    )
    exists = col("total_pages") > 0
    subfolder_deltas = (
        merged.where(col("folder").contains("/") & (exists != col("existed")))
        .groupBy(slugs.parent_folder(col("folder")).alias("folder"))
        .agg(F.sum(when(exists, 1).otherwise(-1)).alias("gained"))
    )
    return (
        merged.where(exists)
        .join(subfolder_deltas, "folder", "left")
        .select(
            "folder",
            "page_count",
            (col("subfolder_count") + zeroifnull("gained")).alias("subfolder_count"),
            "total_pages",
            col("title").alias("index_title"),
        )
    )


def backlink_differences(changes: DataFrame) -> DataFrame:
    """Compute counter deltas for each ``target`` slug, existing or not; ``name`` is its last segment.

    Adding or removing a file can change how links in unchanged notes resolve. Links are therefore
    counted as written, which depends only on the note that contains them:

    - ``claims``: files and aliases at this slug. ``pages``: 1 if it is a published page.
    - ``by_path``: pages that link to it by its path. ``by_name``: pages that use it as a bare name.
    - ``by_both``: pages that link to it by its path and also use its bare name.
    """
    link, target = col("link"), col("target")
    uses_bare_name = bool_or(is_bare_name(link)).over(
        Window.partitionBy("slug", "sign", slugs.last_segment(link))
    )
    kind = (
        when(link.isNull(), "page")
        .when(is_bare_name(link), "name")
        .when(uses_bare_name, "both")
        .otherwise("path")
    )
    references = (
        _dedup_page_changes(changes)
        .withColumn(
            "link", explode(array_append("link_names", lit(None).cast("string")))
        )
        .select(
            "sign",
            coalesce(literal_slug(link), "slug").alias("target"),
            kind.alias("kind"),
        )
        .union(changes.select("sign", explode(addresses()), lit("claim")))
    )
    counters = [
        _net_count(col("kind").isin(kinds)).alias(counter)
        for counter, kinds in _LINK_COUNTERS.items()
    ]
    return (
        references.groupBy(slugs.last_segment(target).alias("name"), target)
        .agg(*counters)
        .where(_has_link_counts())
    )


def add_backlink_counts(stored: DataFrame, deltas: DataFrame) -> DataFrame:
    """Apply :func:`backlink_differences` and recompute each target's ``backlink_count``.

    ``stored`` must contain all targets of a name or none, since resolving a bare name depends on all of them.
    """
    sums = [F.sum(counter).alias(counter) for counter in _LINK_COUNTERS]
    totals = (
        stored.select(deltas.columns).union(deltas).groupBy("name", "target").agg(*sums)
    )
    totals = totals.where(_has_link_counts())
    target_exists = col("claims") > 0
    name_stats = totals.groupBy("name").agg(
        count_if(target_exists).alias("candidates"), F.sum("by_name").alias("users")
    )
    is_resolved_target = when(col("candidates") == 1, target_exists).otherwise(
        col("target") == col("name")
    )
    count = col("by_path") + when(
        is_resolved_target, col("users") - col("by_both")
    ).otherwise(0)
    return skew_join(totals, name_stats, ["name"]).select(
        *totals.columns, count.alias("backlink_count")
    )


def _has_link_counts() -> Column:
    return greatest(*map(F.abs, _LINK_COUNTERS)) > 0


def count_backlinks(stored: DataFrame) -> DataFrame:
    """Return each published ``slug`` with the number of pages that link to its simple slug."""
    count = F.sum("backlink_count").over(
        Window.partitionBy(slugs.simple_slug(col("target")))
    )
    published = stored.withColumn("backlink_count", count).where(col("pages") > 0)
    return published.select(col("target").alias("slug"), "backlink_count")
