"""Site exports: sitemap entries, feed items and the manifest of output files."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    coalesce,
    col,
    concat,
    explode,
    lit,
    struct,
    transform,
    when,
)

from dockmark.functions import slugs
from dockmark.functions.times import (
    format_iso_millis,
    format_rfc_1123,
    timestamp_literal,
)
from dockmark.functions.urls import percent_encode
from dockmark.operators.relational import skew_join
from dockmark.operators.site.listings import (
    list_newest_pages,
    explode_tag_hierarchy,
    with_summaries,
)


def build_sitemap_entries(
    pages: DataFrame, base_url: str, build_time: datetime
) -> DataFrame:
    """Return each page's public URL and last-modified time, defaulting to ``build_time`` if it has none."""
    return pages.select(
        _page_url(base_url).alias("loc"),
        format_iso_millis(_last_modified(build_time)).alias("lastmod"),
    )


def build_feed_items(
    pages: DataFrame, base_url: str, build_time: datetime, limit: int = 10
) -> DataFrame:
    """Return the newest pages as feed items. Summaries are computed only after applying ``limit``."""
    return with_summaries(list_newest_pages(pages, limit)).select(
        "position",
        "title",
        _page_url(base_url).alias("link"),
        col("summary").alias("description"),
        format_rfc_1123(_last_modified(build_time)).alias("pub_date"),
    )


def _page_url(base_url: str) -> Column:
    return concat(
        lit(base_url.rstrip("/") + "/"), percent_encode(slugs.site_path(col("slug")))
    )


def _last_modified(build_time: datetime) -> Column:
    return coalesce("modified_at", timestamp_literal(build_time))


def build_site_manifest(
    pages: DataFrame, assets: DataFrame, redirects: DataFrame
) -> DataFrame:
    """Return one row per output file to render, with its source note or asset, if any.

    A page is generated for each folder that contains a note and each tag in use. A note at that slug
    only supplies the page's text. ``redirects`` must include the ``modified_at`` of their notes.
    """
    slug = col("slug")
    is_folder_page = slug.endswith(f"/{slugs.INDEX}")
    is_tag_page = slug.startswith(f"{slugs.TAG_FOLDER}/")
    source = struct(col("file_path").alias("source_path"), "modified_at")

    def build_entry(
        kind: str,
        output_slug: Column,
        is_required: Column | bool,
        source_file: Column | None = None,
    ) -> Column:
        path = output_slug if kind == "asset" else concat(output_slug, lit(".html"))
        return struct(
            lit(kind).alias("kind"),
            path.alias("output_path"),
            lit(is_required).alias("is_wanted"),
            lit(source_file)
            .cast("struct<source_path:string,modified_at:timestamp>")
            .alias("source"),
        )

    def build_folder_entry(folder: Column) -> Column:
        return build_entry(
            "folder", slugs.folder_index_slug(folder), folder != slugs.TAG_FOLDER
        )

    page_entries = array(
        when(~is_folder_page & ~is_tag_page, build_entry("page", slug, True, source)),
        when(is_folder_page, build_entry("folder", slug, False, source)),
        when(is_tag_page, build_entry("tag", slug, False, source)),
    )
    single_row = pages.sparkSession.range(1, numPartitions=1)
    entries = (
        pages.select(
            explode(
                concat(
                    array_compact(page_entries),
                    transform(slugs.folders_above(slug), build_folder_entry),
                )
            )
        )
        .union(
            explode_tag_hierarchy(pages).select(
                build_entry("tag", slugs.tag_slug(col("tag")), True)
            )
        )
        .union(
            single_row.select(
                build_entry("tag", slugs.tag_slug(lit(slugs.INDEX)), True)
            )
        )
        .union(
            redirects.select(build_entry("redirect", col("alias_slug"), True, source))
        )
        .union(
            assets.withColumn("modified_at", lit(None)).select(
                build_entry("asset", slug, True, source)
            )
        )
    )
    merged = entries.toDF("claim").select("claim.*").groupBy("kind", "output_path")
    merged = merged.agg(
        bool_or("is_wanted").alias("is_wanted"), F.max("source").alias("source")
    )
    return merged.where("is_wanted").select("kind", "output_path", "source.*")


def diff_manifests(
    previous: DataFrame, current: DataFrame, changed_files: DataFrame
) -> DataFrame:
    """Return every output in either manifest with a ``status`` that tells the renderer what to rebuild or delete.

    The status is ``added``, ``removed``, ``kept`` or ``source_changed``. The last means the output now has
    a different source file, or its source is among the ``file_path`` values of ``changed_files``.
    """
    join_keys = ["kind", "output_path"]
    source = struct("source_path", "modified_at")
    joined = previous.select(*join_keys, source.alias("old")).join(
        current.select(*join_keys, source.alias("new")), join_keys, "full"
    )
    changed_sources = changed_files.select(
        col("file_path").alias("source_path"), lit(True).alias("is_touched")
    ).distinct()
    status = (
        when(col("old").isNull(), "added")
        .when(col("new").isNull(), "removed")
        .when(
            ~col("old.source_path").eqNullSafe(col("new.source_path"))
            | col("is_touched"),
            "source_changed",
        )
        .otherwise("kept")
    )
    outputs = joined.withColumn("shown", coalesce("new", "old")).select("*", "shown.*")
    flagged = skew_join(outputs, changed_sources, ["source_path"], "left")
    return flagged.select(
        *join_keys, status.alias("status"), "source_path", "modified_at"
    )
