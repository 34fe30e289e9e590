"""Resolve raw HTML and reference-style links in notes, which the other link operators skip.

These operators expect a file listing with metadata and ``content``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count_if,
    greatest,
    posexplode,
    substring_index,
    when,
)

from dockmark.functions import html_text
from dockmark.functions.other_links import extract_other_links
from dockmark.functions.urls import classify_url
from dockmark.operators.notes import linking
from dockmark.operators.notes.metadata import is_published
from dockmark.operators.notes.scan import is_note
from dockmark.operators.relational import skew_join

_SYNTAXES = ("wiki", "inline", "html", "reference")


def resolve_other_links(notes: DataFrame, files: DataFrame) -> DataFrame:
    """Return one row per HTML or reference-style link, resolving internal links against ``files`` by file name."""
    raw_link = col("written")
    is_html = col("syntax") == "html"
    links_df = notes.select(
        "file_path", posexplode(extract_other_links(col("content"))).alias("at", "link")
    )
    links_df = links_df.select("file_path", (col("at") + 1).alias("position"), "link.*")
    links_df = links_df.withColumn(
        "address",
        when(is_html, html_text.extract_tag_target(raw_link)).otherwise(raw_link),
    )
    named_links = linking.with_link_names(
        links_df.withColumn("target", substring_index("address", "#", 1))
    )
    link_class = classify_url(col("address"))
    return linking.look_up_names(
        named_links, linking.build_name_lookup(linking.build_catalog_entries(files))
    ).select(
        "file_path",
        "position",
        "syntax",
        "is_embed",
        col("address").alias("target"),
        link_class.alias("link_class"),
        *(
            when(link_class == "internal", col(name)).alias(name)
            for name in ("target_slug", "found")
        ),
    )


def compute_asset_usage(files: DataFrame) -> DataFrame:
    """Count the published notes referencing each asset, per link syntax. ``files`` must also have ``written_links``."""
    published_notes = files.where(is_published())
    reference_cols = ("target_slug", "syntax", "file_path")
    markdown_links = linking.resolve_shortest(published_notes, files)
    other_links = resolve_other_links(published_notes, files)
    references = (
        markdown_links.select(*reference_cols)
        .union(other_links.select(*reference_cols))
        .distinct()
    )
    counts = {
        f"{syntax}_notes": count_if(col("syntax") == syntax) for syntax in _SYNTAXES
    }
    usage = references.groupBy(col("target_slug").alias("slug")).agg(
        *(count.alias(name) for name, count in counts.items())
    )
    assets = skew_join(
        files.where(~is_note()).select("file_path", "slug"), usage, ["slug"], "left"
    ).fillna(0)
    return assets.select(
        "file_path", "slug", *counts, (greatest(*counts) > 0).alias("is_used")
    )
