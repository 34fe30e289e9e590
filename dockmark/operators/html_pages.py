"""Extract links and media sources from HTML documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, posexplode

from dockmark.functions import html_text
from dockmark.functions.urls import classify_url


def extract_html_links(
    documents: DataFrame, key_col: str = "page_id", html_col: str = "html"
) -> DataFrame:
    """Return one row per hyperlink or media embed, in document order, classified the same way as note links."""
    tag, target = col("tag"), col("target")
    tags = documents.select(
        key_col,
        posexplode(html_text.extract_link_tags(col(html_col))).alias("at", "tag"),
    )
    links_df = tags.select(
        key_col,
        (col("at") + 1).alias("position"),
        html_text.extract_tag_name(tag).alias("element"),
        html_text.extract_tag_target(tag).alias("target"),
    )
    return links_df.withColumn("link_class", classify_url(target))
