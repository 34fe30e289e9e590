"""Queries over ``pages``, a table of raw HTML documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from dockmark.functions.html_text import visible_text
from dockmark.operators.html_pages import extract_html_links
from dockmark.sources.tables import repartition_if_small, read_table


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(read_table(spark, data_dir, "pages"))


def html_plain_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each document to the same escaped plain text format used for notes."""
    return _read_documents(spark, data_dir).select(
        "page_id", visible_text(col("html")).alias("plain_text")
    )


def html_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract links and media sources from each document."""
    return extract_html_links(_read_documents(spark, data_dir))
