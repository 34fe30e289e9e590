"""Read and write sitemaps and RSS feeds with Spark's XML data source."""

from __future__ import annotations

from xml.sax.saxutils import escape

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    lit,
    posexplode,
    regexp_replace,
    sort_array,
    struct,
)

from dockmark.sources import files

FEED_NAME = "index.xml"

# Namespace and maximum number of URLs per file, as defined by the sitemap protocol.
_SITEMAP_NAMESPACE = 'xmlns="http://www.sitemaps.org/schemas/sitemap/0.9"'
_URLS_PER_SITEMAP = 50_000

_INVALID_XML_CHARS = r"[\x00-\x08\x0B\x0C\x0E-\x1F\ufffe\uffff]"
_XML_READ_OPTIONS = {"ignoreSurroundingSpaces": "false", "mode": "FAILFAST"}


def write_sitemap(entries_df: DataFrame, folder: str) -> None:
    """Write ``(loc, lastmod)`` rows in parallel as standalone sitemap files within the protocol's URL limit."""
    writer = entries_df.write.option("maxRecordsPerFile", _URLS_PER_SITEMAP)
    writer.format("xml").options(
        rootTag=f"urlset {_SITEMAP_NAMESPACE}", rowTag="url"
    ).save(folder)


def write_sitemap_index(
    spark: SparkSession, folder: str, folder_url: str, path: str
) -> None:
    """Write a sitemap index listing the sitemaps in ``folder``, which is served at ``folder_url``."""
    urls = (
        escape(f"{folder_url}/{name}") for name in files.find(spark, folder, "part-*")
    )
    entries = "".join(f"<sitemap><loc>{url}</loc></sitemap>\n" for url in urls)
    files.write_new_text(
        spark, path, f"<sitemapindex {_SITEMAP_NAMESPACE}>\n{entries}</sitemapindex>\n"
    )


def read_sitemap(spark: SparkSession, folder: str) -> DataFrame:
    """Read the entries of all sitemap files in ``folder``."""
    reader = spark.read.format("xml").options(**_XML_READ_OPTIONS, rowTag="url")
    return reader.schema("loc string, lastmod string").load(files.escape_glob(folder))


def write_feed(items: DataFrame, folder: str, title: str, base_url: str) -> None:
    """Write a small set of recent ``items`` as one RSS 2.0 file, replacing invalid XML characters with U+FFFD."""
    item = struct(
        _sanitize_xml_text("title"),
        "link",
        col("link").alias("guid"),
        _sanitize_xml_text("description"),
        col("pub_date").alias("pubDate"),
    )
    channel_df = items.agg(
        lit(title).alias("title"),
        lit(base_url).alias("link"),
        lit(f"Latest notes on {title}").alias("description"),
        sort_array(collect_list(struct("position", item.alias("item"))))["item"].alias(
            "item"
        ),
    )
    channel_df.write.format("xml").options(
        rootTag='rss version="2.0"', rowTag="channel"
    ).save(folder)
    files.rename_single_part_file(items.sparkSession, folder, FEED_NAME)


def _sanitize_xml_text(col_name: str) -> Column:
    return regexp_replace(col_name, _INVALID_XML_CHARS, "\ufffd").alias(col_name)


def read_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Read the items of the feed in ``folder`` with their 1-based positions."""
    schema = "item array<struct<title: string, link: string, description: string, pubDate: string>>"
    reader = spark.read.format("xml").options(**_XML_READ_OPTIONS, rowTag="channel")
    items_df = (
        reader.schema(schema)
        .load(files.escape_glob(folder))
        .select(posexplode("item").alias("at", "item"))
    )
    return items_df.select(
        (col("at") + 1).alias("position"),
        "item.title",
        "item.link",
        "item.description",
        col("item.pubDate").alias("pub_date"),
    )
