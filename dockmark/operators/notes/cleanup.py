"""Normalize notes from different tools to a single Markdown dialect."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, col, lit, regexp_count, transform

from dockmark.functions import dialects, markdown
from dockmark.functions.text import interleave, trim


def clean_wiki_markup(notes: DataFrame) -> DataFrame:
    """Rewrite highlights and arrows in each note's content and count the removed comments."""
    prose = transform(markdown.extract_prose(col("content")), dialects.wiki_prose)
    comment_count = regexp_count(
        markdown.strip_front_matter(col("source")), lit(markdown.COMMENT)
    )
    return notes.select(
        "file_path",
        _restore_code(prose).alias("cleaned"),
        comment_count.alias("comments_removed"),
    )


def clean_outliner_markup(notes: DataFrame) -> DataFrame:
    """Rewrite outliner markup, tasks and quotes in each note's content and count the rewrites."""
    rewritten = transform(
        markdown.extract_prose(col("content")), dialects.outliner_prose
    )
    return notes.withColumn("prose", rewritten).select(
        "file_path",
        _restore_code(col("prose.text")).alias("cleaned"),
        aggregate("prose.rewrites", lit(0), lambda total, count: total + count).alias(
            "rewrites"
        ),
    )


def clean_export_markup(notes: DataFrame) -> DataFrame:
    """Rewrite exporter shortcodes and math markup in each note's full source."""
    cleaned = notes.withColumn("cleaned", dialects.exported_source(col("source")))
    return cleaned.select(
        "file_path", "cleaned", (col("cleaned") != col("source")).alias("changed")
    )


def _restore_code(prose: Column) -> Column:
    return trim(interleave(prose, markdown.extract_code(col("content"))))
