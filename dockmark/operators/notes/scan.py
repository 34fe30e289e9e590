"""Filter the files in a content folder and assign their site slugs.

Input DataFrames have ``file_path`` (relative, ``/``-separated) and ``body`` (null for binary files).
"""

from __future__ import annotations

import glob
from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from dockmark.functions import markdown, slugs
from dockmark.operators.relational import with_group_size

# Glob patterns for files and folders to exclude, relative to the content root.
IGNORED = ("private", "templates")
NOTE_EXTENSION = ".md"


def is_listed(file_path: Column, ignore_patterns: Sequence[str] = IGNORED) -> Column:
    """Check that a file has an extension and that neither it nor any ancestor folder is hidden or ignored."""
    is_excluded = file_path.startswith(".") | file_path.contains("/.")
    if ignore_patterns:
        globs = (
            pattern.strip("/") + suffix
            for pattern in ignore_patterns
            for suffix in ("", "/**")
        )
        regexes = (
            glob.translate(pattern, recursive=True, include_hidden=True, seps="/")
            for pattern in globs
        )
        is_excluded |= file_path.rlike(rf"\A(?:{'|'.join(regexes)})")
    return slugs.last_segment(file_path).contains(".") & ~is_excluded


def is_note() -> Column:
    """Check whether a row from :func:`scan_files` is a note rather than an asset."""
    return col("kind") == "note"


def scan_files(files: DataFrame, ignore_patterns: Sequence[str] = IGNORED) -> DataFrame:
    """Return the included files with ``kind`` and ``slug``, plus ``source`` and ``content`` for notes."""
    included_files = files.where(
        is_listed(col("file_path"), ignore_patterns)
    ).withColumns(_file_columns())
    return included_files.drop("body").withColumn(
        "content", markdown.extract_content(col("source"))
    )


@cache
def _file_columns() -> dict[str, Column]:
    path = col("file_path")
    is_markdown = path.endswith(NOTE_EXTENSION)
    return {
        "kind": when(is_markdown, "note").otherwise("asset"),
        "slug": slugs.slug_of(path),
        "source": when(is_markdown, markdown.normalize_source(col("body"))),
    }


def scan_notes(files: DataFrame, ignore_patterns: Sequence[str] = IGNORED) -> DataFrame:
    """Return only the notes from :func:`scan_files`."""
    return scan_files(files, ignore_patterns).where(is_note())


def build_slug_catalog(included_files: DataFrame) -> DataFrame:
    """Return each included file's slug and the number of files that share it."""
    slug = col("slug")
    catalog = included_files.select(
        "file_path",
        slug,
        slugs.simple_slug(slug).alias("simple_slug"),
        slugs.is_valid_slug(slug).alias("slug_valid"),
    )
    return with_group_size(catalog, "slug", "same_slug")
