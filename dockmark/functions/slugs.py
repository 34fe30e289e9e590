"""Build and manipulate slugs and site URL paths.

A *slug* is a file's URL path without leading or trailing slashes, such as ``guides/first-steps``.
A folder's index page has a slug like ``guides/index``. A *simple slug* is the form used in links:
it omits the trailing ``index`` (``guides/``), and is ``/`` for the home page.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_except,
    array_join,
    call_function,
    concat,
    flatten,
    greatest,
    left,
    length,
    lit,
    octet_length,
    regexp_extract,
    regexp_replace,
    repeat,
    replace,
    sequence,
    size,
    split,
    substr,
    substring_index,
    transform,
    when,
)

from dockmark.functions.text import SPACE, replace_each

INDEX = "index"
TAG_FOLDER = "tags"

# Slug replacements for characters that are special in URLs. Whitespace becomes "-".
SLUG_REPLACEMENTS = {"&": "-and-", "%": "-percent", "?": "", "#": ""}

# Extensions that identify a file as a page. They are omitted from its slug.
PAGE_EXTENSIONS = (".md", ".html")

_EXTENSION = r"\.[A-Za-z0-9]++\z"


def slug_text(text: Column) -> Column:
    """Replace characters that are not allowed in a slug, preserving case and accents."""
    return replace_each(regexp_replace(text, SPACE, "-"), SLUG_REPLACEMENTS)


def file_extension(path: Column) -> Column:
    """Return the ASCII alphanumeric extension of ``path``, including the dot, or ``''`` if there is none."""
    return regexp_extract(path, _EXTENSION, 0)


def slug_of(path: Column) -> Column:
    """Slugify a file path: ``a/b & c?.md`` becomes ``a/b--and--c``, and ``a/_index.md`` becomes ``a/index``."""
    stem = regexp_replace(
        slug_text(regexp_replace(path, _EXTENSION, "")),
        r"_index\z(?<![^/]_index)",
        INDEX,
    )
    page_extension = "|".join(rf"\{suffix}\z" for suffix in PAGE_EXTENSIONS)
    return concat(
        stem, regexp_extract(path, f"(?=\\.)(?!{page_extension}){_EXTENSION}", 0)
    )


def is_valid_slug(slug: Column) -> Column:
    """Check that ``slug`` has no leading dot and no leading or trailing slash."""
    return ~(slug.startswith(".") | slug.startswith("/") | slug.endswith("/"))


def last_segment(path: Column) -> Column:
    """Return the part of ``path`` after the last slash, or the whole path if there is no slash."""
    return substring_index(path, "/", -1)


def folder_depth(path: Column) -> Column:
    """Return the number of ancestor folders in ``path``."""
    return octet_length(path) - octet_length(replace(path, lit("/")))


def parent_folder(path: Column) -> Column:
    """Return the part of ``path`` before the last slash, or ``''`` if there is no slash."""
    return substr(path, lit(1), length(path) - length(last_segment(path)) - 1)


def path_prefixes(path: Column) -> Column:
    """Return every prefix of ``path``: ``a/b/c`` gives ``a``, ``a/b`` and ``a/b/c``."""
    return transform(
        sequence(lit(1), folder_depth(path) + 1),
        lambda depth: first_segments(path, depth),
    )


def folders_above(path: Column) -> Column:
    """Return the ancestor folders of ``path``: ``a/b/c`` gives ``a`` and ``a/b``."""
    return F.slice(path_prefixes(path), 1, folder_depth(path))


def first_segments(path: Column, count: Column) -> Column:
    """Return the first ``count`` segments of ``path``."""
    return call_function("substring_index", path, lit("/"), count)


def ancestor_tags(tags: Column) -> Column:
    """Return the distinct ancestors of nested tags, excluding any already in ``tags``."""
    return array_except(flatten(transform(array_compact(tags), folders_above)), tags)


def is_index(slug: Column) -> Column:
    """Check whether ``slug`` is a folder's index page or the home page."""
    return (slug == INDEX) | slug.endswith(f"/{INDEX}")


def folder_index_slug(folder: Column) -> Column:
    """Return the slug of a folder's index page. The root folder is ``''``."""
    return when(folder == "", INDEX).otherwise(concat(folder, lit(f"/{INDEX}")))


def tag_slug(tag: Column) -> Column:
    """Return the slug of a tag's page."""
    return concat(lit(f"{TAG_FOLDER}/"), tag)


def site_path(slug: Column) -> Column:
    """Return the path relative to the site root: the simple slug, or ``''`` for the home page."""
    return when(is_index(slug), left(slug, length(slug) - len(INDEX))).otherwise(slug)


def simple_slug(slug: Column) -> Column:
    """Drop a trailing ``index`` segment, if any: ``a/index`` becomes ``a/``, and ``index`` becomes ``/``."""
    return when(slug == INDEX, "/").otherwise(site_path(slug))


def path_to_root(slug: Column) -> Column:
    """Return the relative path from the page at ``slug`` to the site root, with a trailing slash."""
    return when(slug.contains("/"), repeat(lit("../"), folder_depth(slug))).otherwise(
        "./"
    )


def relative_href(from_slug: Column, to_slug: Column) -> Column:
    """Build a relative URL from one page to another via the site root."""
    return concat(path_to_root(from_slug), site_path(to_slug))


def normalise(path: Column) -> Column:
    """Drop empty and ``.`` segments from ``path`` and resolve ``..`` segments, stopping at the root."""

    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, greatest(size(acc) - 1, lit(0)))
        return (
            when(segment == "..", parent)
            .when(segment.isin("", "."), acc)
            .otherwise(array_append(acc, segment))
        )

    return array_join(
        aggregate(split(path, "/"), array().cast("array<string>"), apply_segment), "/"
    )
