"""Extract note metadata from front matter and commit history."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat,
    lit,
    regexp_replace,
    struct,
    transform,
    when,
)

from dockmark.functions import front_matter, slugs
from dockmark.functions.text import null_if_empty
from dockmark.functions.times import (
    timestamp_literal,
    parse_loose_instant,
    null_if_epoch,
)
from dockmark.operators.notes.scan import is_note

# Accepted front matter keys for each property, in order of precedence.
SYNONYMS = {
    "tags": ("tags", "tag"),
    "aliases": ("aliases", "alias"),
    "css_classes": ("cssclasses", "cssclass"),
    "social_image": ("socialImage", "image", "cover"),
    "created": ("created", "date"),
    "modified": ("modified", "lastmod", "updated", "last-modified"),
    "published": ("published", "publishDate", "date"),
}

DATE_SOURCES = ("header", "history", "file")

# Input columns used to resolve a note's dates.
DATE_INPUTS = ("created", "modified", "published", "born_at", "saved_at")


def extract_metadata(files: DataFrame) -> DataFrame:
    """Add normalized front matter properties as columns, plus a ``header`` map of all front matter fields.

    Malformed front matter sets ``header_error`` and contributes no values.
    """
    return files.withColumn(
        "header", front_matter.parse_front_matter(col("source"))
    ).withColumns(_property_columns())


@cache
def _property_columns() -> dict[str, Column]:
    header = col("header")

    def get_text(name: str) -> Column:
        return front_matter.get_text_field(header, *SYNONYMS.get(name, (name,)))

    def get_list(name: str) -> Column:
        return front_matter.get_list_field(header, *SYNONYMS[name])

    file_name = regexp_replace(slugs.last_segment(col("file_path")), r"\.md\z", "")
    permalink = array_compact(array(null_if_empty(get_text("permalink"))))
    return {
        "title": coalesce(null_if_empty(get_text("title")), file_name),
        "tags": array_distinct(transform(get_list("tags"), slugs.slug_text)),
        "aliases": concat(transform(get_list("aliases"), slugs.slug_text), permalink),
        "css_classes": get_list("css_classes"),
        "description": get_text("description"),
        "social_image": get_text("social_image"),
        "created": null_if_empty(get_text("created")),
        "modified": coalesce(
            null_if_empty(get_text("modified")), null_if_empty(get_text("created"))
        ),
        "published": null_if_empty(get_text("published")),
        "header_error": header.isNull(),
        "is_draft": front_matter.is_set(header, "draft"),
        "opted_in": front_matter.is_set(header, "publish"),
        "wants_outline": ~front_matter.is_field_false(header, "enableToc"),
    }


def is_published(require_opt_in: bool = False) -> Column:
    """Check whether a file is a non-draft note that has also opted in, if required. Needs the metadata columns."""
    is_non_draft_note = is_note() & ~col("is_draft")
    return is_non_draft_note & col("opted_in") if require_opt_in else is_non_draft_note


def resolve_dates(
    notes: DataFrame,
    commits: DataFrame | None,
    now: datetime,
    priority: Sequence[str] = DATE_SOURCES,
) -> DataFrame:
    """Add ``created_at``, ``modified_at``, ``published_at`` and ``modified_from`` to notes with metadata.

    Each timestamp comes from the first non-null source in ``priority``. If there is none, or the value
    is unparseable or the epoch, it defaults to ``now``. Invalid values don't fall through to the next
    source, so a mistyped date stands out as recent instead of being masked by a plausible one.
    """
    if commits is None:
        notes = notes.withColumn("last_commit", lit(None).cast("timestamp"))
    else:
        last_commits = commits.groupBy("file_path").agg(
            null_if_epoch(F.max("committed_at")).alias("last_commit")
        )
        notes = notes.join(last_commits, "file_path", "left")

    def coalesce_by_priority(**source_cols: str) -> Column:
        def build_candidate(source: str) -> Column:
            value = col(source_cols[source])
            timestamp = parse_loose_instant(value) if source == "header" else value
            return when(
                value.isNotNull(),
                struct(lit(source).alias("source"), timestamp.alias("time")),
            )

        null_candidate = lit(None).cast("struct<source:string,time:timestamp>")
        return coalesce(
            *(build_candidate(source) for source in priority if source in source_cols),
            null_candidate,
        )

    selected_dates = {
        "created_at": coalesce_by_priority(header="created", file="born_at"),
        "modified_at": coalesce_by_priority(
            header="modified", history="last_commit", file="saved_at"
        ),
        "published_at": coalesce_by_priority(header="published"),
    }
    timestamps = {
        name: coalesce(null_if_epoch(col(name)["time"]), timestamp_literal(now))
        for name in selected_dates
    }
    modified_source = col("modified_at")["source"]
    return (
        notes.withColumns(selected_dates)
        .withColumns({**timestamps, "modified_from": modified_source})
        .drop("last_commit")
    )
