"""Extract links from notes and resolve their targets.

These operators expect a file listing with metadata and ``written_links`` (see :func:`with_links`).
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_join,
    bool_or,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    explode,
    greatest,
    inline,
    lit,
    posexplode,
    regexp_extract,
    size,
    struct,
    transform,
    when,
)

from dockmark.functions import links, slugs
from dockmark.functions.text import null_if_empty, apply_regex_rules
from dockmark.functions.urls import percent_decode
from dockmark.operators.notes.metadata import is_published
from dockmark.operators.notes.scan import is_note
from dockmark.operators.relational import (
    with_non_inlined_column,
    skew_join,
    with_group_size,
)
from dockmark.workspace import checkpoint

# Size suffix of a wiki image label. Groups: width, height.
_IMAGE_SIZE = r"(?<!\d)(\d++)(?:x(\d++))?+\z"


def with_links(files: DataFrame) -> DataFrame:
    """Add ``written_links``: the raw links and embeds in each note's prose."""
    return files.withColumn("written_links", links.written_links(col("content")))


def extract_links(notes: DataFrame) -> DataFrame:
    """Return one row per link with its ``position``, parsed parts, ``link_class`` and the note's columns."""
    # Exploding a bare column would make the optimizer infer a non-empty filter that parses the note again.
    exploded_links = posexplode(concat("written_links", array())).alias(
        "position", "link"
    )
    links_df = (
        notes.select("*", exploded_links)
        .drop("written_links")
        .withColumn("position", col("position") + 1)
    )
    return with_link_parts(links_df)


def with_link_parts(df: DataFrame) -> DataFrame:
    """Parse the raw ``link`` column and add its parts and ``link_class``."""
    return df.select("*", inline(array(_parts()))).withColumn(
        "link_class", links.classify_link(col("target"))
    )


@cache
def _parts() -> Column:
    return struct(
        *(part.alias(name) for name, part in links.parse_link(col("link")).items())
    )


def classify_embeds(links_df: DataFrame) -> DataFrame:
    """Select the embeds from extracted links and add their media type, plus alt text and dimensions for images."""
    label = col("label")
    media_type = col("media_type")
    supports_size = (
        (media_type == "image")
        & (col("syntax") == "wiki")
        & (col("link_class") != "external")
    )
    label_without_size = apply_regex_rules(
        label, [(_IMAGE_SIZE, ""), (r"(?<![| ])[| ]++\z", "")]
    )
    embeds = links_df.where("is_embed").withColumn(
        "media_type", links.media_type(col("syntax"), col("target"))
    )
    return embeds.select(
        "file_path",
        "position",
        "target",
        "media_type",
        null_if_empty(
            when(supports_size, label_without_size).when(media_type == "image", label)
        ).alias("alt"),
        when(supports_size, null_if_empty(regexp_extract(label, _IMAGE_SIZE, 1))).alias(
            "width"
        ),
        when(supports_size, null_if_empty(regexp_extract(label, _IMAGE_SIZE, 2))).alias(
            "height"
        ),
    )


def addresses() -> Column:
    """Return an array of a file's aliases and its slug."""
    return array_append("aliases", col("slug"))


def build_catalog_entries(files: DataFrame) -> DataFrame:
    """Return every possible link target as ``entry``: the slugs and aliases of all files, including drafts."""
    return files.select(explode(addresses()).alias("entry"))


def build_name_lookup(entries: DataFrame) -> DataFrame:
    """Build a lookup table keyed by ``name`` so that links can be resolved with a single join.

    ``is_entry``: the name is itself a catalog entry. ``only_match``: the entry whose last segment is
    the name, if unique. ``is_ambiguous``: multiple distinct entries have that last segment.
    """
    entry, name = col("entry"), col("name")
    names = entries.withColumn(
        "name", explode(array_distinct(array(entry, slugs.last_segment(entry))))
    )
    match = when(slugs.last_segment(entry) == name, entry)
    min_match, max_match = F.min(match), F.max(match)
    return names.groupBy("name").agg(
        bool_or(entry == name).alias("is_entry"),
        when(min_match == max_match, min_match).alias("only_match"),
        (min_match < max_match).alias("is_ambiguous"),
    )


def with_link_names(links_df: DataFrame) -> DataFrame:
    """Add each target's slugified ``name``, dot segments (``dots``) and eligibility for name lookup (``by_name``)."""
    decoded = col("decoded")
    named_links = links_df.withColumn(
        "decoded", percent_decode(col("target"))
    ).withColumns(
        {
            "name": links.normalize_target_path(decoded),
            "dots": links.extract_dot_segments(decoded),
            "by_name": ~links.has_parent_segment(decoded),
        }
    )
    return with_non_inlined_column(
        named_links, "name", slugs.slug_of(col("name"))
    ).drop("decoded")


def look_up_names(named_links: DataFrame, name_lookup: DataFrame) -> DataFrame:
    """Add ``target_slug`` and ``found``. A unique file name resolves to that file; other names are root-relative."""
    unique_match = when(
        col("by_name") & (col("name") != slugs.INDEX), col("only_match")
    )
    target_exists = unique_match.isNotNull() | col("is_entry").eqNullSafe(True)
    joined = skew_join(named_links, name_lookup, ["name"], "left")
    return joined.withColumns(
        {"target_slug": coalesce(unique_match, col("name")), "found": target_exists}
    )


def resolve_shortest(notes: DataFrame, files: DataFrame) -> DataFrame:
    """Resolve the internal links in ``notes`` against ``files`` by file name.

    ``href`` is the target's relative URL, and ``url`` is ``href`` with the link's anchor appended.
    """
    resolved = look_up_names(
        _extract_internal_links(notes), build_name_lookup(build_catalog_entries(files))
    )
    return _with_url(
        resolved.withColumn(
            "href", slugs.relative_href(col("slug"), col("target_slug"))
        )
    )


def resolve_by_path(
    notes: DataFrame,
    files: DataFrame,
    strategies: Sequence[str] = ("absolute", "relative"),
) -> DataFrame:
    """Resolve each internal link once per strategy: ``absolute`` from the root, ``relative`` from the note's folder."""
    slug = col("slug")
    name = col("name")
    dot_segments = col("dots")
    relative_prefix = when(
        size(dot_segments) > 0, array_join(dot_segments, "/")
    ).otherwise(".")
    resolutions = {
        "absolute": (name, slugs.relative_href(slug, name)),
        "relative": (
            links.resolve_relative_slug(slug, dot_segments, name),
            concat(relative_prefix, lit("/"), slugs.site_path(name)),
        ),
    }
    strategy_rows = array(
        *(array(lit(strategy), *resolutions[strategy]) for strategy in strategies)
    )
    outcome = col("outcome")
    resolved = _extract_internal_links(notes).withColumn(
        "outcome", explode(strategy_rows)
    )
    resolved = resolved.withColumns(
        {"strategy": outcome[0], "target_slug": outcome[1], "href": outcome[2]}
    )
    known_targets = (
        build_catalog_entries(files)
        .select(col("entry").alias("target_slug"), lit(True).alias("found"))
        .distinct()
    )
    return _with_url(
        skew_join(resolved, known_targets, ["target_slug"], "left").fillna(
            {"found": False}
        )
    )


def _with_url(resolved: DataFrame) -> DataFrame:
    return resolved.withColumn("url", links.append_anchor(col("href"), col("anchor")))


def _extract_internal_links(notes: DataFrame) -> DataFrame:
    return with_link_names(extract_links(notes).where(col("link_class") == "internal"))


def find_broken_links(files: DataFrame) -> DataFrame:
    """Return each published note's unresolved targets, with the cause and the number of notes linking to each."""
    cause = when(col("is_ambiguous"), "ambiguous").otherwise("missing")
    broken_links = (
        resolve_shortest(files.where(is_published()), files)
        .where(~col("found"))
        .groupBy("file_path", "target_slug", cause.alias("cause"))
        .agg(count("*").alias("link_count"))
    )
    return with_group_size(checkpoint(broken_links), "target_slug", "linking_notes")


def find_unused_assets(files: DataFrame) -> DataFrame:
    """Return assets that no published note links to or embeds, with the number of drafts that reference each."""
    usage = (
        resolve_shortest(files, files)
        .groupBy(col("target_slug").alias("slug"))
        .agg(
            bool_or(~col("is_draft")).alias("is_used"),
            count_distinct(when(col("is_draft"), col("file_path"))).alias(
                "draft_notes"
            ),
        )
    )
    assets = files.where(~is_note()).select("file_path", "slug")
    unused_assets = skew_join(assets, usage, ["slug"], "left").where(
        ~col("is_used").eqNullSafe(True)
    )
    return unused_assets.select(
        "file_path", "slug", coalesce("draft_notes", lit(0)).alias("draft_notes")
    )


def build_alias_redirects(published_notes: DataFrame) -> DataFrame:
    """Build one redirect per note and alias. ``claims`` counts the notes that declare the same alias.

    An alias that starts with ``./`` or ``../`` is resolved against the note's folder, or against
    the parent folder if the note is a folder index page.
    """
    slug = col("slug")
    base_depth = slugs.folder_depth(slug) - slugs.is_index(slug).cast("int")
    base_path = slugs.first_segments(slug, greatest(base_depth, lit(0)))

    def resolve_alias(alias: Column) -> Column:
        is_relative = alias.startswith("./") | alias.startswith("../")
        return when(
            is_relative, slugs.normalise(concat_ws("/", base_path, alias))
        ).otherwise(alias)

    aliases = published_notes.withColumn(
        "alias_slug", explode(array_distinct(transform("aliases", resolve_alias)))
    )
    redirects = aliases.select(
        "alias_slug",
        "file_path",
        slugs.simple_slug(slug).alias("target"),
        slugs.relative_href(col("alias_slug"), slug).alias("redirect_url"),
    )
    return with_group_size(checkpoint(redirects), "alias_slug", "claims")
