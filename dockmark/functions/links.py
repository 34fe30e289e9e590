"""Extract and parse links, embeds and tags from a note's prose."""

from __future__ import annotations

from functools import cache

import regex
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    arrays_zip,
    coalesce,
    concat,
    concat_ws,
    create_map,
    lit,
    lower,
    regexp_extract,
    size,
    substr,
    when,
)

from dockmark.functions.markdown import CODE, LINES, slugify_heading, find_outside
from dockmark.functions.slugs import INDEX, file_extension, first_segments, folder_depth
from dockmark.functions.text import (
    find_all,
    null_if_empty,
    replace_each,
    apply_regex_rules,
    trim,
)
from dockmark.functions.urls import has_scheme, percent_decode

# [[target#anchor|label]] and [label](target#anchor); a leading "!" makes either an embed.
_WIKI_LINK = r"\[\[[^\[\]#|\n]*+(?:#[^\[\]#|\n]*+)?+(?:\|[^\[\]#\n]*+)?+\]\]"
_INLINE_LINK = r"\[[^\[\]\n]*+\]\([^\p{IsWhite_Space}()]*+\)"
PLAIN_LINK = f"(?:{_WIKI_LINK}|{_INLINE_LINK})"
LINK = f"!?{PLAIN_LINK}"

# File extensions that identify a wiki embed as media rather than a transcluded note.
WIKI_MEDIA_TYPES = {
    "image": ("png", "jpg", "jpeg", "gif", "bmp", "svg", "webp"),
    "video": ("mp4", "webm", "ogv", "mov", "mkv"),
    "audio": ("mp3", "wav", "m4a", "ogg", "3gp", "flac"),
    "pdf": ("pdf",),
}

# File extensions that identify any other embed as a video rather than an image.
VIDEO_EXTENSIONS = (
    "mp4",
    "webm",
    "ogg",
    "avi",
    "mov",
    "flv",
    "wmv",
    "mkv",
    "mpg",
    "mpeg",
    "3gp",
    "m4v",
)

# Matches a playlist URL, or a hosted video URL with an 11-character video ID.
_HOSTED_VIDEO = r"[?&]list=[^&?]|(?:watch\?v=|&v=|embed/|v/)[^&?]{11}(?:[&?]|\z)"


def written_links(content: Column) -> Column:
    """Return the raw text of every link and embed in the prose, in document order."""
    return find_outside(content, CODE, f"({LINK})", starts_with=r"[`!\[]")


def split_at_links(content: Column) -> Column:
    """Split ``content`` losslessly into ``(lead, link)`` pairs. Trailing text is paired with an empty ``link``."""
    pattern = rf"{LINES}\G((?:[^`!\[]++|{CODE}|(?!{LINK}).)*+)({LINK}|\z)"
    return arrays_zip(
        find_all(content, pattern, 1).alias("lead"),
        find_all(content, pattern, 2).alias("link"),
    )


def parse_link(link: Column) -> dict[str, Column]:
    """Parse a raw link into ``syntax``, ``is_embed``, ``target``, ``anchor`` and ``label`` columns."""
    is_wiki = link.endswith("]")
    wiki_link = replace_each(link, {"\\|": "|"})

    def extract_field(wiki_regex: str, inline_regex: str) -> Column:
        return trim(
            when(is_wiki, regexp_extract(wiki_link, wiki_regex, 1)).otherwise(
                regexp_extract(link, inline_regex, 1)
            )
        )

    return {
        "syntax": when(is_wiki, "wiki").otherwise("inline"),
        "is_embed": link.startswith("!"),
        "target": extract_field(r"\[\[([^#|\]]*+)", r"\]\(([^#)]*+)"),
        "anchor": null_if_empty(
            extract_field(r"\A[^#|]*+#([^|\]]*+)", r"\]\([^#]*+#([^)]*+)")
        ),
        "label": null_if_empty(extract_field(r"\|([^\]]*+)", r"\[([^\]]*+)")),
    }


def classify_link(target: Column) -> Column:
    """Classify a link target as ``external``, ``in_page`` (anchor only) or ``internal``."""
    return (
        when(has_scheme(target), "external")
        .when(target == "", "in_page")
        .otherwise("internal")
    )


def media_type(syntax: Column, target: Column) -> Column:
    """Return an embed's media type, or ``transclusion`` if it embeds another note."""
    extension = substr(file_extension(target), lit(2))
    map_args = [
        lit(value)
        for kind, extensions in WIKI_MEDIA_TYPES.items()
        for ext in extensions
        for value in (ext, kind)
    ]
    wiki_type = coalesce(create_map(*map_args)[lower(extension)], lit("transclusion"))
    return (
        when((syntax == "wiki") & ~has_scheme(target), wiki_type)
        .when(extension.isin(*VIDEO_EXTENSIONS), "video")
        .when(has_scheme(target) & target.rlike(_HOSTED_VIDEO), "hosted_video")
        .otherwise("image")
    )


def normalize_target_path(decoded_target: Column) -> Column:
    """Return the target's file path with empty, ``.`` and ``..`` segments removed.

    Folder targets and paths that end up empty map to the corresponding index page.
    """
    empty_or_dot_segment = r"(?<![^/])\.{0,2}+(?:/|\z)"
    return apply_regex_rules(
        decoded_target,
        [
            (r"/\z", f"/{INDEX}"),
            (empty_or_dot_segment, ""),
            (r"/\z", ""),
            (r"\A\z", INDEX),
        ],
    )


def extract_dot_segments(decoded_target: Column) -> Column:
    """Return the ``.`` and ``..`` segments of a target, in order."""
    return find_all(decoded_target, r"(?<![^/])\.\.?(?![^/])")


def has_parent_segment(decoded_target: Column) -> Column:
    """Check whether a target contains a ``..`` segment."""
    return concat(lit("/"), decoded_target, lit("/")).contains("/../")


def resolve_relative_slug(
    from_slug: Column, dot_segments: Column, name: Column
) -> Column:
    """Resolve ``name`` against the folder of ``from_slug``, moving up one level per ``..`` and stopping at the root."""
    base_depth = folder_depth(from_slug) - size(array_remove(dot_segments, "."))
    return concat_ws(
        "/", when(base_depth > 0, first_segments(from_slug, base_depth)), name
    )


def append_anchor(href: Column, anchor: Column) -> Column:
    """Append the decoded, slugified anchor to ``href``, if any. PDF anchors such as ``page=3`` are only decoded."""
    decoded = percent_decode(anchor)
    return concat_ws(
        "#",
        href,
        when(href.endswith(".pdf"), decoded).otherwise(slugify_heading(decoded)),
    )


def text_tags(content: Column) -> Column:
    """Extract distinct ``#tags`` outside code and links, ignoring matches that contain only digits and slashes."""
    segment = rf"[\p{{L}}0-9_\-\p{{M}}{_build_emoji_ranges()}]++"
    matches = find_outside(
        content,
        f"{CODE}|{LINK}",
        rf"(?<![^ \n])#({segment}(?:/{segment})*+)",
        starts_with=r"[`!\[#]",
    )
    return array_distinct(F.filter(matches, lambda tag: tag.rlike("[^0-9/]")))


@cache
def _build_emoji_ranges() -> str:
    """Build regex ranges for non-ASCII characters with the Unicode Emoji property, which Java 17 doesn't support."""
    characters = "".join(map(chr, range(0x80, 0x20000)))
    runs = regex.findall(r"\p{Emoji}+", characters)
    return "".join(rf"\x{{{ord(run[0]):X}}}-\x{{{ord(run[-1]):X}}}" for run in runs)
