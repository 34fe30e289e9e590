"""Parse the structure of a Markdown note using regular expressions that run in the JVM.

A note's *source* is its trimmed text. Its *content* is the source without front matter or
``%%comments%%``. Its *prose* is the content outside fenced and inline code.

Patterns skip code by matching it as the first alternative, which leaves the capture group empty.
Quantifiers are possessive to keep matching linear and avoid stack overflows on long notes.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    arrow_udf,
    coalesce,
    get,
    instr,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    split,
    struct,
    substr,
    transform,
    when,
)

from dockmark.functions.front_matter import HEADER
from dockmark.functions.text import (
    NON_SPACE,
    SPACE,
    find_all,
    let,
    replace_each,
    apply_regex_rules,
    trim,
)
from dockmark.shipping import register_module_by_value

register_module_by_value(__name__)

# Regex flags: ^ and $ match on every line, and LF is the only line terminator.
LINES = "(?dm)"

COMMENT = r"(?s)%%.*?%%"
FENCED_CODE = r"^```.*+(?:\n(?!```).*+)*+(?:\n.*+)?+"
INLINE_CODE = r"`[^`\n]++`"
CODE = f"{FENCED_CODE}|{INLINE_CODE}"
HEADING_MARKER = "#{1,6} "
LIST_MARKER = r"[ \t]*+(?:[-*]|\d++\.) "
CHECKBOX = r"\[[ xX]\] "
BLOCK_ID = r"\^([A-Za-z0-9_-]++) *+"


def normalize_source(body: Column) -> Column:
    """Convert CRLF line endings to LF and trim whitespace. Null becomes an empty string."""
    return trim(replace_each(coalesce(body, lit("")), {"\r\n": "\n"}))


def strip_front_matter(source: Column) -> Column:
    """Remove front matter from ``source``, preserving comments."""
    return substr(source, length(regexp_extract(source, HEADER, 0)) + 1)


def extract_content(source: Column) -> Column:
    """Remove front matter and comments from ``source``."""
    return regexp_replace(strip_front_matter(source), COMMENT, "")


def find_outside(
    content: Column, skip_pattern: str, pattern: str, starts_with: str
) -> Column:
    """Return the non-empty group 1 captures of ``pattern``, ignoring text matched by ``skip_pattern``.

    ``starts_with`` must match wherever either pattern can begin. It is used as a lookahead
    so the search can skip ordinary text quickly.
    """
    return array_remove(
        find_all(content, f"{LINES}(?={starts_with})(?:{skip_pattern}|{pattern})", 1),
        "",
    )


def find_lines(content: Column, pattern: str) -> Column:
    """Return the non-empty group 1 captures of ``pattern``, matched at line starts outside fenced code."""
    return array_remove(
        find_all(content, f"{LINES}^(?:{FENCED_CODE}|{pattern})", 1), ""
    )


def extract_prose(content: Column) -> Column:
    """Split ``content`` on fenced and inline code and return the prose segments."""
    return split(content, f"{LINES}(?=`)(?:{CODE})")


def extract_code(content: Column) -> Column:
    """Return the fenced and inline code in ``content``, including delimiters."""
    return find_all(content, f"{LINES}(?=`)(?:{CODE})")


def extract_heading_lines(content: Column, max_level: int = 6) -> Column:
    """Return heading lines of levels 1 through ``max_level``, in document order."""
    return find_lines(content, f"(#{{1,{max_level}}} .*+)")


def extract_sections(content: Column) -> Column:
    """Return each section, from its heading up to the next heading at the same or a shallower level."""
    section_line = rf"(?:(?!{HEADING_MARKER})|(?=\2#)).*+"
    return find_lines(
        content, rf"(?=((#{{1,6}}) .*+(?:\n(?:{FENCED_CODE}|{section_line}))*+))"
    )


def heading_level(line: Column) -> Column:
    """Return the number of leading ``#`` characters in a heading line."""
    return instr(line, " ") - 1


def extract_heading_text(line: Column) -> Column:
    """Strip the heading marker, asterisks and backticks from a heading line."""
    return trim(regexp_replace(line, rf"\A{HEADING_MARKER}|[*`]", ""))


def slugify_heading(heading: Column) -> Column:
    """Lowercase a heading, remove punctuation other than ``_`` and ``-``, and replace each space with ``-``."""
    return apply_regex_rules(
        lower(heading), [(r"[^\p{L}\p{M}\p{Nd} _-]", ""), (" ", "-")]
    )


def build_unique_anchors(lines: Column) -> Column:
    """Build a unique anchor for each heading line. Duplicates get the smallest unused suffix: ``-1``, ``-2``, ...

    Each anchor depends on all earlier ones, so this uses a Python loop to compute them in linear time.
    """

    def suffix_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            [_suffix_duplicates(anchors or []) for anchors in batch.to_pylist()],
            pa.list_(pa.string()),
        )

    return arrow_udf(suffix_batch, "array<string>")(
        transform(lines, lambda line: slugify_heading(extract_heading_text(line)))
    )


def _suffix_duplicates(anchors: list[str]) -> list[str]:
    next_suffix: dict[str, int] = {}
    for anchor in anchors:
        candidate = anchor
        while candidate in next_suffix:
            candidate = f"{anchor}-{next_suffix[anchor]}"
            next_suffix[anchor] += 1
        next_suffix[candidate] = 1
    return list(next_suffix)


def extract_blocks(content: Column) -> Column:
    """Return headings, list items and paragraphs (runs of other non-blank lines) outside fenced code, in order."""
    block_marker = f"{HEADING_MARKER}|{LIST_MARKER}"
    paragraph_line = rf"(?!```|{block_marker})[{SPACE}&&[^\n]]*+{NON_SPACE}.*+"
    return find_lines(
        content, rf"((?:{block_marker}).*+|{paragraph_line}(?:\n{paragraph_line})*+)"
    )


def block_definitions(content: Column) -> Column:
    """Return ``(block_id, block_text)`` for every block that ends in ``^id``, including duplicates.

    An ID with no text of its own refers to the preceding block.
    """
    id_pattern = rf"{BLOCK_ID}\z"

    def parse_definitions(blocks: Column) -> Column:
        def parse_block(block: Column, index: Column) -> Column:
            stripped_text = trim(regexp_replace(block, id_pattern, ""))
            text = when(stripped_text != "", stripped_text).otherwise(
                trim(get(blocks, index - 1))
            )
            definition = struct(
                regexp_extract(block, id_pattern, 1).alias("block_id"),
                text.alias("block_text"),
            )
            return when(block.contains("^") & block.rlike(id_pattern), definition)

        return F.filter(
            transform(blocks, parse_block),
            lambda definition: definition["block_text"].isNotNull(),
        )

    return let(extract_blocks(content), parse_definitions)
