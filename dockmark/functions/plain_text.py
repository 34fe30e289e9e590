"""Convert a note's content to plain text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    btrim,
    coalesce,
    concat,
    get,
    lit,
    regexp_replace,
    replace,
    split,
    transform,
    when,
)

from dockmark.functions import markdown
from dockmark.functions.links import PLAIN_LINK, parse_link
from dockmark.functions.markdown import (
    BLOCK_ID,
    CHECKBOX,
    HEADING_MARKER,
    LINES,
    LIST_MARKER,
)
from dockmark.functions.slugs import last_segment
from dockmark.functions.text import (
    to_escaped_plain_text,
    interleave,
    let,
    replace_matches,
    apply_regex_rules,
)

# While markup is stripped, each code span is replaced by its index wrapped in this delimiter.
# It is a Unicode noncharacter, so any occurrences in the input can safely be dropped.
_CODE_PLACEHOLDER = "\ufdd0"

_QUOTE_MARKERS = r"(?:> *+)++(?:\[![^\]\n]*+\][+-]?+)?+"
_ITEM_MARKERS = f"{HEADING_MARKER}|{LIST_MARKER}(?:{CHECKBOX})?+"
_MARKUP = [
    (f"{LINES}^(?:---$|{_QUOTE_MARKERS}(?:{_ITEM_MARKERS})?+|{_ITEM_MARKERS})", ""),
    (f"{LINES}{BLOCK_ID}$", ""),
    (f"!{PLAIN_LINK}", ""),
    *(
        (f"{LINES}{delimiter}(.+?){delimiter}", "$1")
        for delimiter in (r"\*\*", "__", "==", "~~", r"\*")
    ),
]


def plain_text(content: Column) -> Column:
    """Convert a note to one line of HTML-escaped text, preserving code and replacing links with their display text."""

    def strip_markdown(text: Column) -> Column:
        return let(
            markdown.extract_code(text),
            lambda code: _remove_markup(markdown.extract_prose(text), code),
        )

    return to_escaped_plain_text(
        let(replace(content, lit(_CODE_PLACEHOLDER)), strip_markdown)
    )


def _remove_markup(prose: Column, code: Column) -> Column:
    def restore_code(segment: Column, index: Column) -> Column:
        return when(index % 2 == 0, segment).otherwise(
            _strip_code_delimiters(get(code, segment.try_cast("int")))
        )

    placeholders = transform(
        code, lambda _, i: concat(lit(_CODE_PLACEHOLDER), i, lit(_CODE_PLACEHOLDER))
    )
    stripped = replace_matches(
        apply_regex_rules(interleave(prose, placeholders), _MARKUP),
        PLAIN_LINK,
        _get_display_text,
    )
    return array_join(transform(split(stripped, _CODE_PLACEHOLDER), restore_code), "")


def _get_display_text(link: Column) -> Column:
    parts = parse_link(link)
    return coalesce(
        parts["label"], parts["anchor"], last_segment(btrim(parts["target"], lit("/")))
    )


def _strip_code_delimiters(code: Column) -> Column:
    without_fences = regexp_replace(code, f"{LINES}^```.*+", "")
    return when(code.startswith("```"), without_fences).otherwise(btrim(code, lit("`")))
