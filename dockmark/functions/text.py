"""String helpers for whitespace, tokenization and the escaped plain text used in search and summaries."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    btrim,
    concat_ws,
    lit,
    nullif,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    zip_with,
)

# Characters with the Unicode White_Space property, as a literal string and as regex classes.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
SPACE = r"\p{IsWhite_Space}"
NON_SPACE = r"\P{IsWhite_Space}"

# Entities used to escape HTML special characters in plain text.
HTML_ESCAPES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", '"': "&quot;", "'": "&#039;"}


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if ``func`` references it repeatedly."""
    return transform(array(value), lambda bound: func(bound))[0]


def trim(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def null_if_empty(text: Column) -> Column:
    """Convert empty strings to null."""
    return nullif(text, lit(""))


def find_all(text: Column, pattern: str, group: int = 0) -> Column:
    """Return the given capture group from every match of ``pattern``, in order."""
    return regexp_extract_all(text, lit(pattern), lit(group))


def replace_each(text: Column, replacements: Mapping[str, str]) -> Column:
    """Apply literal replacements in order."""
    for old, new in replacements.items():
        text = replace(text, lit(old), lit(new))
    return text


def apply_regex_rules(text: Column, rules: Iterable[tuple[str, str]]) -> Column:
    """Apply ``(pattern, replacement)`` rules in order."""
    for pattern, replacement in rules:
        text = regexp_replace(text, pattern, replacement)
    return text


def interleave(parts: Column, separators: Column) -> Column:
    """Concatenate ``parts``, following each with the separator at the same index, if any."""
    return array_join(
        zip_with(
            parts, separators, lambda part, separator: concat_ws("", part, separator)
        ),
        "",
    )


def replace_matches(
    text: Column, pattern: str, replacement: Callable[[Column], Column]
) -> Column:
    """Replace every match of ``pattern`` with ``replacement(match)``."""
    return let(
        text,
        lambda value: interleave(
            split(value, pattern), transform(find_all(value, pattern), replacement)
        ),
    )


def any_of(literals: Iterable[str]) -> str:
    """Build a regex that matches any of ``literals``, preferring the longest."""
    return "|".join(
        re.escape(literal) for literal in sorted(literals, key=len, reverse=True)
    )


def extract_words(text: Column) -> Column:
    """Return the whitespace-delimited words in ``text``, in order."""
    return find_all(text, f"{NON_SPACE}+")


def word_count(text: Column) -> Column:
    """Count the words in ``text``."""
    return array_size(extract_words(text)).cast("long")


def collapse_space(text: Column) -> Column:
    """Replace each run of whitespace with a single space."""
    return regexp_replace(text, f"{SPACE}(?:{SPACE}++|(?<! ))", " ")


def shorten_urls(text: Column) -> Column:
    """Shorten whitespace-delimited HTTP(S) URLs to their host and path."""
    return regexp_replace(
        text, f"http(?<!{NON_SPACE}http)s?://([^{SPACE}?]*+){NON_SPACE}*+", "$1"
    )


def to_escaped_plain_text(text: Column) -> Column:
    """Collapse ``text`` to one trimmed line, shorten URLs and escape HTML special characters."""
    return replace_each(shorten_urls(F.trim(collapse_space(text))), HTML_ESCAPES)
