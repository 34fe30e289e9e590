"""Browser-style percent-encoding for URL paths. Spark's built-in functions use form encoding instead."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import try_url_decode, url_encode, when

from dockmark.functions.text import replace_each

# Punctuation left unescaped when encoding a URL.
_URL_SAFE_CHARS = "-_.!~*'();/?:@&=+$,#"

# Matches text whose percent escapes are all well-formed UTF-8.
_CONTINUATION_BYTE = "%[89AB][0-9A-F]"
_DECODABLE = (
    r"(?i)\A(?:[^%]++|%[0-7][0-9A-F]"
    rf"|%(?:C[2-9A-F]|D[0-9A-F]){_CONTINUATION_BYTE}"
    rf"|(?!%E0%[89]|%ED%[AB])%E[0-9A-F](?:{_CONTINUATION_BYTE}){{2}}"
    rf"|(?!%F0%8|%F4%[9AB])%F[0-4](?:{_CONTINUATION_BYTE}){{3}})*+\z"
)


def has_scheme(target: Column) -> Column:
    """Check whether ``target`` starts with a URL scheme such as ``https:`` or ``mailto:``."""
    return target.rlike(r"\A[A-Za-z][A-Za-z0-9+.-]*+:")


def classify_url(url: Column) -> Column:
    """Classify a URL, including its anchor, as ``external``, ``in_page`` (anchor only) or ``internal``."""
    return (
        when(has_scheme(url), "external")
        .when(url.startswith("#"), "in_page")
        .otherwise("internal")
    )


def percent_decode(text: Column) -> Column:
    """Decode percent escapes, preserving ``+``. Return ``text`` unchanged if any escape is invalid."""
    decoded = try_url_decode(replace_each(text, {"+": "%2B"}))
    return when(text.contains("%") & text.rlike(_DECODABLE), decoded).otherwise(text)


def percent_encode(path: Column) -> Column:
    """Percent-encode ``path`` as UTF-8, preserving ASCII letters, digits and URL-safe punctuation."""
    replacements = {"+": "%20"} | {
        f"%{ord(char):02X}": char for char in _URL_SAFE_CHARS
    }
    return replace_each(url_encode(path), replacements)
