"""Extract text and links from HTML. Tags are matched individually, so unclosed elements are tolerated."""

from __future__ import annotations

import html
import html.entities
import re

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    arrow_udf,
    coalesce,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
)

from dockmark.functions.text import to_escaped_plain_text, find_all
from dockmark.shipping import register_module_by_value

register_module_by_value(__name__)

# Link and embed elements, keyed by the attribute that holds their target URL.
LINKING_ELEMENTS = {"href": ("a",), "src": ("img", "video", "audio", "iframe")}

_NAME_END = r"(?=[\s/>])"
_VALUE = r"""(?:"[^"]*+"|'[^']*+'|[^\s>]*+)"""
_ATTRIBUTE = rf"[\s/]*+[^\s/>][^\s/>=]*+(?:\s*+=\s*+{_VALUE})?+"
_TAG_REST = rf"(?:{_ATTRIBUTE})*+[\s/]*+(?:>|\z)"
_HIDDEN = "|".join(
    [
        r"!--(?:-?>|.*?(?:--!?>|\z))",
        *(
            rf"{name}{_NAME_END}{_TAG_REST}.*?(?:</{name}{_NAME_END}{_TAG_REST}|\z)"
            for name in ("script", "style")
        ),
    ]
)
_OTHER_TAG = rf"/?[a-z][^\s/>]*+{_TAG_REST}|[!?/][^>]*+>"

# Matches a link tag from its element name through the name of its target attribute.
_TARGET_PREFIX = "|".join(
    rf"(?:{'|'.join(elements)}){_NAME_END}(?:(?![\s/]*+{name}[\s/>=]){_ATTRIBUTE})*+[\s/]*+{name}"
    for name, elements in LINKING_ELEMENTS.items()
)

_NAMED_REFERENCE = re.compile(r"&([A-Za-z0-9]+[;=]?)")

# Python rejects very long integer strings. Truncating is safe because eight digits already exceed the Unicode range.
_LONG_NUMBER = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


def visible_text(document: Column) -> Column:
    """Return the document's escaped plain text, replacing each comment, script, style and tag with a space."""
    without_tags = regexp_replace(
        coalesce(document, lit("")), f"(?is)<(?:{_HIDDEN}|{_OTHER_TAG})", " "
    )
    return to_escaped_plain_text(_decode_entities(without_tags, in_attribute=False))


def extract_link_tags(document: Column) -> Column:
    """Return link and embed start tags without the leading ``<``, skipping comments, scripts and styles."""
    pattern = rf"(?is)<(?:{_HIDDEN}|(?={_TARGET_PREFIX})(\w++(?:{_ATTRIBUTE})*+[\s/]*+>)|{_OTHER_TAG})"
    return array_remove(find_all(document, pattern, 1), "")


def extract_tag_name(tag: Column) -> Column:
    """Return the lowercase name of a tag from :func:`extract_link_tags`."""
    return lower(regexp_extract(tag, r"\A\w++", 0))


def extract_tag_target(tag: Column) -> Column:
    """Return the target URL of a tag from :func:`extract_link_tags`, with character references decoded."""
    value = r"""["']?+((?<=")[^"]*+|(?<=')[^']*+|[^\s>]*+)"""
    return _decode_entities(
        regexp_extract(tag, rf"(?is)\A(?:{_TARGET_PREFIX})\s*+=\s*+{value}", 1),
        in_attribute=True,
    )


def _decode_entities(text: Column, in_attribute: bool) -> Column:
    """Decode HTML character references using Python's entity table, since Spark has no built-in for this."""

    def decode_batch(texts: pa.Array) -> pa.Array:
        decode = _decode_attribute if in_attribute else _decode_text
        return pa.array([decode(text or "") for text in texts.to_pylist()], pa.string())

    return arrow_udf(decode_batch, "string")(text)


def _decode_text(text: str) -> str:
    return html.unescape(_LONG_NUMBER.sub(r"&#\1", text))


def _decode_attribute(value: str) -> str:
    """Decode an attribute value. Entity names must match in full, so a query like ``?a=1&copy=2`` is preserved."""

    def escape_non_entity(match: re.Match) -> str:
        return match[0] if match[1] in html.entities.html5 else f"&amp;{match[1]}"

    return _decode_text(_NAMED_REFERENCE.sub(escape_non_entity, value))
