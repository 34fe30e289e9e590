"""Parse the YAML (``---``) or TOML (``+++``) front matter of a note.

Spark has no parser for either format, so only the header text is sent to a Python UDF
in Arrow batches. The UDF returns a map that can be queried with native column expressions.
"""

from __future__ import annotations

import datetime
import re
import sys
import tomllib
from decimal import Decimal
from functools import reduce
from typing import Any

import pyarrow as pa
import yaml
from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_remove,
    arrow_udf,
    coalesce,
    regexp_extract,
    split,
    transform,
)

from dockmark.functions.text import trim
from dockmark.shipping import register_module_by_value

register_module_by_value(__name__)

HEADER = r"(?s)\A(---|\+\+\+)(?=\n).*?\n\1(?:\n|\z)"

_FIELDS_TYPE = (
    "map<string, struct<text: string, items: array<string>, is_boolean: boolean>>"
)

# Unquoted YAML scalars that resolve to null or a boolean. Dates, "yes" and "no" remain strings.
_YAML_CONSTANTS = {
    **dict.fromkeys(("", "~", "null", "Null", "NULL")),
    **dict.fromkeys(("true", "True", "TRUE"), True),
    **dict.fromkeys(("false", "False", "FALSE"), False),
}
_YAML_INTEGER = re.compile(r"[-+]?[0-9]+")
_YAML_FLOAT = re.compile(r"[-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?")

_YAML_LOADER = getattr(yaml, "CBaseLoader", yaml.BaseLoader)


def parse_front_matter(source: Column) -> Column:
    """Return a map of the non-null top-level header fields; empty if there is no header, null if it is malformed."""

    def parse_batch(headers: pa.Array) -> pa.Array:
        value_type = pa.struct(
            {
                "text": pa.string(),
                "items": pa.list_(pa.string()),
                "is_boolean": pa.bool_(),
            }
        )
        return pa.array(
            [_parse_header(header) for header in headers.to_pylist()],
            pa.map_(pa.string(), value_type),
        )

    # Marked nondeterministic only to stop the optimizer from duplicating the UDF call for a filter.
    return arrow_udf(parse_batch, _FIELDS_TYPE).asNondeterministic()(
        regexp_extract(source, HEADER, 0)
    )


def get_text_field(fields: Column, *aliases: str) -> Column:
    """Return the first field present among ``aliases`` as a string."""
    return _coalesce_fields(fields, aliases)["text"]


def get_list_field(fields: Column, *aliases: str) -> Column:
    """Return the first field present among ``aliases`` as an array of non-empty items, splitting scalars on commas."""
    field = _coalesce_fields(fields, aliases)
    items = coalesce(
        field["items"], transform(split(field["text"], ","), trim), array()
    )
    return array_remove(items, "")


def is_set(fields: Column, name: str) -> Column:
    """Return whether the field is the boolean true or exactly the string ``true``."""
    return fields[name]["text"].eqNullSafe("true") & fields[name]["items"].isNull()


def is_field_false(fields: Column, name: str) -> Column:
    """Return whether the field is the boolean false."""
    return fields[name]["text"].eqNullSafe("false") & fields[name]["is_boolean"]


def _coalesce_fields(fields: Column, aliases: tuple[str, ...]) -> Column:
    return reduce(coalesce, (fields[name] for name in aliases))


def _parse_header(header: str | None) -> list[tuple[str, dict[str, Any]]] | None:
    if not header:
        return []
    text = header[4 : header.rindex(header[:3])]
    try:
        fields = _parse_toml(text) if header.startswith("+++") else _parse_yaml(text)
        if not isinstance(fields, dict):
            return None
        return [
            (name, _to_field_struct(value))
            for name, value in fields.items()
            if value is not None
        ]
    except (yaml.YAMLError, ValueError):
        return None


def _parse_toml(text: str) -> dict[str, Any]:
    """Parse TOML, temporarily raising the recursion limit to allow deep nesting.

    The parser uses a few frames per nesting level. They are pure Python frames, so they don't consume the C stack.
    """
    original_limit = sys.getrecursionlimit()
    sys.setrecursionlimit(original_limit + 3 * (text.count("[") + text.count("{")))
    try:
        return tomllib.loads(text)
    finally:
        sys.setrecursionlimit(original_limit)


def _parse_yaml(text: str) -> Any:
    """Parse YAML iteratively from parser events, because PyYAML's recursive loaders crash on deep nesting."""
    documents, anchors = [], {}
    stack = [([], documents)]
    for event in yaml.parse(text, _YAML_LOADER):
        if isinstance(event, yaml.CollectionEndEvent):
            _populate_collection(*stack.pop())
        elif isinstance(event, yaml.AliasEvent):
            if event.anchor not in anchors:
                raise ValueError("a YAML alias has no anchor")
            stack[-1][1].append(anchors[event.anchor])
        elif isinstance(event, yaml.NodeEvent):
            node = {yaml.MappingStartEvent: {}, yaml.SequenceStartEvent: []}.get(
                type(event), event
            )
            anchors[event.anchor] = node
            stack[-1][1].append(node)
            if node is not event:
                stack.append((node, []))
    if len(documents) > 1:
        raise ValueError("a YAML header holds several documents")
    return _resolve_yaml_value(documents[0]) if documents else {}


def _populate_collection(collection: list | dict, children: list) -> None:
    if isinstance(collection, list):
        collection.extend(map(_resolve_yaml_value, children))
        return
    pairs = [
        (key, value)
        for key, value in zip(children[::2], children[1::2])
        if isinstance(key, yaml.ScalarEvent)
    ]
    collection.update((key.value, _resolve_yaml_value(value)) for key, value in pairs)
    if len(collection) < len(pairs):
        raise ValueError("a YAML mapping repeats a key")


def _resolve_yaml_value(node: yaml.ScalarEvent | list | dict) -> Any:
    if not isinstance(node, yaml.ScalarEvent):
        return node
    if node.style:
        return node.value
    if _YAML_INTEGER.fullmatch(node.value):
        # Unlike int, Decimal parses strings with any number of digits.
        return Decimal(node.value) or 0
    return (
        float(node.value)
        if _YAML_FLOAT.fullmatch(node.value)
        else _YAML_CONSTANTS.get(node.value, node.value)
    )


def _to_field_struct(value: Any) -> dict[str, Any]:
    if isinstance(value, list):
        items = [
            _as_text(item)
            for item in value
            if not isinstance(item, bool | list | dict | None)
        ]
        return {"text": ",".join(items), "items": items, "is_boolean": False}
    return {
        "text": None if isinstance(value, dict) else _as_text(value),
        "is_boolean": isinstance(value, bool),
    }


def _as_text(scalar: Any) -> str:
    if isinstance(scalar, bool):
        return str(scalar).lower()
    if isinstance(scalar, float):
        return str(scalar).removesuffix(".0")
    return (
        scalar.isoformat()
        if isinstance(scalar, datetime.date | datetime.time)
        else str(scalar)
    )
