"""Strict parsing of JSON lines with Spark's built-in parser.

Two behaviors of ``from_json`` are unsuitable for an audit trail: it ignores trailing content after
the first value, and it reformats non-string values (``1e2`` becomes ``100.0``). To detect trailing
content, each line is parsed as the first of two array elements. To preserve formatting, raw values
are extracted from the line itself in the few cases where they could differ.

Except for :class:`FixedLayoutParser`, the functions take the *flattened* line returned by
:func:`dockmark.functions.json_nesting.flatten_json`, so they never have to handle nesting.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    btrim,
    coalesce,
    concat,
    create_map,
    from_json,
    get,
    lit,
    map_entries,
    map_from_entries,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from dockmark.functions.text import find_all, let

_NO_LIMIT = str(2**31 - 1)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "maxStringLen": _NO_LIMIT,
    "maxNumLen": _NO_LIMIT,
}

# A Unicode noncharacter is reserved for internal use, so it won't collide with an input key.
_END_SENTINEL = "\ufdef"

_STRING = r'"(?:[^"\\]++|\\.)*+"'
_SCALAR = (
    r'"(?:[^"\\\x00-\x1F]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"'
    r"|-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+|true|false|null|NaN"
)
_IN_BRACES = r'(?s)\A\s*+\{\s*+(?:".*)?\}\s*+\z'
# Besides NaN and Infinity, the parser would accept +Infinity and INF, which no JSON writer produces.
_NO_NONSTANDARD_INFINITY = rf'(?s)\A(?:[^"+I]++|{_STRING}|\+(?!I)|I(?!NF))*+\z'
_MAY_BE_REFORMATTED = r":\s*+(?:[\[{NI+]|-[0I]|-?\d++[.eE])"
_MEMBER = rf'(?s)\G\s*+[{{,]\s*+{_STRING}\s*+:\s*+({_STRING}|[^\s,"}}]++)'


@dataclass(frozen=True)
class FixedLayoutParser:
    """Fast-path parser for lines with the given fields in order, at most one extra field, and no nesting.

    Nearly all lines in a feed share one layout. A single regex match validates such a line and
    extracts its raw values, which is several times cheaper than :func:`parse_field_values`.
    """

    names: tuple[str, ...]

    def fits(self, line: Column) -> Column:
        """Return whether ``line`` matches this layout."""
        return line.rlike(rf"\A{self._pattern()}")

    def spellings(self, line: Column) -> Column:
        """Extract the raw values from ``line``, for use as input to the methods below."""
        # Raw values can't contain a tab, so it is a safe delimiter. A non-matching line leaves every group empty.
        groups = "\t".join(f"${index + 1}" for index in range(len(self.names) + 2))
        return split(
            regexp_replace(line, rf"(?s)\A(?:{self._pattern()}|.*+)", groups), "\t"
        )

    def has_fitted(self, raw_values: Column) -> Column:
        """Return whether ``raw_values`` came from a line that matches this layout."""
        return raw_values[0] != ""

    def value(self, raw_values: Column, name: str) -> Column:
        """Return the parsed value of the field ``name``."""
        return _parse_scalar(raw_values[self.names.index(name)])

    def other_fields(self, raw_values: Column, except_for: Sequence[str]) -> Column:
        """Return the extra field as a map; empty if there is none or its name is in ``except_for``."""
        name = raw_values[len(self.names)]
        raw_value = raw_values[len(self.names) + 1]
        return when(name.isin("", *except_for), create_map()).otherwise(
            create_map(name, _parse_scalar(raw_value))
        )

    def types(self, raw_values: Column) -> Column:
        """Return each field's JSON type, in the same format as :func:`infer_field_types`."""
        entries = [
            _make_entry(lit(name), _infer_json_type(raw_values[index]))
            for index, name in enumerate(self.names)
        ]
        name = raw_values[len(self.names)]
        raw_value = raw_values[len(self.names) + 1]
        return when(
            name != "", array(*entries, _make_entry(name, _infer_json_type(raw_value)))
        ).otherwise(array(*entries))

    def _pattern(self) -> str:
        required_fields = ", ?".join(f'"{name}": ?({_SCALAR})' for name in self.names)
        extra_field = rf', ?"(?!(?:{"|".join(self.names)})")(\w++)": ?({_SCALAR})'
        return rf"\{{{required_fields}(?:{extra_field})?\}}\r?\z"


def _parse_scalar(raw_value: Column) -> Column:
    unescaped = from_json(
        concat(lit("["), raw_value, lit("]")), "array<string>", _STRICT_JSON_OPTIONS
    )[0]
    string = when(raw_value.contains("\\"), unescaped).otherwise(
        replace(raw_value, lit('"'))
    )
    return when(raw_value.startswith('"'), string).when(raw_value != "null", raw_value)


def _infer_json_type(raw_value: Column) -> Column:
    return (
        when(F.ascii(raw_value).isin(*b"0123456789+-NI"), "number")
        .when(raw_value == "null", "null")
        .when(raw_value.isin("true", "false"), "boolean")
        .when(raw_value.startswith("{"), "object")
        .when(raw_value.startswith("["), "array")
        .otherwise("string")
    )


def _make_entry(key: Column, value: Column) -> Column:
    return struct(key.alias("key"), value.alias("value"))


def is_blank(flat: Column) -> Column:
    """Return whether the line is null or contains only JSON whitespace."""
    return coalesce(btrim(flat["line"], lit(" \t\r\n")) == "", lit(True))


def is_json_value(flat: Column) -> Column:
    """Return whether the line is exactly one JSON value of any type."""
    parsed = _parse_with_trailer(flat["line"], f'"{_END_SENTINEL}"', "string")
    return F.slice(parsed, 2, 2).eqNullSafe(array(lit(_END_SENTINEL)))


def is_json_object(flat: Column) -> Column:
    """Return whether the line is exactly one JSON object."""
    return _apply_if_object(flat["line"], lambda _: lit(True)).isNotNull()


def _extract_raw_values(flat: Column) -> Column:
    """Return an object's member values exactly as they appear in the original line."""

    def resolve_placeholder(raw_value: Column) -> Column:
        nested = get(flat["nested"], btrim(raw_value, lit("[]")).try_cast("int"))
        return when(raw_value.startswith("["), nested).otherwise(raw_value)

    return transform(find_all(flat["line"], _MEMBER, 1), resolve_placeholder)


def _apply_if_object(line: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to the line's ordered ``(key, value)`` pairs; null unless the line is exactly one JSON object."""

    def unwrap(maps: Column) -> Column:
        is_object = (
            (size(maps) == 2) & maps[0].isNotNull() & maps[1][_END_SENTINEL].isNotNull()
        )
        return when(is_object, let(map_entries(maps[0]), func))

    maps = _parse_with_trailer(line, f'{{"{_END_SENTINEL}":0}}', "map<string,string>")
    # Parse failures are expensive, so skip obviously malformed lines with a regex check.
    return when(line.rlike(_IN_BRACES), let(maps, unwrap))


def _parse_with_trailer(line: Column, trailer: str, element_type: str) -> Column:
    json_array = concat(lit("["), line, lit(f",{trailer}]"))
    return from_json(
        when(line.rlike(_NO_NONSTANDARD_INFINITY), json_array),
        f"array<{element_type}>",
        _STRICT_JSON_OPTIONS,
    )


def parse_field_values(flat: Column, keep_spacing: Sequence[str] = ()) -> Column:
    """Return a map from field name to value; null unless the line is exactly one JSON object.

    Strings are unescaped and JSON null becomes SQL null. Other values keep their raw text, with
    whitespace outside strings removed unless the field is in ``keep_spacing``. For duplicate
    keys, the last value is kept.
    """

    def restore_raw_value(member: Column, raw_value: Column) -> Column:
        value = (
            when(raw_value.startswith('"') | member["value"].isNull(), member["value"])
            .when(member["key"].isin(*keep_spacing), raw_value)
            .otherwise(regexp_replace(raw_value, rf"(?s)({_STRING})|\s+", "$1"))
        )
        return _make_entry(member["key"], value)

    def to_map(members: Column) -> Column:
        raw_entries = zip_with(members, _extract_raw_values(flat), restore_raw_value)
        entries = when(flat["line"].rlike(_MAY_BE_REFORMATTED), raw_entries).otherwise(
            members
        )
        return map_from_entries(let(entries, _deduplicate_keys))

    return _apply_if_object(flat["line"], to_map)


def infer_field_types(flat: Column) -> Column:
    """Return ``(key, value)`` pairs giving the JSON type of each :func:`parse_field_values` field; ``NaN`` is a number."""

    def to_type_entry(member: Column, raw_value: Column) -> Column:
        return _make_entry(member["key"], _infer_json_type(raw_value))

    return _apply_if_object(
        flat["line"],
        lambda members: let(
            zip_with(members, _extract_raw_values(flat), to_type_entry),
            _deduplicate_keys,
        ),
    )


def _deduplicate_keys(entries: Column) -> Column:
    keys = entries["key"]
    deduplicated = F.filter(
        entries,
        lambda entry, index: ~array_contains(
            F.slice(keys, index + 2, size(keys)), entry["key"]
        ),
    )
    return when(size(array_distinct(keys)) < size(entries), deduplicated).otherwise(
        entries
    )
