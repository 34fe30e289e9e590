"""Replace arbitrarily deep nested values in a JSON line with placeholders.

Regexes can't match balanced brackets and JSON parsers limit nesting depth, so this uses a
stack-based Python UDF. Only lines that may contain nested values are sent to it.
"""

from __future__ import annotations

import json
import re

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, struct, substring_index, when

from dockmark.shipping import register_module_by_value

register_module_by_value(__name__)

# Captures the text before the next bracket outside a string literal, and the bracket itself.
_UP_TO_BRACKET = re.compile(
    r'((?:[^"\[\]{}]++|"(?:[^"\\]++|\\.)*+")*+)([\[\]{}])', re.DOTALL
)

_MALFORMED_RESULT = {"line": "broken", "nested": []}


def flatten_json(line: Column) -> Column:
    """Replace the n-th nested array or object with ``[n]`` and return a ``(line, nested)`` struct.

    ``nested`` holds the raw text of the replaced values. The flattened line is valid JSON
    if and only if the original is.
    """

    def flatten_batch(lines: pa.Array) -> pa.Array:
        result_type = pa.struct({"line": pa.string(), "nested": pa.list_(pa.string())})
        return pa.array(
            [
                text and _flatten(text.decode(errors="replace"))
                for text in lines.to_pylist()
            ],
            result_type,
        )

    may_be_nested = line.contains("[") | (substring_index(line, "{", 2) != line)
    flat = arrow_udf(flatten_batch, "line string, nested array<string>")(
        when(may_be_nested, line.cast("binary"))
    )
    return struct(
        coalesce(flat["line"], line).alias("line"), flat["nested"].alias("nested")
    )


def _flatten(line: str) -> dict:
    """Flatten one line, validating each container as it closes, with its children already replaced by placeholders."""
    buffer_stack = [[]]
    start_offsets = []
    nested = []
    position = 0
    while match := _UP_TO_BRACKET.match(line, position):
        (text, bracket), position = match.groups(), match.end()
        buffer_stack[-1].append(text)
        if bracket in "[{":
            buffer_stack.append([bracket])
            start_offsets.append(position - 1)
            continue
        container = "".join(buffer_stack.pop()) + bracket
        if not start_offsets or not _is_valid_json(container):
            return _MALFORMED_RESULT
        start = start_offsets.pop()
        buffer_stack[-1].append(f"[{len(nested)}]" if start_offsets else container)
        if len(start_offsets) == 1:
            nested.append(line[start:position])
    return (
        _MALFORMED_RESULT
        if start_offsets
        else {"line": "".join(buffer_stack[0]) + line[position:], "nested": nested}
    )


def _is_valid_json(container: str) -> bool:
    try:
        json.loads(container)
    except json.JSONDecodeError:
        return False
    except ValueError:
        # Python rejects integers with thousands of digits. Truncate and retry, which doesn't affect validity.
        return _is_valid_json(re.sub(r"(\d{9})\d+", r"\1", container))
    return True
