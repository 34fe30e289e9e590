"""Sort keys for page listings."""

from __future__ import annotations

import re
import unicodedata

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, col, desc_nulls_last, lower, when

from dockmark.shipping import register_module_by_value

register_module_by_value(__name__)

_DIGITS = re.compile("[0-9]+")


def newest_first(date_col: str = "modified_at") -> list[Column]:
    """Return sort keys for ``date_col`` descending, with undated pages last and ordered by lowercase title."""
    return [
        desc_nulls_last(date_col),
        when(col(date_col).isNull(), lower("title")).asc(),
    ]


def natural_sort_key(name: Column) -> Column:
    """Build a case- and accent-insensitive natural sort key, so ``Ítem 2`` sorts before ``item 10``.

    Uses a Python UDF because Spark doesn't support Unicode decomposition.
    """

    def build_sort_keys(names: pa.Array) -> pa.Array:
        return pa.array(
            [_natural_sort_key(name or "") for name in names.to_pylist()], pa.string()
        )

    return arrow_udf(build_sort_keys, "string")(name)


def _natural_sort_key(name: str) -> str:
    def encode_number(match: re.Match) -> str:
        digits = match[0].lstrip("0")
        return f"{len(digits):010d}{digits}"

    normalized = name.lower()
    if not normalized.isascii():
        decomposed = unicodedata.normalize("NFD", normalized)
        normalized = "".join(
            char
            for char in decomposed
            if not unicodedata.category(char).startswith("M")
        )
    return _DIGITS.sub(encode_number, normalized)
