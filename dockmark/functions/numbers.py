"""Parse numbers from dirty text and round figures for publication."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import rint, when

_DECIMAL = r"\A\s*+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*+\z"
_LONG_LIMIT = float(2**63)


def parse_number(text: Column) -> Column:
    """Parse a decimal string as a double. Return null if it is invalid or its integer part overflows a long.

    A plain cast would also accept ``NaN``, ``inf``, ``1d`` and hexadecimal floats.
    """
    value = text.try_cast("double")
    # Adding zero normalizes -0.0 to 0.0.
    return when(text.rlike(_DECIMAL) & (F.abs(value) < _LONG_LIMIT), value + 0.0)


def round_to_hundredths(value: Column) -> Column:
    """Round to two decimal places by multiplying by 100, rounding half to even and dividing by 100.

    Spark's ``bround`` rounds the decimal representation instead and differs on values like 2.675.
    """
    return rint(value * 100) / 100
