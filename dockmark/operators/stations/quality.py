"""Validation rules that split readings into clean and quarantined rows.

*Validated* readings are the output of :func:`validate` and include both valid and invalid rows.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, col, concat_ws, when

from dockmark.functions.numbers import parse_number
from dockmark.operators.relational import with_non_inlined_column, dedup_latest
from dockmark.operators.stations.columns import (
    KEY_COLUMNS,
    POSITION_COLUMN,
    REASON_COLUMN,
)

# Allowed station statuses: free and occupied.
VALID_STATUSES = ("libre", "ocupado")

# Sort order that determines the latest row per key during deduplication.
ARRIVAL_ORDER = ("_ingest_ts", "_source_file", POSITION_COLUMN)

# Columns that ``validate`` adds along with the quarantine reason.
SLOTS_NUMBER_COLUMN = "_slots_number"
IS_VALID_COLUMN = "_is_valid"


@dataclass(frozen=True)
class Rule:
    """A validation rule on the raw ``column``. Rows where ``holds`` is false or null fail with reason ``code``."""

    code: str
    column: str
    holds: Column


def check_domain(code: str, column: str, allowed: Sequence[str]) -> Rule:
    """Build a rule that requires an exact match with a value in ``allowed``. Nulls fail."""
    return Rule(code, column, col(column).isin(*allowed))


def check_numeric(code: str, column: str, parsed_value: Column) -> Rule:
    """Build a rule that requires a numeric value, i.e. a non-null ``parsed_value``."""
    return Rule(code, column, parsed_value.isNotNull())


def check_range(
    code: str, column: str, parsed_value: Column, low: float, high: float = float("inf")
) -> Rule:
    """Build a rule that requires ``parsed_value`` to be within the inclusive bounds. Non-numeric values pass."""
    return Rule(code, column, parsed_value.isNull() | parsed_value.between(low, high))


def station_rules() -> list[Rule]:
    """Return the validation rules for a reading, in the order their codes are reported."""
    return [
        check_domain("estado_invalido", "estado", VALID_STATUSES),
        check_numeric("slots_no_numerico", "slots_libres", col(SLOTS_NUMBER_COLUMN)),
        check_range("slots_negativo", "slots_libres", col(SLOTS_NUMBER_COLUMN), low=0),
    ]


def apply_rules(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Evaluate all rules, adding a validity flag and the ``;``-separated codes of the failed rules."""
    # Never null. Unlike coalesce, this form lets a filter on the flag push the rule predicates down to the scan.
    is_valid = reduce(
        operator.and_, (rule.holds & rule.holds.isNotNull() for rule in rules)
    )
    failure_codes = (when(rule.holds, None).otherwise(rule.code) for rule in rules)
    return df.withColumns(
        {REASON_COLUMN: concat_ws(";", *failure_codes), IS_VALID_COLUMN: is_valid}
    )


def validate(readings: DataFrame, extra_rules: Sequence[Rule] = ()) -> DataFrame:
    """Add the parsed free dock count and the results of the station rules and ``extra_rules``."""
    parsed = with_non_inlined_column(
        readings, SLOTS_NUMBER_COLUMN, parse_number(col("slots_libres"))
    )
    return apply_rules(parsed, [*station_rules(), *extra_rules])


def select_raw_readings(validated: DataFrame) -> DataFrame:
    """Return all readings without the columns added by :func:`validate`."""
    return validated.drop(SLOTS_NUMBER_COLUMN, IS_VALID_COLUMN, REASON_COLUMN)


def select_valid_readings(validated: DataFrame) -> DataFrame:
    """Return the readings that pass every rule, with the free dock count truncated to an integer."""
    return select_raw_readings(
        validated.where(col(IS_VALID_COLUMN)).withColumn(
            "slots_libres", col(SLOTS_NUMBER_COLUMN).cast("long")
        )
    )


def select_rejected_readings(validated: DataFrame) -> DataFrame:
    """Return the invalid readings with their quarantine reasons and both the parsed and raw free dock counts."""
    slot_columns = {
        "_raw_slots_libres": col("slots_libres"),
        "slots_libres": col(SLOTS_NUMBER_COLUMN),
    }
    return (
        validated.where(~col(IS_VALID_COLUMN))
        .withColumns(slot_columns)
        .drop(SLOTS_NUMBER_COLUMN, IS_VALID_COLUMN, POSITION_COLUMN)
    )


def select_latest_readings(
    readings: DataFrame, gather_by: str | None = None
) -> DataFrame:
    """Keep the latest reading per station and day, by arrival order. See :func:`dedup_latest` for ``gather_by``."""
    return dedup_latest(readings, KEY_COLUMNS, ARRIVAL_ORDER, gather_by)


def clean_readings(validated: DataFrame, gather_by: str | None = None) -> DataFrame:
    """Keep the latest valid reading per station and day. Filtering first prevents an invalid row from replacing a valid one."""
    return select_latest_readings(select_valid_readings(validated), gather_by).drop(
        POSITION_COLUMN
    )


def aggregate_station_days(validated: DataFrame) -> DataFrame:
    """Aggregate to one row per non-null station ID and day, setting ``is_bad`` if none of its readings is valid."""
    return (
        validated.where(col("id").isNotNull())
        .groupBy(*KEY_COLUMNS)
        .agg((~bool_or(IS_VALID_COLUMN)).alias("is_bad"))
    )
