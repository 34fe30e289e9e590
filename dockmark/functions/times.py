"""Reading and writing instants in UTC, whatever the session's time zone is."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    date_format,
    date_from_unix_date,
    floor,
    from_utc_timestamp,
    lit,
    lpad,
    nullif,
    pmod,
    rint,
    substring,
    timestamp_micros,
    unix_micros,
    when,
)

from dockmark.functions.text import apply_regex_rules

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_MICROS_PER_DAY = 86_400_000_000

_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_ZONE = r"(?:Z|[+-]\d\d:\d\d)"
_FULL_TIMESTAMP = rf"\A{_DATE} \d\d:\d\d:\d\d(?:\.\d+)?{_ZONE}?\z"
_LENIENT_TIMESTAMP = rf"\A{_DATE}(?:[T ]\d\d:\d\d(?::\d\d(?:\.\d+)?)?)?{_ZONE}?\z"

# What stands in for a missing time, missing seconds and a missing zone.
_TIMESTAMP_COMPLETION_RULES = [
    (rf"\A({_DATE})(?![T ])", "$1 00:00"),
    (rf"\A({_DATE})[T ](\d\d:\d\d)(?!:)", "$1 $2:00"),
    (rf"\A{_DATE}[T ][\d:.]++\z", "$0Z"),
]


def as_utc(moment: datetime) -> datetime:
    """``moment`` in UTC; one without a zone is taken to be UTC already."""
    return (
        moment.replace(tzinfo=UTC) if moment.tzinfo is None else moment.astimezone(UTC)
    )


def timestamp_literal(moment: datetime) -> Column:
    """``moment`` as a timestamp literal."""
    return timestamp_micros(lit((as_utc(moment) - _EPOCH) // timedelta(microseconds=1)))


def null_if_epoch(moment: Column) -> Column:
    """Null in place of 1970-01-01 00:00 UTC, which tools write when they don't know a time."""
    return nullif(moment, timestamp_literal(_EPOCH))


def parse_date(text: Column) -> Column:
    """``YYYY-MM-DD`` as a date; null for anything else and for days that don't exist."""
    return when(text.rlike(rf"\A{_DATE}\z"), text.try_cast("date"))


def parse_timestamp(text: Column) -> Column:
    """``YYYY-MM-DD HH:MM:SS`` with optional fraction and offset as a timestamp, else null."""
    has_zone = text.endswith("Z") | substring(text, -6, 1).isin("+", "-")
    zoned = when(has_zone, text).otherwise(concat(text, lit("Z")))
    return when(text.rlike(_FULL_TIMESTAMP), zoned.try_cast("timestamp"))


def parse_loose_instant(text: Column) -> Column:
    """Like :func:`parse_instant`, but ``T`` may precede the time, and time or seconds may be left out."""
    return when(
        text.rlike(_LENIENT_TIMESTAMP),
        apply_regex_rules(text, _TIMESTAMP_COMPLETION_RULES).try_cast("timestamp"),
    )


def utc_date(moment: Column) -> Column:
    """The calendar day of ``moment`` in UTC."""
    midnight = unix_micros(moment) - _micros_of_day(moment)
    return date_from_unix_date(rint(midnight / _MICROS_PER_DAY).cast("int"))


def hour_in_zone(moment: Column, time_zone: str) -> Column:
    """The hour that clocks in ``time_zone`` show at ``moment``."""
    return floor(
        _micros_of_day(from_utc_timestamp(moment, time_zone)) / 3_600_000_000
    ).cast("int")


def format_timestamp(moment: Column) -> Column:
    """Like ``2025-01-13 06:01:20.824110+00:00``; :func:`parse_instant` reads it back."""
    return concat(
        _format_date(moment),
        lit(" "),
        _format_time(moment),
        _format_fraction(moment, 6),
        lit("+00:00"),
    )


def format_iso_millis(moment: Column) -> Column:
    """Like ``2024-05-17T08:30:00.000Z``, as sitemaps want it."""
    return concat(
        _format_date(moment),
        lit("T"),
        _format_time(moment),
        _format_fraction(moment, 3),
        lit("Z"),
    )


def format_rfc_1123(moment: Column) -> Column:
    """Like ``Fri, 07 Mar 2025 08:30:00 GMT``, as feeds want it."""
    day = date_format(utc_date(moment), "EEE, dd MMM yyyy ")
    return concat(day, _format_time(moment), lit(" GMT"))


def _micros_of_day(moment: Column) -> Column:
    return pmod(unix_micros(moment), lit(_MICROS_PER_DAY))


def _format_date(moment: Column) -> Column:
    return utc_date(moment).cast("string")


def _format_time(moment: Column) -> Column:
    seconds = floor(_micros_of_day(moment) / 1_000_000)
    parts = floor(seconds / 3600), floor(seconds / 60) % 60, seconds % 60
    return concat_ws(":", *(_zero_pad(part, 2) for part in parts))


def _format_fraction(moment: Column, digits: int) -> Column:
    return concat(
        lit("."), substring(_zero_pad(_micros_of_day(moment) % 1_000_000, 6), 1, digits)
    )


def _zero_pad(number: Column, width: int) -> Column:
    return lpad(number.cast("string"), width, "0")
