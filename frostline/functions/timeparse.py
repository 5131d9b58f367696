"""Measurement-time text to UTC instants, and UTC calendar buckets.

Readings carry their measurement time as text. Accepted layouts, all UTC
unless an offset says otherwise:

* ``YYYY-MM-DDTHH:MM:SSZ``
* ``YYYY-MM-DDTHH:MM:SS.fZ`` with 1 to 6 fraction digits
* ``YYYY-MM-DD HH:MM:SS`` (taken as UTC)
* ``YYYY-MM-DDTHH:MM:SS+HH:MM`` or ``-HH:MM`` (converted to UTC)

Anything else (other layouts, surrounding spaces, impossible dates or times,
year 0000, second 60, empty text) parses to null. Everything is built from JVM-side
expressions, so parsing stays inside whole-stage code generation and does not
depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ACCEPTED_LAYOUT = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"(T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?Z"
    r"|T[0-9]{2}:[0-9]{2}:[0-9]{2}[+-][0-9]{2}:[0-9]{2}"
    r"| [0-9]{2}:[0-9]{2}:[0-9]{2})\z"
)
CANONICAL_LAYOUT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z\z"

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
SECONDS_PER_DAY = 86_400


def _field(text: Column, start: int, length: int) -> Column:
    return F.substring(text, start, length).try_cast("int")


def _wall_clock(text: Column, seconds: Column) -> Column:
    """The UTC instant of the date and time fields at fixed positions."""
    return F.try_make_timestamp(
        _field(text, 1, 4),
        _field(text, 6, 2),
        _field(text, 9, 2),
        _field(text, 12, 2),
        _field(text, 15, 2),
        seconds,
        F.lit("UTC"),
    )


def parse_event_time(text: Column) -> Column:
    """UTC timestamp of a measurement-time text in one of the accepted layouts, else null."""
    suffix = F.substring(text, 20, 16)
    fraction = F.when(F.substring(text, 20, 1) == ".", F.substring_index(suffix, "Z", 1))
    seconds = F.concat(F.substring(text, 18, 2), F.coalesce(fraction, F.lit(""))).try_cast(
        "decimal(8,6)"
    )
    base = _wall_clock(text, seconds)
    has_offset = F.substring(text, 20, 1).isin("+", "-")
    offset_hours = _field(text, 21, 2)
    offset_minutes = _field(text, 24, 2)
    sign = F.when(F.substring(text, 20, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    offset_micros = (
        sign * (offset_hours * 60 + offset_minutes).cast("long") * F.lit(MICROS_PER_MINUTE)
    )
    valid_offset = (~has_offset) | ((offset_hours <= 23) & (offset_minutes <= 59))
    shifted = F.when(
        has_offset, F.timestamp_micros(F.unix_micros(base) - offset_micros)
    ).otherwise(base)
    return F.when(
        text.rlike(ACCEPTED_LAYOUT) & (_field(text, 1, 4) >= 1) & (_field(text, 18, 2) <= 59) & valid_offset,
        shifted,
    )


def is_canonical_time(text: Column) -> Column:
    """True when text is exactly ``YYYY-MM-DDTHH:MM:SSZ`` naming a real date and time."""
    seconds = F.substring(text, 18, 2).try_cast("decimal(8,6)")
    return F.coalesce(
        text.rlike(CANONICAL_LAYOUT)
        & (_field(text, 1, 4) >= 1)
        & (_field(text, 18, 2) <= 59)
        & _wall_clock(text, seconds).isNotNull(),
        F.lit(False),
    )


def floor_time(ts: Column, width_micros: int) -> Column:
    """Start of the fixed UTC bucket of ``width_micros`` that holds ``ts``."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(width_micros)))


def utc_hour(ts: Column) -> Column:
    """Start of the UTC clock hour holding ``ts``, whatever the session time zone."""
    return floor_time(ts, MICROS_PER_HOUR)


def utc_day(ts: Column) -> Column:
    """The UTC calendar date of ``ts``, whatever the session time zone."""
    days = F.floor(F.unix_micros(ts) / F.lit(SECONDS_PER_DAY * MICROS_PER_SECOND))
    return F.date_from_unix_date(days.cast("int"))


def epoch_second(ts: Column) -> Column:
    """Whole seconds since the epoch, rounded down (also before 1970)."""
    return F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_SECOND)).cast("long")
