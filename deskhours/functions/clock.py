"""Wall-clock arithmetic on timestamps without a time zone (``TIMESTAMP_NTZ``).

Several built-ins (``date_trunc``, ``timestampdiff``, Python datetime literals) convert through the
session time zone and shift values that fall into a daylight-saving gap. These functions do not.
"""

from __future__ import annotations

from datetime import date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from deskhours.functions.arithmetic import as_column, floor_div

MINUTE = 60
HOUR = 3600
DAY = 86400

_EPOCH = datetime(1970, 1, 1)
_EPOCH_SHIFT_SECONDS = 1_000_000 * DAY
_MICROSECOND = "INTERVAL '0.000001' SECOND"


def timestamp_ntz_lit(value: datetime | date) -> Column:
    """Create a ``TIMESTAMP_NTZ`` literal."""
    if getattr(value, "tzinfo", None) is not None:
        raise ValueError(f"expected a wall-clock time without a zone, not {value}")
    return F.expr(f"TIMESTAMP_NTZ '{value.isoformat()}'")


def calendar_date(value: date) -> Column:
    """Create a date literal. Python dates before year 1000 cannot be passed to Spark directly."""
    return F.expr(f"DATE '{value.isoformat()}'")


def add_seconds(timestamp: Column | str, seconds: Column | int) -> Column:
    if isinstance(seconds, Column):
        return as_column(timestamp) + seconds * F.expr("INTERVAL '1' SECOND")
    return as_column(timestamp) + F.expr(f"INTERVAL '{seconds}' SECOND")


def to_epoch_seconds(timestamp: Column | str) -> Column:
    """Convert a timestamp to epoch seconds, rounding down.

    ``unix_timestamp`` rounds towards zero, so pre-epoch values are shifted past 1970 first.
    """
    timestamp = as_column(timestamp)
    return F.when(
        timestamp >= timestamp_ntz_lit(_EPOCH), F.unix_timestamp(timestamp)
    ).otherwise(
        F.unix_timestamp(add_seconds(timestamp, _EPOCH_SHIFT_SECONDS))
        - _EPOCH_SHIFT_SECONDS
    )


def from_epoch_seconds(seconds: Column) -> Column:
    return add_seconds(timestamp_ntz_lit(_EPOCH), seconds)


def to_epoch_micros(timestamp: Column | str) -> Column:
    """Convert a timestamp to epoch microseconds, preserving full precision."""
    return F.call_function(
        "div", as_column(timestamp) - timestamp_ntz_lit(_EPOCH), F.expr(_MICROSECOND)
    )


def from_epoch_micros(micros: Column) -> Column:
    return timestamp_ntz_lit(_EPOCH) + micros * F.expr(_MICROSECOND)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds from ``start`` to ``end``, truncating each to whole seconds first."""
    return to_epoch_seconds(end) - to_epoch_seconds(start)


def day_of(timestamp: Column | str = "datetime") -> Column:
    return as_column(timestamp).cast("date")


def midnight(day: Column | str) -> Column:
    return as_column(day).cast("timestamp_ntz")


def at_time(day: Column | str, time_of_day: time) -> Column:
    """Combine ``day`` and ``time_of_day`` into a timestamp."""
    offset = datetime.combine(_EPOCH, time_of_day) - _EPOCH
    return midnight(day) + F.expr(
        f"INTERVAL '{offset / timedelta(seconds=1):.6f}' SECOND"
    )


def second_of_day(timestamp: Column | str) -> Column:
    return F.pmod(to_epoch_seconds(timestamp), F.lit(DAY))


def slot_of(timestamp: Column | str, slot_seconds: int) -> Column:
    """Return the index of the fixed-length time slot that contains ``timestamp``."""
    return floor_div(to_epoch_seconds(timestamp), slot_seconds)


def slot_start(slot: Column | str, slot_seconds: int) -> Column:
    return from_epoch_seconds(as_column(slot) * slot_seconds)


def weekday(day: Column | str) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return F.weekday(day) + 1


def week_start(day: Column | str) -> Column:
    """Return the Monday of the week that contains ``day``."""
    return F.date_sub(day, F.weekday(day))


def as_event_time(timestamp: Column | str) -> Column:
    """Interpret a wall-clock time as UTC, because watermarks need a timestamp with a time zone."""
    return F.timestamp_seconds(
        (as_column(timestamp) - timestamp_ntz_lit(_EPOCH)).cast("decimal(20,6)")
    )
