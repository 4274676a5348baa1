"""Definitions of activity, hours and lateness shared by all reports.

The aggregates expect one row per user and day.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from deskhours.functions import clock
from deskhours.functions.arithmetic import from_hundredths, rounded_div, to_hundredths
from deskhours.rules import Rules


def has_input(counter_col: str) -> Column:
    """Return whether a counter is positive. Null, negative and NaN values do not count as input."""
    return F.expr(f"coalesce({counter_col} > 0 AND NOT isnan({counter_col}), false)")


def is_active() -> Column:
    """Return whether a sample has keyboard or mouse input; never null."""
    return has_input("keyboard") | has_input("mouse")


def sample_checksum(active: Column | bool) -> Column:
    """Return a 20-bit hash of the sample fields used by reports. Its sum fingerprints a log."""
    return F.pmod(F.hash("username", "datetime", F.lit(active)), F.lit(1 << 20))


def span_seconds() -> Column:
    """Return the whole seconds between a day's login and logout."""
    return clock.seconds_between("login", "logout")


def is_late(expected_time: Column) -> Column:
    """Return whether the login is after the expected arrival, even by under a second; never null."""
    return F.coalesce(F.col("login") > expected_time, F.lit(False))


def late_seconds(expected_time: Column) -> Column:
    """Return the whole seconds by which the login is late, or 0 if it is not late."""
    return F.when(
        is_late(expected_time), clock.seconds_between(expected_time, "login")
    ).otherwise(0)


def expected_arrival(rules: Rules) -> Column:
    """Return the expected arrival time for a user-day, assuming all users have the same shift."""
    return clock.at_time("day", rules.shift_start)


def day_idle_hundredths(rules: Rules, idle_samples_col: str = "idle_samples") -> Column:
    """Return one day's idle time, rounded to integer hundredths of an hour."""
    return rounded_div(F.col(idle_samples_col) * (rules.sample_minutes * 100), 60)


def idle_hours(rules: Rules, idle_samples_col: str = "idle_samples") -> Column:
    """Aggregate: sum idle hours, rounding each day before summing."""
    return from_hundredths(F.sum(day_idle_hundredths(rules, idle_samples_col)))


def total_hours() -> Column:
    """Aggregate: sum the hours from login to logout, then round the total."""
    return from_hundredths(rounded_div(F.sum(span_seconds()) * 100, clock.HOUR))


def average_late_hours(expected_time: Column) -> Column:
    """Aggregate: return mean hours late per late day, rounded; null if there are no late days."""
    late_days = F.count_if(is_late(expected_time))
    return from_hundredths(
        rounded_div(F.sum(late_seconds(expected_time)) * 100, late_days * clock.HOUR)
    )


def average_hours(total: Column | str, idle: Column | str, rules: Rules) -> Column:
    """Return mean non-idle hours per day of the reporting period, rounded. May be negative."""
    return from_hundredths(
        rounded_div(to_hundredths(total) - to_hundredths(idle), rules.days)
    )
