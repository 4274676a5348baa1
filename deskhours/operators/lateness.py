"""Late arrivals: each day's login compared with the expected entry time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskhours.functions import clock, measures
from deskhours.operators.hours import daily_login_logout
from deskhours.rules import DEFAULT_RULES, Rules


def daily_first_login(log: DataFrame) -> DataFrame:
    """Return ``username, day, login``. The log needs only ``datetime`` and ``username``."""
    return daily_login_logout(log).drop("logout")


def with_entry_time(days: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add ``entry_time``, the common shift start on each ``day``."""
    return days.withColumn("entry_time", measures.expected_arrival(rules))


def with_lateness(arrivals: DataFrame) -> DataFrame:
    """Add ``is_late`` and the unrounded ``late_hours``, derived from ``login, entry_time``."""
    entry_time = F.col("entry_time")
    return arrivals.withColumns(
        {
            "is_late": measures.is_late(entry_time),
            "late_hours": measures.late_seconds(entry_time) / clock.HOUR,
        }
    )


def user_lateness(arrivals: DataFrame) -> DataFrame:
    """Aggregate daily arrivals into ``username, late_count, total_late_hours, average_late_hours``.

    Early arrivals do not offset late ones. The average is per late day, or null if never late.
    """
    entry_time = F.col("entry_time")
    return arrivals.groupBy("username").agg(
        F.count_if(measures.is_late(entry_time)).alias("late_count"),
        (F.sum(measures.late_seconds(entry_time)) / clock.HOUR).alias(
            "total_late_hours"
        ),
        measures.average_late_hours(entry_time).alias("average_late_hours"),
    )
