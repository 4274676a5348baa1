"""The six per-user reports, all derived from a single aggregation of user-days."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskhours.functions import clock, measures
from deskhours.operators.leave import working_days
from deskhours.rules import DEFAULT_RULES, Rules


@dataclass(frozen=True)
class Report:
    """A ranking of users by one metric. Nulls sort last and ties are broken by username."""

    name: str
    measure: str
    highest_first: bool = True

    def order(self) -> list[Column]:
        direction = F.desc_nulls_last if self.highest_first else F.asc_nulls_last
        return [direction(self.measure), F.asc("username")]

    def rows(self, metrics: DataFrame) -> DataFrame:
        return metrics.select("username", self.measure)

    def ranked(self, metrics: DataFrame) -> DataFrame:
        return self.rows(metrics).orderBy(*self.order())


IDLE_HOURS = Report("idle_hours", "idle_hours")
HIGHEST_AVERAGE_HOURS = Report("highest_average_hours", "average_hours")
LOWEST_AVERAGE_HOURS = Report(
    "lowest_average_hours", "average_hours", highest_first=False
)
LATE_ARRIVALS = Report("late_arrivals", "late_count")
AVERAGE_LATENESS = Report("average_lateness", "average_late_hours")
LEAVE_DAYS = Report("leave_days", "leave_count")

ATTENDANCE_REPORTS = (LATE_ARRIVALS, AVERAGE_LATENESS, LEAVE_DAYS)
ALL_REPORTS = (
    IDLE_HOURS,
    HIGHEST_AVERAGE_HOURS,
    LOWEST_AVERAGE_HOURS,
    *ATTENDANCE_REPORTS,
)


def _hours_aggregates(rules: Rules) -> list[Column]:
    idle = measures.idle_hours(rules)
    total = measures.total_hours()
    return [
        idle.alias("idle_hours"),
        total.alias("total_hours"),
        measures.average_hours(total, idle, rules).alias("average_hours"),
    ]


def _attendance_aggregates(rules: Rules) -> list[Column]:
    entry_time = measures.expected_arrival(rules)
    return [
        F.count("day").alias("attended_days"),
        F.count_if(measures.is_late(entry_time)).alias("late_count"),
        measures.average_late_hours(entry_time).alias("average_late_hours"),
    ]


def _with_leave_count(metrics: DataFrame, working_day_count: Column) -> DataFrame:
    return metrics.withColumn("leave_count", working_day_count - F.col("attended_days"))


def compute_hours_metrics(days: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return ``username, idle_hours, total_hours, average_hours`` from user-days with idle counts."""
    return days.groupBy("username").agg(*_hours_aggregates(rules))


def compute_attendance_metrics(
    days: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return ``username, attended_days, late_count, average_late_hours, leave_count`` from logins.

    ``days`` is read twice, once to count working days, so materialize it first if it is expensive.
    """
    metrics = days.groupBy("username").agg(*_attendance_aggregates(rules))
    return _with_leave_count(metrics, working_days(days).scalar())


def compute_all_metrics(days: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute the metrics for all six reports, one row per user. ``days`` is read twice."""
    metrics = days.groupBy("username").agg(
        *_hours_aggregates(rules), *_attendance_aggregates(rules)
    )
    return _with_leave_count(metrics, working_days(days).scalar()).drop("attended_days")


def compute_weekly_metrics(days: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute the metrics for all six reports per user and ``week_start``. ``days`` is read twice."""
    days = days.filter(F.col("day").isNotNull()).withColumn(
        "week_start", clock.week_start("day")
    )
    weeks = days.groupBy("week_start").agg(
        F.count_distinct("day").alias("working_days")
    )
    metrics = days.groupBy("week_start", "username").agg(
        *_hours_aggregates(rules), *_attendance_aggregates(rules)
    )
    return _with_leave_count(
        metrics.join(weeks, "week_start"), F.col("working_days")
    ).drop("total_hours", "attended_days", "working_days")
