"""Employment status, shift assignments and leave for each employee and day."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskhours.operators.joins import join_as_of

DEFAULT_START_MINUTE = 9 * 60
DEFAULT_LENGTH_MINUTES = 8 * 60


def before_hire() -> Column:
    return F.coalesce(F.col("day") < F.col("hired_on"), F.lit(False))


def after_leaving() -> Column:
    return F.coalesce(F.col("day") > F.col("left_on"), F.lit(False))


def calendar_days(employees: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return one row per employee for each day in their site's calendar.

    Output columns: ``employee_id, username, site, day, is_working, is_employed``.
    """
    employee_days = employees.join(
        calendar.withColumnRenamed("calendar_day", "day"), "site"
    )
    is_employed = ~before_hire() & ~after_leaving()
    return employee_days.select(
        "employee_id",
        "username",
        "site",
        "day",
        "is_working",
        is_employed.alias("is_employed"),
    )


def due_days(employees: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return ``employee_id, username, day`` for site working days within the employment period."""
    days = calendar_days(employees, calendar).filter(
        F.col("is_working") & F.col("is_employed")
    )
    return days.select("employee_id", "username", "day")


def with_assigned_shift(days: DataFrame, assignments: DataFrame) -> DataFrame:
    """Add the ``start_minute`` and ``length_minutes`` in effect on each day, null if unassigned.

    If a user has several assignments with the same ``valid_from``, the one with the highest
    ``assignment_id`` is used.
    """
    latest_assignments = assignments.groupBy("username", "valid_from").agg(
        F.max_by("start_minute", "assignment_id").alias("start_minute"),
        F.max_by("length_minutes", "assignment_id").alias("length_minutes"),
    )
    return join_as_of(days, latest_assignments)


def with_shift(days: DataFrame, assignments: DataFrame) -> DataFrame:
    """Apply :func:`with_assigned_shift`, falling back to the default shift if none is assigned."""
    defaults = {
        "start_minute": DEFAULT_START_MINUTE,
        "length_minutes": DEFAULT_LENGTH_MINUTES,
    }
    return with_assigned_shift(days, assignments).fillna(defaults)


def collect_shift_start_minutes(assignments: DataFrame) -> set[int]:
    """Return the distinct shift start times, including the default, in minutes after midnight.

    There are at most 1,440 values, so they are safe to collect to the driver.
    """
    rows = assignments.select("start_minute").distinct().collect()
    return {DEFAULT_START_MINUTE, *(row.start_minute for row in rows)}


def with_leave(days: DataFrame, leave_requests: DataFrame) -> DataFrame:
    """Add an ``on_leave`` flag for days covered by an approved leave request.

    Each day is compared with the latest end date of the requests starting on or before it. This
    avoids exploding requests into one row per day and handles overlapping, reversed and
    open-ended date ranges without special cases.
    """
    user_window = Window.partitionBy("username").orderBy("valid_from")
    leave_coverage = (
        leave_requests.filter(F.col("status") == "approved")
        .groupBy("username", F.col("first_day").alias("valid_from"))
        .agg(F.max(F.coalesce("last_day", F.lit(date.max))).alias("leave_until"))
        .withColumn("leave_until", F.max("leave_until").over(user_window))
    )
    on_leave = F.coalesce(F.col("day") <= F.col("leave_until"), F.lit(False))
    return (
        join_as_of(days, leave_coverage)
        .withColumn("on_leave", on_leave)
        .drop("leave_until")
    )
