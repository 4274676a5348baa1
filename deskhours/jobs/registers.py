"""Lookup tables for downstream systems: persons, attendance, workstation holders and user counts."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskhours.analyses import accounts, attendance, workstations
from deskhours.functions import clock
from deskhours.operators.activity import filter_date_range
from deskhours.sources.day_table import DayPartitionedTable
from deskhours.workspace import store


def write_person_mapping(
    log: DataFrame, account_links: DataFrame, shared_logins: Sequence[str], path: str
) -> DataFrame:
    """Overwrite the login-to-person mapping table."""
    return store(accounts.resolve_persons(log, account_links, shared_logins), path)


def write_holder_history(log: DataFrame, path: str) -> DataFrame:
    """Overwrite the history table of each workstation's users."""
    return store(workstations.build_holder_history(log), path)


def write_attendance_register(
    log: DataFrame,
    employees: DataFrame,
    calendar: DataFrame,
    leave_requests: DataFrame,
    path: str,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DayPartitionedTable:
    """Overwrite the register's partitions from ``first_day`` to ``last_day`` (default: all days)."""
    bounds = map(clock.calendar_date, (first_day or date.min, last_day or date.max))
    in_range = F.col("calendar_day").between(*bounds)
    samples = filter_date_range(log, first_day, last_day)
    table = DayPartitionedTable(log.sparkSession, path)
    table.replace_days(
        attendance.build_attendance_register(
            samples, employees, calendar.filter(in_range), leave_requests
        )
    )
    return table


def write_user_sketches(
    log: DataFrame,
    path: str,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DayPartitionedTable:
    """Overwrite user sketches for a date range. Other days are kept even after the raw log expires."""
    table = DayPartitionedTable(log.sparkSession, path)
    table.replace_days(
        attendance.build_user_sketches(filter_date_range(log, first_day, last_day))
    )
    return table
