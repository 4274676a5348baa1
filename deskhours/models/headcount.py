"""Forecast the daily headcount at each site."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskhours.analyses.attendance import get_attended_days
from deskhours.operators import roster
from deskhours.workspace import store

# Grouping keys, from coarse to fine. Each group is assumed to have its own attendance rate.
_GROUPING_LEVELS = (
    ["is_working"],
    ["is_working", "weekday"],
    ["is_working", "weekday", "site"],
)


def forecast(
    log: DataFrame,
    employees: DataFrame,
    calendar: DataFrame,
    start_date: date,
    prior_weight: float = 30,
) -> DataFrame:
    """Return ``site, day, actual_headcount, forecast_headcount`` from ``start_date`` onward.

    The forecast for each day in ``calendar`` is the number of staff employed times the historical
    attendance rate of the day's group. Each rate is shrunk toward the next coarser group's rate,
    weighted as ``prior_weight`` employee-days, which stabilizes estimates for small sites and rare
    holidays. The window functions run over the calendar, which has one row per site and day.
    """
    join_keys = ["site", "day"]
    staff_counts = (
        roster.calendar_days(employees, calendar)
        .groupBy(*join_keys)
        .agg(F.count_if("is_employed").alias("staff"))
    )
    actual_headcounts = (
        get_attended_days(log)
        .join(employees.select("username", "site"), "username")
        .groupBy(*join_keys)
        .agg(F.count("*").alias("actual_headcount"))
    )
    # The calendar may begin before a site's agents were installed; exclude those days from history.
    cumulative_window = Window.partitionBy("site").orderBy("day")
    is_history = (F.col("day") < start_date) & (
        F.sum("actual_headcount").over(cumulative_window) > 0
    )
    site_days = (
        calendar.withColumnRenamed("calendar_day", "day")
        .join(staff_counts, join_keys, "left")
        .join(actual_headcounts, join_keys, "left")
        .fillna(0, ["staff", "actual_headcount"])
        .withColumns({"weekday": F.weekday("day"), "is_history": is_history})
    )
    attendance_rate = F.col("is_working").cast("double")
    for group_cols in _GROUPING_LEVELS:
        attended_days, employed_days = (
            F.sum(F.col(name) * F.col("is_history").cast("int")).over(
                Window.partitionBy(*group_cols)
            )
            for name in ("actual_headcount", "staff")
        )
        attendance_rate = (attended_days + prior_weight * attendance_rate) / (
            employed_days + prior_weight
        )
    return site_days.select(
        *join_keys,
        "actual_headcount",
        (F.col("staff") * attendance_rate).alias("forecast_headcount"),
    ).filter(F.col("day") >= start_date)


def compute_forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Return each site's total absolute error and its ratio to total actual headcount (WAPE)."""
    absolute_error = F.sum(
        F.abs(F.col("forecast_headcount") - F.col("actual_headcount"))
    )
    return forecasts.groupBy("site").agg(
        absolute_error.alias("absolute_error"),
        F.try_divide(absolute_error, F.sum("actual_headcount")).alias("relative_error"),
    )


def write_forecasts_and_errors(forecasts: DataFrame, output_dir: str) -> DataFrame:
    """Write the forecasts and their errors to ``output_dir``, and return the stored forecasts."""
    forecasts = store(forecasts, f"{output_dir}/forecast")
    store(compute_forecast_errors(forecasts), f"{output_dir}/errors")
    return forecasts
