"""Working hours: daily login-to-logout spans, per-user totals and net averages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskhours.functions import clock, measures
from deskhours.functions.arithmetic import zero_if_null
from deskhours.operators.joins import join_null_safe
from deskhours.rules import DEFAULT_RULES, Rules


def daily_login_logout(log: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return ``username, day, login, logout`` from the first and last sample, active or not.

    A user's samples with null timestamps produce one row with a null day, login and logout.
    ``extra_aggs`` are computed over each user-day's samples in the same pass.
    """
    return log.groupBy("username", clock.day_of().alias("day")).agg(
        F.min("datetime").alias("login"), F.max("datetime").alias("logout"), *extra_aggs
    )


def with_span_hours(days: DataFrame) -> DataFrame:
    """Add ``span_hours``, the unrounded time from login to logout."""
    return days.withColumn("span_hours", measures.span_seconds() / clock.HOUR)


def total_hours(days: DataFrame) -> DataFrame:
    """Return ``username, total_hours``; the total is null for users with no timestamped samples."""
    return days.groupBy("username").agg(measures.total_hours().alias("total_hours"))


def net_average_hours(
    totals: DataFrame, idle: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return ``username, average_hours`` from total hours and an idle report with one row per user.

    Users missing from ``idle`` have zero idle hours; users found only in ``idle`` are dropped.
    """
    joined = join_null_safe(
        totals, idle.select("username", "idle_hours"), ["username"], "left"
    )
    average = measures.average_hours("total_hours", zero_if_null("idle_hours"), rules)
    return joined.select("username", average.alias("average_hours"))
