"""Idle time: runs of consecutive inactive samples within a user's calendar day.

A user's samples are ordered by timestamp, inactive first on ties. Duplicate rows are counted.
Runs continue across gaps in the log and end at midnight.

A login shared by many kiosks can skew a third of the log into one user-day, so a full day is never
collected or sorted. Duplicates are pre-aggregated before the first shuffle, runs are detected
within each clock hour, and only the segments at hour boundaries are merged per day.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from deskhours.functions import measures
from deskhours.functions.arithmetic import from_hundredths, zero_if_null
from deskhours.operators.activity import filter_timestamped, with_day
from deskhours.rules import DEFAULT_RULES, Rules

_USER_DAY = ["username", "day"]
_USER_HOUR = [*_USER_DAY, "hour"]


def _through_current_row(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, 0)


def _before_current_row(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _count_samples_by_timestamp(log: DataFrame) -> DataFrame:
    """Count inactive (``quiet``) and ``active`` samples per ``username, day, hour, datetime``."""
    counts = log.groupBy("username", "datetime").agg(
        F.count_if(~measures.is_active()).alias("quiet"),
        F.count_if(measures.is_active()).alias("active"),
    )
    return with_day(counts).withColumn("hour", F.hour("datetime"))


def _with_running_inactive_count(log: DataFrame) -> DataFrame:
    """Return per-timestamp counts with ``tally``, the running inactive count within the hour.

    ``mark`` is the running count at a timestamp with activity, and ``earlier_mark`` is the previous
    ``mark`` in that hour. A run's length is the difference between consecutive ``mark`` values.
    """
    hour_window = Window.partitionBy(*_USER_HOUR).orderBy("datetime")
    return (
        _count_samples_by_timestamp(log)
        .withColumn("tally", F.sum("quiet").over(_through_current_row(hour_window)))
        .withColumn("mark", F.when(F.col("active") > 0, F.col("tally")))
        .withColumn(
            "earlier_mark", F.max("mark").over(_before_current_row(hour_window))
        )
    )


def idle_samples_by_threshold(
    log: DataFrame, thresholds: Mapping[str, int]
) -> DataFrame:
    """Return ``username, day, login, logout, samples, checksum`` and an idle count per threshold.

    Args:
        thresholds: maps each output column to the minimum run length that counts as idle.
    """

    def apply_threshold(run_length: Column, name: str) -> Column:
        return F.when(run_length >= thresholds[name], run_length).otherwise(0)

    inactive, active = F.col("quiet"), F.col("active")
    checksum = inactive * measures.sample_checksum(
        False
    ) + active * measures.sample_checksum(True)
    inner_run = F.col("mark") - F.col("earlier_mark")
    by_hour = _with_running_inactive_count(log).groupBy(*_USER_HOUR)
    hourly = by_hour.agg(
        F.min("datetime").alias("login"),
        F.max("datetime").alias("logout"),
        F.sum(inactive + active).alias("samples"),
        F.sum(checksum).alias("checksum"),
        F.sum(inactive).alias("quiet"),
        F.min("mark").alias("first_mark"),
        F.max("mark").alias("last_mark"),
        *(F.sum(apply_threshold(inner_run, name)).alias(name) for name in thresholds),
    )

    # Offset the marks to count from midnight, so their differences also measure cross-hour runs.
    earlier_hours = _before_current_row(Window.partitionBy(*_USER_DAY).orderBy("hour"))
    hourly = (
        hourly.withColumn("carried", zero_if_null(F.sum(inactive).over(earlier_hours)))
        .withColumns(
            {
                name: F.col(name) + F.col("carried")
                for name in ("first_mark", "last_mark")
            }
        )
        .withColumn(
            "earlier_mark", zero_if_null(F.max("last_mark").over(earlier_hours))
        )
    )
    leading_run = F.col("first_mark") - F.col("earlier_mark")
    trailing_run = F.sum(inactive) - zero_if_null(F.max("last_mark"))
    has_date = F.col("day").isNotNull().cast("long")

    def sum_idle_samples(name: str) -> Column:
        return (
            F.sum(F.col(name) + apply_threshold(leading_run, name))
            + apply_threshold(trailing_run, name)
        ) * has_date

    return hourly.groupBy(*_USER_DAY).agg(
        F.min("login").alias("login"),
        F.max("logout").alias("logout"),
        F.sum("samples").alias("samples"),
        F.sum("checksum").alias("checksum"),
        *(sum_idle_samples(name).alias(name) for name in thresholds),
    )


def user_days_with_checksum(log: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return :func:`user_days` plus ``checksum``, the sum of each user-day's sample checksums."""
    return idle_samples_by_threshold(log, {"idle_samples": rules.min_idle_run})


def user_days(log: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return ``username, day, login, logout, samples, idle_samples``, the input to the reports.

    Samples with null timestamps cannot be ordered. They produce one row per user, with a null day
    and no idle samples.
    """
    return user_days_with_checksum(log, rules).drop("checksum")


def with_idle_hours(days: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add each day's ``idle_hours``, rounded to two decimal places."""
    return days.withColumn(
        "idle_hours", from_hundredths(measures.day_idle_hundredths(rules))
    )


def user_idle_hours(days: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return ``username, idle_hours``: the sum of the rounded daily values, or 0 if never idle."""
    return days.groupBy("username").agg(measures.idle_hours(rules).alias("idle_hours"))


def idle_runs(log: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return ``username, run_start, run_end, samples, resumed_at, confirmed_at`` per idle run.

    ``resumed_at`` is the timestamp of the next active sample on the same day, and ``confirmed_at``
    is the timestamp at which the run reached the minimum length.
    """
    min_length = rules.min_idle_run

    def merge_segments(df: DataFrame, *group_cols: str) -> DataFrame:
        # Keep each run's first timestamps. Spark prunes the column unless ``confirmed_at`` is used.
        first_times = F.slice(
            F.sort_array(F.flatten(F.collect_list("opening"))), 1, min_length
        )
        return df.groupBy(*_USER_DAY, *group_cols).agg(
            F.min("run_start").alias("run_start"),
            F.max("run_end").alias("run_end"),
            F.sum("samples").alias("samples"),
            F.min("resumed_at").alias("resumed_at"),
            first_times.alias("opening"),
        )

    timestamp = F.col("datetime")
    inactive = F.col("quiet")
    is_first_segment = F.col("earlier_mark").isNull()
    run_length = F.col("tally") - zero_if_null("earlier_mark")
    sample_times = F.array_repeat(
        timestamp, F.least(inactive, F.lit(min_length)).cast("int")
    )
    candidates = _with_running_inactive_count(filter_timestamped(log)).filter(
        is_first_segment | (run_length > 0)
    )
    timestamp_segments = candidates.withColumns(
        {
            "run_start": F.when(inactive > 0, timestamp),
            "run_end": F.when(inactive > 0, timestamp),
            "samples": inactive,
            "resumed_at": F.when(F.col("active") > 0, timestamp),
            "opening": F.when(run_length - inactive < min_length, sample_times),
        }
    )

    # Only an hour's first and last segments can extend into another hour. They share one window
    # partition per day (null ``lane``); the complete runs between them stay partitioned by hour.
    is_boundary = is_first_segment | F.col("resumed_at").isNull()
    meets_threshold = F.col("samples") >= min_length
    segment_window = Window.partitionBy(*_USER_DAY, "lane").orderBy(
        "hour", "earlier_mark"
    )
    segments = (
        merge_segments(timestamp_segments, "hour", "earlier_mark")
        .filter(is_boundary | meets_threshold)
        .withColumn("lane", F.when(~is_boundary, F.col("hour")))
        .withColumn(
            "run", F.count("resumed_at").over(_before_current_row(segment_window))
        )
    )
    runs = merge_segments(segments, "lane", "run").filter(meets_threshold)
    confirmed_at = F.get("opening", min_length - 1).alias("confirmed_at")
    return runs.select(
        "username", "run_start", "run_end", "samples", "resumed_at", confirmed_at
    )


def _collect_ordered_flags(
    log: DataFrame,
    repeat: Callable[[Column, Column], Column],
    concat: Callable[[Column], Column],
) -> DataFrame:
    """Concatenate ``flags`` by hour and then by day, so the daily aggregation collects only flags."""

    def concat_sorted(sort_col: str) -> Column:
        return concat(
            F.sort_array(F.collect_list(F.struct(sort_col, "flags")))["flags"]
        ).alias("flags")

    zeros = repeat(F.lit(0), F.col("quiet").cast("int"))
    ones = repeat(F.lit(1), F.col("active").cast("int"))
    timestamp_flags = _count_samples_by_timestamp(log).withColumn(
        "flags", F.concat(zeros, ones)
    )
    hourly_flags = timestamp_flags.groupBy(*_USER_HOUR).agg(concat_sorted("datetime"))
    return hourly_flags.groupBy(*_USER_DAY).agg(concat_sorted("hour"))


def activity_sequences(log: DataFrame) -> DataFrame:
    """Return ``username, day, flags``: one character per sample in time order, '1' if active."""
    return _collect_ordered_flags(
        log,
        lambda flag, n: F.repeat(flag.cast("string"), n),
        lambda parts: F.array_join(parts, ""),
    )


def activity_arrays(log: DataFrame) -> DataFrame:
    """Return ``username, day, flags``: one integer per sample in time order, 1 if active."""
    return _collect_ordered_flags(log, F.array_repeat, F.flatten)
