"""Infer each user's shift start time from the activity log alone."""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskhours.functions import clock, measures
from deskhours.operators import roster
from deskhours.operators.activity import filter_attributed

_MINUTES_PER_DAY = 1440
_REST_SECONDS = 4 * clock.HOUR
_LATEST_WEIGHT = 1_000_000


def infer_starts(
    log: DataFrame,
    start_date: date,
    min_days: int = 7,
    half_life_days: int = 4,
    grid_minutes: int = 30,
) -> DataFrame:
    """Return each user's estimated shift start as ``username, last_day, inferred_minute``.

    Only users with at least ``min_days`` days of data since ``start_date`` are included.

    A work session begins with the first activity after a long inactivity gap. Unlike the first
    sample of a calendar day, this handles night shifts and machines left on. If a day has several
    sessions, the one after the longest gap is used. The estimate is the weighted circular median of
    the daily starts, rounded to the nearest ``grid_minutes``. Weights halve for every
    ``half_life_days`` before the user's last day, so the estimate adapts quickly to a new shift.
    """
    time_buckets = (
        filter_attributed(log)
        .filter(
            F.col("datetime")
            >= clock.add_seconds(clock.timestamp_ntz_lit(start_date), -clock.DAY)
        )
        .groupBy("username", clock.slot_of("datetime", _REST_SECONDS).alias("block"))
        .agg(
            F.min("datetime").alias("first_seen"),
            F.min(F.when(measures.is_active(), F.col("datetime"))).alias(
                "first_active"
            ),
            F.max(F.when(measures.is_active(), F.col("datetime"))).alias("last_active"),
        )
    )
    user_window = Window.partitionBy("username")
    preceding_window = user_window.orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    previous_activity = F.coalesce(
        F.max("last_active").over(preceding_window),
        clock.add_seconds("first_active", -clock.DAY),
    )
    # Days without a session still get a start time, used only if the user has no sessions at all.
    gap_seconds = F.coalesce(
        clock.seconds_between(previous_activity, "first_active"), F.lit(0)
    )
    start_time = F.min_by(
        F.coalesce("first_active", "first_seen"), F.struct(-F.col("rest"), "block")
    )
    daily_starts = (
        time_buckets.withColumn("rest", gap_seconds)
        .groupBy("username", clock.day_of("first_seen").alias("day"))
        .agg(
            (clock.second_of_day(start_time) / clock.MINUTE).alias("minute"),
            (F.max("rest") >= _REST_SECONDS).alias("has_spell"),
        )
        .filter(F.col("day") >= start_date)
        .withColumns(
            {
                "days": F.count("*").over(user_window),
                "last_day": F.max("day").over(user_window),
                "is_usable": F.col("has_spell") == F.max("has_spell").over(user_window),
            }
        )
        .filter((F.col("days") >= min_days) & F.col("is_usable"))
    )

    radians_per_minute = 2 * math.pi / _MINUTES_PER_DAY
    angle = F.col("minute") * radians_per_minute
    circular_mean = F.atan2(
        F.sum(F.sin(angle)).over(user_window), F.sum(F.cos(angle)).over(user_window)
    )
    wrap_point = F.col("centre") + _MINUTES_PER_DAY / 2
    unwrapped = wrap_point + F.pmod(
        F.col("minute") - wrap_point, F.lit(_MINUTES_PER_DAY)
    )
    half_lives = F.datediff("last_day", "day") / half_life_days
    weight = 1 + F.floor(_LATEST_WEIGHT * F.pow(F.lit(0.5), half_lives))
    median = F.percentile(unwrapped, 0.5, weight)
    rounded_median = F.round(median / grid_minutes).cast("int") * grid_minutes
    return (
        daily_starts.withColumn("centre", F.round(circular_mean / radians_per_minute))
        .groupBy("username", "last_day")
        .agg(F.pmod(rounded_median, F.lit(_MINUTES_PER_DAY)).alias("inferred_minute"))
    )


def compare_to_assigned_shifts(
    inferred_starts: DataFrame, assignments: DataFrame
) -> DataFrame:
    """Return ``username, assigned_minute, inferred_minute`` as of each user's last day."""
    with_assignments = roster.with_assigned_shift(
        inferred_starts.withColumnRenamed("last_day", "day"), assignments
    )
    return with_assignments.select(
        "username", F.col("start_minute").alias("assigned_minute"), "inferred_minute"
    )
