"""Activity analyses: idle time, focus time, application usage and weekly activity patterns."""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskhours.functions import clock, measures
from deskhours.functions.arithmetic import floor_div, zero_if_null
from deskhours.operators import idle
from deskhours.operators.activity import filter_attributed, filter_timestamped, with_day
from deskhours.operators.joins import join_null_safe
from deskhours.operators.ranking import with_rank_stats
from deskhours.operators.timeline import find_value_runs
from deskhours.rules import DEFAULT_RULES, Rules
from deskhours.workspace import materialize

_HOURS_PER_WEEK = 7 * 24
_EPOCH_WEEK_OFFSET_HOURS = 3 * 24


def get_top_idle_users(user_days: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` most idle users per day. Tied users share a rank and are all included.

    Spark applies the rank limit in each task before the shuffle, so no single task has to process
    all of a day's users.
    """
    rank_window = Window.partitionBy("day").orderBy(F.desc("idle_samples"))
    return (
        user_days.filter(F.col("idle_samples") > 0)
        .select(
            "day", "username", "idle_samples", F.rank().over(rank_window).alias("place")
        )
        .filter(F.col("place") <= top_n)
        .withColumn("place", F.col("place").cast("long"))
    )


def compare_idle_thresholds(
    log: DataFrame,
    min_idle_runs: Sequence[int] = (3, 6, 9, 12),
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compute each user's idle hours and rank for each threshold in a single pass over the log."""
    thresholds = {f"idle_from_{min_run}": min_run for min_run in min_idle_runs}
    threshold_structs = (
        F.struct(
            F.lit(min_run).alias("min_idle_run"),
            measures.idle_hours(rules, name).alias("idle_hours"),
        )
        for name, min_run in thresholds.items()
    )
    hours = (
        idle.idle_samples_by_threshold(log, thresholds)
        .groupBy("username")
        .agg(F.array(*threshold_structs).alias("variants"))
        .select("username", F.inline("variants"))
    )
    ranked = with_rank_stats(
        materialize(hours, "idle-hours"), ["min_idle_run"], "idle_hours", 1
    )
    return ranked.select("min_idle_run", "username", "idle_hours", "place")


def compute_elapsed_time(log: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute the wall-clock seconds covered by all samples and by active samples, per user-day.

    A sample covers the tail of its own slot and the head of the next. The interval union within a
    slot is therefore the longest tail plus the longest head, capped at the slot length, which
    avoids a sort.
    """
    slot_seconds = rules.sample_seconds
    if clock.DAY % slot_seconds:
        raise ValueError("sample_minutes must divide a day")
    slot = F.col("slot")
    offset = F.col("offset")
    zero = F.lit(0).cast("long")
    segments = F.array(
        F.struct(slot, zero.alias("head"), (slot_seconds - offset).alias("tail")),
        F.struct((slot + 1).alias("slot"), offset.alias("head"), zero.alias("tail")),
    )

    def coverage(condition: Column) -> Column:
        head, tail = (
            F.max(F.when(condition, F.col(part)).otherwise(0))
            for part in ("head", "tail")
        )
        return F.least(head + tail, F.lit(slot_seconds))

    return (
        filter_attributed(log)
        .select(
            "username",
            measures.is_active().alias("is_active"),
            clock.slot_of("datetime", slot_seconds).alias("slot"),
            F.pmod(clock.to_epoch_seconds("datetime"), F.lit(slot_seconds)).alias(
                "offset"
            ),
        )
        .select("username", "is_active", F.inline(segments))
        .filter(F.col("head") + F.col("tail") > 0)
        .groupBy("username", "slot")
        .agg(
            coverage(F.lit(True)).alias("covered"),
            coverage(F.col("is_active")).alias("active"),
        )
        .groupBy(
            "username",
            clock.day_of(clock.slot_start("slot", slot_seconds)).alias("day"),
        )
        .agg(
            F.sum("covered").alias("covered_seconds"),
            F.sum("active").alias("active_seconds"),
        )
    )


def compute_focus_time(
    log: DataFrame, min_focus_run: int = 6, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Summarize runs of continuous activity in one application on one workstation, per user-day.

    A missed sample (a gap of 1.5 sampling intervals) also ends a run. If several applications
    share a timestamp, the one whose name sorts first is used.
    """
    keys = ["username", "workstation", "day"]
    samples = (
        with_day(filter_attributed(log))
        .filter(measures.is_active())
        .dropna(subset=["workstation", "application"])
        .groupBy(*keys, "datetime")
        .agg(F.min("application").alias("application"), F.lit(1).alias("samples"))
    )
    runs = find_value_runs(
        samples, keys, "application", break_seconds=rules.missed_sample_seconds
    )
    run_minutes = F.col("samples") * rules.sample_minutes
    focus_minutes = F.when(F.col("samples") >= min_focus_run, run_minutes).otherwise(0)
    return runs.groupBy("username", "day").agg(
        F.count("*").alias("stretches"),
        F.max(run_minutes).alias("longest_minutes"),
        F.sum(focus_minutes).alias("focus_minutes"),
    )


def build_activity_heatmap(log: DataFrame) -> DataFrame:
    """Aggregate samples, activity and users for all 168 hours of the week, including empty ones."""
    hour = clock.slot_of("datetime", clock.HOUR) + _EPOCH_WEEK_OFFSET_HOURS
    hourly_counts = (
        filter_timestamped(log)
        .groupBy(F.pmod(hour, F.lit(_HOURS_PER_WEEK)).alias("id"), "username")
        .agg(
            F.count("*").alias("samples"),
            F.count_if(measures.is_active()).alias("active"),
        )
        .groupBy("id")
        .agg(
            F.sum("samples").alias("samples"),
            F.sum("active").alias("active_samples"),
            F.count("*").alias("user_count"),
        )
    )
    hour_spine = log.sparkSession.range(0, _HOURS_PER_WEEK, 1, 1)
    return hour_spine.join(hourly_counts, "id", "left").select(
        (floor_div(F.col("id"), 24) + 1).cast("int").alias("day_of_week"),
        (F.col("id") % 24).cast("int").alias("hour_of_day"),
        *(
            zero_if_null(name).alias(name)
            for name in ("samples", "active_samples", "user_count")
        ),
        (F.col("active_samples") / F.col("samples")).alias("active_share"),
    )


def compute_application_hours(
    log: DataFrame, employees: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute active hours by department and application.

    Users who are not on the roster have a null department.
    """
    normalized_name = F.translate(
        F.trim("application"), ascii_uppercase, ascii_lowercase
    )
    usage = (
        log.filter(measures.is_active())
        .groupBy("username", "application")
        .agg(F.count("*").alias("samples"))
        .join(employees.select("username", "department"), "username", "left")
        .groupBy(
            "department", F.nullif(normalized_name, F.lit("")).alias("application")
        )
        .agg(
            F.sum("samples").alias("samples"),
            F.count_distinct("username").alias("user_count"),
        )
    )
    department_totals = usage.groupBy("department").agg(
        F.sum("samples").alias("department_samples")
    )
    return join_null_safe(usage, department_totals, ["department"]).select(
        "department",
        "application",
        (F.col("samples") * rules.sample_minutes / 60).alias("active_hours"),
        "user_count",
        (F.col("samples") / F.col("department_samples")).alias("hours_share"),
    )
