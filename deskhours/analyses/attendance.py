"""Daily attendance analyses: headcounts, the attendance register and absences."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskhours.functions import clock, measures
from deskhours.operators import leave, presence, roster
from deskhours.operators.activity import filter_attributed, with_day
from deskhours.operators.ranking import with_rank_stats
from deskhours.operators.timeline import running_count
from deskhours.rules import DEFAULT_RULES, Rules
from deskhours.workspace import materialize

_HLL_LG_CONFIG_K = 14
_SAMPLING_BUCKET_BITS = 14


def get_attended_days(log: DataFrame) -> DataFrame:
    """Return the distinct ``username, day`` pairs from samples that have both values."""
    return with_day(filter_attributed(log)).select("username", "day").distinct()


def _with_presence(user_days: DataFrame, log: DataFrame) -> DataFrame:
    attended_days = get_attended_days(log).withColumn("is_present", F.lit(True))
    return user_days.join(attended_days, ["username", "day"], "left").fillna(
        {"is_present": False}
    )


def compute_daily_headcount(
    logins: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count present, late and absent users per working day, out of all users in the log."""
    logins = materialize(logins, "logins")
    total_users = logins.select("username").distinct().agg(F.count("*")).scalar()
    return (
        logins.filter(F.col("day").isNotNull())
        .groupBy("day")
        .agg(
            F.count("*").alias("present_users"),
            F.count_if(measures.is_late(measures.expected_arrival(rules))).alias(
                "late_users"
            ),
        )
        .withColumn("absent_users", total_users - F.col("present_users"))
        .withColumn("working_days", leave.working_days(logins).scalar())
    )


def build_attendance_register(
    log: DataFrame, employees: DataFrame, calendar: DataFrame, leave_requests: DataFrame
) -> DataFrame:
    """Return ``employee_id, day, attendance`` for every day in each employee's site calendar."""
    calendar_days = roster.calendar_days(employees, calendar)
    employee_days = _with_presence(
        roster.with_leave(calendar_days, leave_requests), log
    )
    status = (
        F.when(~F.col("is_employed"), "not_employed")
        .when(F.col("is_present"), "present")
        .when(~F.col("is_working"), "closed")
        .when(F.col("on_leave"), "leave")
        .otherwise("absent")
    )
    return employee_days.select("employee_id", "day", status.alias("attendance"))


def absence_spells(
    log: DataFrame, scheduled_days: DataFrame, leave_requests: DataFrame
) -> DataFrame:
    """Find streaks of absences on consecutive scheduled days.

    Site closures and leave days neither extend nor break a streak.
    """
    expected_days = roster.with_leave(scheduled_days, leave_requests).filter(
        ~F.col("on_leave")
    )
    latest_first_window = Window.partitionBy("employee_id").orderBy(F.desc("day"))
    missed_day = F.when(~F.col("is_present"), F.col("day"))
    return (
        _with_presence(expected_days, log)
        .withColumn("spell", running_count(F.col("is_present"), latest_first_window))
        .groupBy("employee_id", "spell")
        .agg(
            F.min(missed_day).alias("spell_start"),
            F.max(missed_day).alias("spell_end"),
            F.count(missed_day).alias("missed_days"),
            F.max(F.when(F.col("is_present"), F.col("day"))).alias("returned_on"),
        )
        .filter(F.col("missed_days") > 0)
        .drop("spell")
    )


def compute_peak_occupancy(log: DataFrame, employees: DataFrame) -> DataFrame:
    """Compute the total headcount, peak headcount and peak five-minute slot per site and day."""
    bitmaps = presence.daily_presence(log).join(
        employees.select("username", "site"), "username"
    )
    peak_offset = (
        F.min_by("slot", F.struct(-F.col("present"), "slot")) * presence.SLOT_SECONDS
    )
    return (
        presence.explode_present_slots(bitmaps)
        .groupBy("site", "day", "slot")
        .agg(F.count("*").alias("present"), F.count_if("is_first").alias("arrivals"))
        .groupBy("site", "day")
        .agg(
            F.sum("arrivals").alias("headcount"),
            F.max("present").alias("peak_headcount"),
            clock.add_seconds(clock.midnight("day"), peak_offset).alias("peak_slot"),
        )
    )


def build_user_sketches(log: DataFrame) -> DataFrame:
    """Return ``day, users`` with a HyperLogLog sketch (at most 16 KB) of each day's usernames."""
    # Hash first so that empty usernames are counted; the sketch skips empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("username"), _HLL_LG_CONFIG_K)
    return (
        filter_attributed(log)
        .groupBy(clock.day_of().alias("day"))
        .agg(sketch.alias("users"))
    )


def estimate_users(sketches: DataFrame) -> DataFrame:
    """Estimate daily, rolling seven-day and cumulative distinct user counts.

    Only the output of :func:`build_user_sketches` is needed. The standard error is under 1%. The
    unpartitioned window holds one sketch per date, regardless of log volume.
    """
    window = Window.orderBy(F.unix_date("day"))

    def estimate_since(offset: int) -> Column:
        return F.hll_sketch_estimate(
            F.hll_union_agg("users").over(window.rangeBetween(offset, 0))
        )

    return sketches.select(
        "day",
        F.hll_sketch_estimate("users").alias("daily_users"),
        estimate_since(-6).alias("weekly_users"),
        estimate_since(Window.unboundedPreceding).alias("users_to_date"),
    )


def sample_days_by_department(
    log: DataFrame, employees: DataFrame, fraction: float = 0.02, seed: int = 0
) -> DataFrame:
    """Draw a stratified random sample of employee-days by department.

    Each department contributes exactly ``fraction`` of its rows, rounded up. Every row gets a
    seeded hash, and the lowest hashes are selected. Row counts per hash bucket give each bucket's
    rank offset, which avoids sorting an entire department in one task.
    """
    if not 0 < fraction <= 1:
        raise ValueError(f"fraction must be above 0 and at most 1, not {fraction}")
    population = (
        get_attended_days(log)
        .join(employees.select("employee_id", "username", "department"), "username")
        .withColumn("ticket", F.xxhash64(F.lit(seed), "employee_id", "day"))
        .withColumn("band", F.shiftright("ticket", 64 - _SAMPLING_BUCKET_BITS))
    )
    bucket_window = Window.partitionBy("department", "band").orderBy(
        "ticket", "employee_id", "day"
    )
    return (
        with_rank_stats(
            population, ["department"], "band", 1 << _SAMPLING_BUCKET_BITS // 2
        )
        .withColumn(
            "drawn", F.ceil(F.col("peers") * Decimal(str(fraction))).cast("long")
        )
        .filter(F.col("below") < F.col("drawn"))
        .withColumn("position", F.col("below") + F.row_number().over(bucket_window))
        .filter(F.col("position") <= F.col("drawn"))
        .select(
            "employee_id",
            "day",
            "department",
            F.col("peers").alias("stratum_days"),
            (F.col("peers") / F.col("drawn")).alias("weight"),
        )
    )
