"""Working time for payroll and compliance: sessions, overtime, rest and flexitime."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskhours.functions import clock, measures
from deskhours.functions.arithmetic import clamp, zero_if_null
from deskhours.operators import presence, roster
from deskhours.operators.activity import filter_attributed
from deskhours.operators.timeline import occupied_slots, find_gaps
from deskhours.workspace import materialize


def _with_session_start(slots: DataFrame, gap_seconds: int) -> DataFrame:
    """Add ``session_start`` to each user's occupied slots, which are ``gap_seconds`` long.

    A gap that ends a session cannot fit within one slot, so comparing consecutive slots is enough.
    """
    user_window = Window.partitionBy("username").orderBy("slot")
    is_same_session = F.col("first_seen") <= clock.add_seconds(
        F.lag("last_seen").over(user_window), gap_seconds
    )
    starts = slots.withColumn(
        "start", F.when(is_same_session, None).otherwise(F.col("first_seen"))
    )
    return starts.withColumn("session_start", F.max("start").over(user_window))


def sessions(log: DataFrame, pause_minutes: int = 30) -> DataFrame:
    """Sessionize each user's samples on gaps over ``pause_minutes``. Sessions may span midnight."""
    gap_seconds = pause_minutes * clock.MINUTE
    counts = F.count("*").alias("samples"), F.count_if(measures.is_active()).alias(
        "active"
    )
    workstation_slots = occupied_slots(
        filter_attributed(log), ["username", "workstation"], gap_seconds, *counts
    )
    workstation_slots = materialize(workstation_slots, "desk-slots")
    user_slots = workstation_slots.groupBy("username", "slot").agg(
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen")
    )
    return (
        workstation_slots.drop("first_seen", "last_seen")
        .join(_with_session_start(user_slots, gap_seconds), ["username", "slot"])
        .groupBy("username", "session_start")
        .agg(
            F.max("last_seen").alias("session_end"),
            F.sum("samples").alias("samples"),
            F.sum("active").alias("active_samples"),
            F.count_distinct("workstation").alias("workstations"),
        )
    )


def compute_overtime(
    log: DataFrame,
    due_days: DataFrame,
    assignments: DataFrame,
    leave_requests: DataFrame,
) -> DataFrame:
    """Compute scheduled, logged and overtime minutes per employee and week with a scheduled day."""
    week = clock.week_start("day").alias("week_start")
    scheduled_minutes = F.when(F.col("on_leave"), 0).otherwise(F.col("length_minutes"))
    scheduled = (
        roster.with_leave(roster.with_shift(due_days, assignments), leave_requests)
        .groupBy("employee_id", "username", week)
        .agg(F.sum(scheduled_minutes).alias("scheduled_minutes"))
    )
    logged = (
        presence.daily_presence(log)
        .groupBy("username", week)
        .agg((F.sum(presence.slot_count()) * presence.SLOT_MINUTES).alias("logged"))
    )
    return scheduled.join(logged, ["username", "week_start"], "left").select(
        "employee_id",
        "week_start",
        "scheduled_minutes",
        zero_if_null("logged").alias("logged_minutes"),
        (zero_if_null("logged") - F.col("scheduled_minutes")).alias("overtime_minutes"),
    )


def find_short_rest_periods(
    log: DataFrame, employees: DataFrame, break_hours: int = 4, rest_hours: int = 11
) -> DataFrame:
    """Find gaps in an employee's activity longer than a break but below the legal minimum rest."""
    active_samples = filter_attributed(log).filter(measures.is_active())
    return (
        find_gaps(active_samples, ["username"], break_hours * clock.HOUR)
        .filter(F.col("pause_seconds") < rest_hours * clock.HOUR)
        .join(employees, "username")
        .select(
            "employee_id",
            F.col("pause_start").alias("rest_start"),
            F.col("pause_end").alias("rest_end"),
            F.col("pause_seconds").alias("rest_seconds"),
        )
    )


def missed_breaks(
    log: DataFrame,
    employees: DataFrame,
    max_work_hours: int = 6,
    break_minutes: int = 30,
) -> DataFrame:
    """Find periods in which an employee was active for over ``max_work_hours`` without a break.

    A break is a gap of more than ``break_minutes`` between consecutive active samples.
    """
    active_samples = filter_attributed(log).filter(measures.is_active())
    gap_seconds = break_minutes * clock.MINUTE
    return (
        _with_session_start(
            occupied_slots(active_samples, ["username"], gap_seconds), gap_seconds
        )
        .groupBy("username", F.col("session_start").alias("spell_start"))
        .agg(F.max("last_seen").alias("spell_end"))
        .withColumn("spell_seconds", clock.seconds_between("spell_start", "spell_end"))
        .filter(F.col("spell_seconds") > max_work_hours * clock.HOUR)
        .join(employees, "username")
        .select("employee_id", "spell_start", "spell_end", "spell_seconds")
    )


def compute_premium_minutes(
    log: DataFrame,
    employees: DataFrame,
    calendar: DataFrame,
    morning_hour: int = 6,
    evening_hour: int = 22,
) -> DataFrame:
    """Compute active minutes and minutes eligible for premium pay per employee and week.

    ``closed_day_minutes`` fall on days that the calendar lists as closed for the employee's site.
    ``night_minutes`` fall on other days, before ``morning_hour`` or from ``evening_hour`` onwards.
    """
    if not 0 <= morning_hour <= evening_hour <= 24:
        raise ValueError("the morning must come before the evening, both within a day")
    employee_days = (
        presence.daily_presence(log.filter(measures.is_active()))
        .join(employees, "username")
        .join(
            calendar.withColumnRenamed("calendar_day", "day"), ["site", "day"], "left"
        )
    )
    is_closed = F.col("is_working").eqNullSafe(False)
    total_slots = presence.slot_count()
    daytime_slots = presence.slot_count(morning_hour, evening_hour)

    def sum_minutes(slots: Column) -> Column:
        return zero_if_null(F.sum(slots)) * presence.SLOT_MINUTES

    return employee_days.groupBy(
        "employee_id", clock.week_start("day").alias("week_start")
    ).agg(
        sum_minutes(total_slots).alias("active_minutes"),
        sum_minutes(F.when(~is_closed, total_slots - daytime_slots)).alias(
            "night_minutes"
        ),
        sum_minutes(F.when(is_closed, total_slots)).alias("closed_day_minutes"),
    )


def compute_rolling_hours(user_days: DataFrame) -> DataFrame:
    """Compare hours in the trailing seven calendar days with the previous seven, per user-day."""
    user_window = Window.partitionBy("username").orderBy("date_number")
    this_week = user_window.rangeBetween(-6, 0)
    last_week = user_window.rangeBetween(-13, -7)
    return (
        user_days.withColumns(
            {"date_number": F.unix_date("day"), "seconds": measures.span_seconds()}
        )
        .select(
            "username",
            "day",
            (F.sum("seconds").over(this_week) / clock.HOUR).alias("week_hours"),
            F.count("*").over(this_week).alias("week_days"),
            (zero_if_null(F.sum("seconds").over(last_week)) / clock.HOUR).alias(
                "previous_week_hours"
            ),
        )
        .withColumn("change_ratio", F.try_divide("week_hours", "previous_week_hours"))
    )


def compute_flexitime_balance(
    user_days: DataFrame, daily_hours: float = 8, limit_hours: float = 20
) -> DataFrame:
    """Compute each user's running flexitime balance, clamped to +/- ``limit_hours``.

    A clamped balance is not a cumulative sum, so it needs a fold. Days are folded within each month
    to keep the arrays small on long histories. A whole month is equivalent to adding its net change
    and clamping to the closing balances reached from the minimum and maximum opening balances.
    Folding these monthly summaries gives each month's opening balance.
    """
    target = int(daily_hours * clock.HOUR)
    limit = int(limit_hours * clock.HOUR)

    def apply_deltas(deltas: Column, opening_balance: Column | int) -> Column:
        initial = F.lit(opening_balance).cast("long")
        return F.aggregate(
            deltas,
            initial,
            lambda balance, delta: clamp(balance + delta, -limit, limit),
        )

    deltas = F.col("entries.gain")
    month_summary = F.struct(
        "gain",
        apply_deltas(deltas, -limit).alias("lowest"),
        apply_deltas(deltas, limit).alias("highest"),
    )
    prior_months_window = (
        Window.partitionBy("username")
        .orderBy("month")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    opening_balance = F.aggregate(
        F.collect_list(month_summary).over(prior_months_window),
        F.lit(0).cast("long"),
        lambda balance, month: clamp(balance + month.gain, month.lowest, month.highest),
    )
    unclamped_balance = apply_deltas(
        F.slice(deltas, 1, F.col("pos")), F.col("opening")
    ) + F.col("entry.gain")
    return (
        user_days.repartition("username")
        .withColumn("gain", measures.span_seconds() - target)
        .groupBy("username", F.trunc("day", "month").alias("month"))
        .agg(
            F.sort_array(F.collect_list(F.struct("day", "gain"))).alias("entries"),
            F.sum("gain").alias("gain"),
        )
        .withColumn("opening", opening_balance)
        .select("*", F.posexplode("entries").alias("pos", "entry"))
        .withColumn("uncut", unclamped_balance)
        .select(
            "username",
            "entry.day",
            (F.col("entry.gain") + target).alias("span_seconds"),
            clamp(F.col("uncut"), -limit, limit).alias("balance_seconds"),
            (F.col("uncut") - clamp(F.col("uncut"), -limit, limit)).alias(
                "cut_seconds"
            ),
        )
    )
