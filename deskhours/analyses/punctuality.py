"""Punctuality analyses: grace periods, assigned shifts, late streaks, outliers and trends.

Most functions take ``logins``, the ``username, day, login`` rows for each user's first login of the
day. A per-user window is bounded by the number of calendar days, regardless of sample volume.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskhours.functions import clock, measures
from deskhours.functions.arithmetic import zero_if_null
from deskhours.operators import roster
from deskhours.operators.activity import filter_attributed
from deskhours.operators.timeline import running_count
from deskhours.rules import DEFAULT_RULES, Rules


def compare_grace_periods(
    logins: DataFrame,
    grace_minutes: Sequence[int] = (0, 5, 10, 15, 30, 60),
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Count late days and late users under each grace period, returning one row per period."""
    expected_arrival = measures.expected_arrival(rules)
    late_day_counts = (
        F.count_if(
            measures.is_late(
                clock.add_seconds(expected_arrival, minutes * clock.MINUTE)
            )
        )
        for minutes in grace_minutes
    )
    user_totals = logins.groupBy("username").agg(
        F.count("day").alias("days"), F.array(*late_day_counts).alias("late")
    )
    period_totals = (
        F.struct(
            F.lit(minutes).alias("grace_minutes"),
            zero_if_null(F.sum(F.col("late")[i])).alias("late_days"),
            F.count_if(F.col("late")[i] > 0).alias("late_users"),
            F.try_divide(F.sum(F.col("late")[i]), F.sum("days")).alias("late_share"),
        )
        for i, minutes in enumerate(grace_minutes)
    )
    return user_totals.agg(F.array(*period_totals).alias("totals")).select(
        F.inline("totals")
    )


def get_candidate_logins(
    log: DataFrame, assignments: DataFrame, early_hours: int
) -> DataFrame:
    """Return ``username, datetime`` for each user's first sample in each segment of a day.

    Segments start at midnight and at the start of each login window, ``early_hours`` before a shift.
    """
    minutes_per_day = clock.DAY // clock.MINUTE
    window_starts = {
        (start - early_hours * 60) % minutes_per_day
        for start in roster.collect_shift_start_minutes(assignments)
    }
    segment_ids = ",".join(
        map(
            str,
            accumulate(
                int(minute in window_starts) for minute in range(minutes_per_day)
            ),
        )
    )
    segment_id = F.get(
        F.expr(f"array({segment_ids})"), F.hour("datetime") * 60 + F.minute("datetime")
    )
    by_segment = filter_attributed(log).groupBy(
        "username", clock.day_of().alias("day"), segment_id.alias("part")
    )
    return by_segment.agg(F.min("datetime").alias("datetime")).select(
        "username", "datetime"
    )


def compute_lateness_by_shift(
    log: DataFrame,
    scheduled_days: DataFrame,
    assignments: DataFrame,
    early_hours: int = 4,
) -> DataFrame:
    """Compute lateness per scheduled day against the employee's shift, which may span midnight.

    The login is the first sample in the window from ``early_hours`` before the shift until its end.
    Each day is split at every window start, so only the first sample in each segment can be a
    login. This small candidate set is matched to shifts with an equi-join on username and date.
    """
    shift_start = clock.add_seconds(
        clock.midnight("day"), F.col("start_minute") * clock.MINUTE
    )
    shifts = roster.with_shift(scheduled_days, assignments).withColumn(
        "entry_time", shift_start
    )
    window_start = clock.add_seconds("entry_time", -early_hours * clock.HOUR)
    window_end = clock.add_seconds("entry_time", F.col("length_minutes") * clock.MINUTE)
    login_windows = shifts.select(
        "employee_id",
        "day",
        "entry_time",
        F.col("username").alias("due_username"),
        window_start.alias("opens"),
        window_end.alias("closes"),
        F.explode(
            F.sequence(clock.day_of(window_start), clock.day_of(window_end))
        ).alias("date"),
    )
    candidates = get_candidate_logins(log, assignments, early_hours)
    join_condition = (
        (F.col("username") == F.col("due_username"))
        & (clock.day_of() == F.col("date"))
        & (F.col("datetime") >= F.col("opens"))
        & (F.col("datetime") < F.col("closes"))
    )
    has_login = F.col("login").isNotNull()
    expected_arrival = F.col("entry_time")
    return (
        login_windows.join(candidates, join_condition, "left")
        .groupBy("employee_id", "day", "entry_time")
        .agg(F.min("datetime").alias("login"))
        .withColumns(
            {
                "is_late": F.when(has_login, measures.is_late(expected_arrival)),
                "late_seconds": F.when(
                    has_login, measures.late_seconds(expected_arrival)
                ),
            }
        )
    )


def late_streaks(
    logins: DataFrame, min_days: int = 3, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find streaks of consecutive late arrivals. Days without samples do not break a streak."""
    expected_arrival = measures.expected_arrival(rules)
    user_window = Window.partitionBy("username")
    is_late = measures.is_late(expected_arrival)
    return (
        logins.withColumns(
            {
                "streak": running_count(~is_late, user_window.orderBy("day")),
                "is_latest": F.lead("day").over(user_window.orderBy("day")).isNull(),
            }
        )
        .filter(is_late)
        .groupBy("username", "streak")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.count("*").alias("late_days"),
            F.sum(measures.late_seconds(expected_arrival)).alias("late_seconds"),
            F.bool_or("is_latest").alias("ongoing"),
        )
        .filter(F.col("late_days") >= min_days)
        .drop("streak")
    )


def unusual_arrivals(
    logins: DataFrame,
    min_days: int = 5,
    mad_multiplier: float = 5,
    min_seconds: int = 1800,
) -> DataFrame:
    """Find arrival time outliers using the median absolute deviation (MAD).

    An outlier deviates from the user's median by more than both ``mad_multiplier`` times the MAD
    and ``min_seconds``. The MAD is used because it is robust to the outliers themselves.
    """
    user_window = Window.partitionBy("username")
    deviation = F.abs(F.col("arrival_seconds") - F.col("median_seconds"))
    return (
        logins.select(
            "username", "day", clock.second_of_day("login").alias("arrival_seconds")
        )
        .withColumns(
            {
                "days": F.count("*").over(user_window),
                "median_seconds": F.percentile("arrival_seconds", 0.5).over(
                    user_window
                ),
            }
        )
        .filter(F.col("days") >= min_days)
        .withColumn("spread_seconds", F.percentile(deviation, 0.5).over(user_window))
        .filter(
            (deviation > mad_multiplier * F.col("spread_seconds"))
            & (deviation > min_seconds)
        )
        .drop("days")
    )


def arrival_trend(logins: DataFrame, min_days: int = 5) -> DataFrame:
    """Fit a least-squares linear regression of arrival time on date for each user.

    The sums use exact decimal arithmetic, so constant arrival times give a slope of exactly 0 and
    dates far from the epoch do not lose precision.
    """
    x = F.unix_date("day").cast("decimal(10,0)")
    y = clock.second_of_day("login").cast("decimal(5,0)")
    n = F.count("*").cast("decimal(10,0)")
    covariance = (n * F.sum(x * y) - F.sum(x) * F.sum(y)).cast("double")
    variance = (n * F.sum(x * x) - F.sum(x) * F.sum(x)).cast("double")
    slope = F.try_divide(covariance, variance)
    mean_arrival = F.sum(y).cast("double") / F.count("*")
    last_day_centered = (n * F.max(x) - F.sum(x)).cast("double") / F.count("*")
    return (
        logins.groupBy("username")
        .agg(
            F.count("*").alias("attended_days"),
            slope.alias("seconds_per_day"),
            mean_arrival.alias("mean_arrival_seconds"),
            (mean_arrival + slope * last_day_centered).alias("fitted_last_seconds"),
        )
        .filter(F.col("attended_days") >= min_days)
    )


def estimate_arrival_percentiles(
    logins: DataFrame, employees: DataFrame, accuracy: int = 1000
) -> DataFrame:
    """Estimate arrival time percentiles, in seconds after midnight, by site and weekday."""
    percentiles = (10, 50, 90)
    arrival_seconds = clock.second_of_day("login")
    quantiles = F.percentile_approx(
        arrival_seconds, [pct / 100 for pct in percentiles], accuracy
    )
    return (
        logins.join(employees.select("username", "site"), "username")
        .groupBy("site", clock.weekday("day").alias("day_of_week"))
        .agg(
            F.count("*").alias("arrivals"),
            *(
                quantiles[i].alias(f"p{pct}_seconds")
                for i, pct in enumerate(percentiles)
            ),
        )
    )
