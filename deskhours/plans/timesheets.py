"""Standalone queries for each step of the six standard reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from deskhours.operators import activity, hours, idle, lateness, leave, reports
from deskhours.plans import fragments as sql
from deskhours.sources import tables


def activity_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select, validate and cast the four log columns required by the reports."""
    return activity.to_activity_log(tables.log(spark, data_dir))


ACTIVITY_LOG_SQL = "SELECT datetime, username, keyboard, mouse FROM activity_samples"


def activity_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sample's timestamp, date and username."""
    return activity.with_day(activity_log(spark, data_dir)).select(
        "datetime", "day", "username"
    )


ACTIVITY_DAY_SQL = (
    "SELECT datetime, datetime::DATE AS day, username FROM activity_samples"
)


def activity_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each sample with 1 if it has keyboard or mouse input, otherwise 0."""
    flagged_samples = activity.with_activity_flag(activity_log(spark, data_dir))
    return flagged_samples.select("username", "datetime", "active")


ACTIVITY_FLAG_SQL = (
    f"SELECT username, datetime, {sql.ACTIVE}::INT AS active FROM activity_samples"
)


def daily_login_logout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last sample timestamps per user-day."""
    return hours.daily_login_logout(activity_log(spark, data_dir))


DAILY_LOGIN_LOGOUT_SQL = f"SELECT username, day, login, logout FROM {sql.SPANS}"


def daily_working_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the timesheet of login, logout and elapsed hours per user-day."""
    return hours.with_span_hours(daily_login_logout(spark, data_dir))


DAILY_WORKING_HOURS_SQL = f"""
SELECT username, day, login, logout, span_seconds / 3600 AS span_hours FROM {sql.SPANS}
"""


def daily_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unrounded hours from login to logout per user-day."""
    return daily_working_hours(spark, data_dir).select("username", "day", "span_hours")


DAILY_HOURS_SQL = (
    f"SELECT username, day, span_seconds / 3600 AS span_hours FROM {sql.SPANS}"
)


def total_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each user's hours across all days."""
    return hours.total_hours(daily_login_logout(spark, data_dir))


TOTAL_HOURS_SQL = f"SELECT username, total_hours FROM {sql.USER_METRICS}"


def daily_activity_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user-day's time-ordered activity flags as a string, for auditing idle time."""
    return idle.activity_sequences(activity_log(spark, data_dir))


DAILY_ACTIVITY_SEQUENCE_SQL = f"""
SELECT username, datetime::DATE AS day, string_agg(active, '' ORDER BY datetime, active) AS flags
FROM ({ACTIVITY_FLAG_SQL}) GROUP BY ALL
"""


def activity_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user-day's time-ordered activity flags as an array, for downstream processing."""
    return idle.activity_arrays(activity_log(spark, data_dir))


ACTIVITY_SEQUENCE_SQL = f"""
SELECT username, datetime::DATE AS day, list(active ORDER BY datetime, active) AS flags
FROM ({ACTIVITY_FLAG_SQL}) GROUP BY ALL
"""


def idle_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each user-day's samples in runs of six or more consecutive inactive samples."""
    return idle.user_days(activity_log(spark, data_dir)).select(
        "username", "day", "idle_samples"
    )


IDLE_SAMPLES_SQL = f"SELECT username, day, idle_samples FROM {sql.USER_DAYS}"


def daily_idle_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the idle sample count and equivalent idle hours per user-day."""
    return idle.with_idle_hours(idle_samples(spark, data_dir))


DAILY_IDLE_HOURS_SQL = f"""
SELECT username, day, idle_samples, idle_hundredths / 100 AS idle_hours FROM {sql.USER_DAYS}
"""


def idle_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each idle run counted in the idle report, with the time activity resumed."""
    return idle.idle_runs(activity_log(spark, data_dir)).drop("confirmed_at")


IDLE_RUNS_SQL = f"""
SELECT username, run_start, run_end, samples, resumed_at FROM {sql.inactive_runs()} WHERE samples >= 6
"""


def user_idle_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each user's idle hours across all days."""
    return idle.user_idle_hours(idle_samples(spark, data_dir))


USER_IDLE_HOURS_SQL = f"SELECT username, idle_hours FROM {sql.USER_METRICS}"


def highest_idle_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank users by idle hours in descending order."""
    return reports.IDLE_HOURS.ranked(user_idle_hours(spark, data_dir))


HIGHEST_IDLE_HOURS_SQL = f"{USER_IDLE_HOURS_SQL} ORDER BY idle_hours DESC"


def net_average_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average each user's hours, net of idle time, over the six-day period in a single pass."""
    metrics = reports.compute_hours_metrics(
        idle.user_days(activity_log(spark, data_dir))
    )
    return metrics.select("username", "average_hours")


NET_AVERAGE_HOURS_SQL = f"SELECT username, average_hours FROM {sql.USER_METRICS}"


def highest_average_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank users by net average hours in descending order."""
    return reports.HIGHEST_AVERAGE_HOURS.ranked(net_average_hours(spark, data_dir))


HIGHEST_AVERAGE_HOURS_SQL = (
    f"{NET_AVERAGE_HOURS_SQL} ORDER BY average_hours DESC NULLS LAST"
)


def lowest_average_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank users by net average hours in ascending order."""
    return reports.LOWEST_AVERAGE_HOURS.ranked(net_average_hours(spark, data_dir))


LOWEST_AVERAGE_HOURS_SQL = f"{NET_AVERAGE_HOURS_SQL} ORDER BY average_hours NULLS LAST"


def daily_first_login(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first sample timestamp per user-day."""
    return lateness.daily_first_login(activity_log(spark, data_dir))


DAILY_FIRST_LOGIN_SQL = f"SELECT username, day, login FROM {sql.SPANS}"


def scheduled_entry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scheduled and actual arrival times per user-day."""
    arrivals = lateness.with_entry_time(daily_first_login(spark, data_dir))
    return arrivals.select("username", "day", "entry_time", "login")


SCHEDULED_ENTRY_SQL = f"SELECT username, day, entry_time, login FROM {sql.SPANS}"


def daily_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scheduled and actual arrival times, late flag and hours late per user-day."""
    return lateness.with_lateness(scheduled_entry(spark, data_dir))


DAILY_LATENESS_SQL = f"""
SELECT username, day, entry_time, login, is_late, late_seconds / 3600 AS late_hours
FROM {sql.SPANS}
"""


def daily_late_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hours late per user-day, or 0 for early and on-time arrivals."""
    return daily_lateness(spark, data_dir).select("username", "day", "late_hours")


DAILY_LATE_HOURS_SQL = (
    f"SELECT username, day, late_seconds / 3600 AS late_hours FROM {sql.SPANS}"
)


def late_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count late days per user."""
    return reports.LATE_ARRIVALS.rows(
        lateness.user_lateness(scheduled_entry(spark, data_dir))
    )


LATE_COUNT_SQL = f"SELECT username, late_count FROM {sql.USER_METRICS}"


def most_late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank users by number of late days in descending order."""
    return reports.LATE_ARRIVALS.ranked(late_count(spark, data_dir))


MOST_LATE_ARRIVALS_SQL = f"{LATE_COUNT_SQL} ORDER BY late_count DESC"


def total_late_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's late-day count and total hours late, sorted by count descending."""
    metrics = lateness.user_lateness(scheduled_entry(spark, data_dir))
    return metrics.drop("average_late_hours").orderBy(*reports.LATE_ARRIVALS.order())


TOTAL_LATE_HOURS_SQL = f"""
SELECT username, late_count, total_late_hours FROM {sql.USER_METRICS} ORDER BY late_count DESC
"""


def average_late_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's average hours late per late day, or null if they were never late."""
    return reports.AVERAGE_LATENESS.rows(
        lateness.user_lateness(scheduled_entry(spark, data_dir))
    )


AVERAGE_LATE_HOURS_SQL = f"SELECT username, average_late_hours FROM {sql.USER_METRICS}"


def working_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct dates with at least one sample."""
    return leave.working_days(activity_day(spark, data_dir))


WORKING_DAYS_SQL = (
    "SELECT count(DISTINCT datetime::DATE) AS working_days FROM activity_samples"
)


def leave_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the working days on which each user has no samples."""
    return leave.leave_count(daily_first_login(spark, data_dir))


LEAVE_COUNT_SQL = f"SELECT username, leave_count FROM {sql.USER_METRICS}"
