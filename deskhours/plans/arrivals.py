"""Punctuality queries: grace periods, shift lateness, late streaks and arrival time statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from deskhours.analyses import punctuality
from deskhours.operators import roster
from deskhours.operators.activity import filter_attributed
from deskhours.operators.lateness import daily_first_login
from deskhours.plans import fragments as sql
from deskhours.sources import tables


def _load_daily_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_first_login(filter_attributed(tables.log(spark, data_dir)))


def grace_period_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count late days and late users for grace periods of up to an hour."""
    return punctuality.compare_grace_periods(
        daily_first_login(tables.log(spark, data_dir))
    )


GRACE_PERIOD_COMPARISON_SQL = f"""
WITH days AS (SELECT * FROM {sql.SPANS} WHERE day IS NOT NULL)
SELECT grace_minutes, count(day) AS late_days,
       count(DISTINCT [username]) FILTER (day IS NOT NULL) AS late_users,
       count(day) / nullif((SELECT count(*) FROM days), 0) AS late_share
FROM (SELECT unnest([0, 5, 10, 15, 30, 60]) AS grace_minutes)
LEFT JOIN days ON login > entry_time + to_minutes(grace_minutes)
GROUP BY grace_minutes
"""


def shift_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lateness relative to each employee's shift, including night shifts."""
    work_days = roster.due_days(
        tables.employees(spark, data_dir), tables.calendar(spark, data_dir)
    )
    return punctuality.compute_lateness_by_shift(
        tables.log(spark, data_dir),
        work_days,
        tables.shift_assignments(spark, data_dir),
    )


SHIFT_LATENESS_SQL = f"""
SELECT *, login > entry_time AS is_late,
       CASE WHEN is_late THEN {sql.epoch_seconds("login")} - {sql.epoch_seconds("entry_time")}
            WHEN NOT is_late THEN 0 END AS late_seconds
FROM (
    SELECT employee_id, day, entry_time, min(datetime) AS login
    FROM (SELECT *, day + to_minutes(shift[1]) AS entry_time FROM {sql.SCHEDULED_DAYS}) d
    LEFT JOIN activity_samples s ON s.username = d.username
     AND datetime >= entry_time - INTERVAL 4 HOUR AND datetime < entry_time + to_minutes(shift[2])
    GROUP BY ALL
)
"""


def late_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of three or more consecutive attended days with a late arrival."""
    return punctuality.late_streaks(_load_daily_logins(spark, data_dir))


LATE_STREAKS_SQL = f"""
SELECT username, min(day) AS first_day, max(day) AS last_day, count(*) AS late_days,
       sum(late_seconds)::BIGINT AS late_seconds, max(day) = max(latest) AS ongoing
FROM (
    SELECT *, max(day) OVER (PARTITION BY username) AS latest,
           row_number() OVER (PARTITION BY username ORDER BY day)
           - row_number() OVER (PARTITION BY username, is_late ORDER BY day) AS streak
    FROM {sql.ATTRIBUTED_SPANS}
)
WHERE is_late GROUP BY username, streak HAVING count(*) >= 3
"""


def unusual_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find early and late outliers relative to each user's median arrival time."""
    return punctuality.unusual_arrivals(_load_daily_logins(spark, data_dir))


UNUSUAL_ARRIVALS_SQL = f"""
SELECT *, median(abs(arrival_seconds - median_seconds)) OVER (PARTITION BY username)
              AS spread_seconds
FROM (
    SELECT username, day, arrival_seconds,
           median(arrival_seconds) OVER (PARTITION BY username) AS median_seconds
    FROM {sql.ATTRIBUTED_SPANS} QUALIFY count(*) OVER (PARTITION BY username) >= 5
)
QUALIFY abs(arrival_seconds - median_seconds) > greatest(5 * spread_seconds, 1800)
"""


def arrival_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend to each user's arrival times."""
    return punctuality.arrival_trend(_load_daily_logins(spark, data_dir))


ARRIVAL_TREND_SQL = f"""
SELECT username, count(*) AS attended_days, regr_slope(arrival_seconds, x) AS seconds_per_day,
       avg(arrival_seconds) AS mean_arrival_seconds,
       regr_intercept(arrival_seconds, x) AS fitted_last_seconds
FROM (SELECT *, day - max(day) OVER (PARTITION BY username) AS x FROM {sql.ATTRIBUTED_SPANS})
GROUP BY username HAVING count(*) >= 5
"""


def approx_arrival_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate arrival time percentiles by site and weekday."""
    employees = tables.employees(spark, data_dir)
    return punctuality.estimate_arrival_percentiles(
        _load_daily_logins(spark, data_dir), employees
    )
