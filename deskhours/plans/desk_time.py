"""Queries for user activity, idle time and workstation usage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from deskhours.analyses import activity, workstations
from deskhours.jobs import registers
from deskhours.operators import idle
from deskhours.plans import fragments as sql
from deskhours.sources import csv_log, tables
from deskhours.workspace import new_folder_path


def daily_top_idle_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten users by idle time for each day, including ties."""
    return activity.get_top_idle_users(idle.user_days(tables.log(spark, data_dir)))


DAILY_TOP_IDLE_USERS_SQL = f"""
SELECT day, username, idle_samples,
       rank() OVER (PARTITION BY day ORDER BY idle_samples DESC) AS place
FROM {sql.USER_DAYS} WHERE idle_samples > 0 QUALIFY place <= 10
"""


def idle_threshold_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's idle hours and rank for idle thresholds of 15, 30, 45 and 60 minutes."""
    return activity.compare_idle_thresholds(tables.log(spark, data_dir))


IDLE_THRESHOLD_COMPARISON_SQL = " UNION ALL ".join(f"""
    SELECT {min_idle_run} AS min_idle_run, username, idle_hours,
           rank() OVER (ORDER BY idle_hours DESC) AS place
    FROM {sql.user_metrics(sql.user_days(min_idle_run=min_idle_run))}
    """ for min_idle_run in (3, 6, 9, 12))


def elapsed_active_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute logged-on and active wall-clock seconds, without counting gaps or duplicates."""
    return activity.compute_elapsed_time(tables.log(spark, data_dir))


ELAPSED_ACTIVE_TIME_SQL = f"""
WITH covers AS (
    SELECT username, active, unnest([day, day + 1]) AS day, {sql.epoch_seconds("datetime")} AS taken
    FROM {sql.ATTRIBUTED_SAMPLES}
), clipped AS (
    SELECT username, day, unnest(if(active, [false, true], [false])) AS only_active,
           greatest(taken, epoch(day)::BIGINT) AS opens,
           least(taken + 300, epoch(day)::BIGINT + 86400) AS closes
    FROM covers
), disjoint AS (
    SELECT *, least(closes, lead(opens) OVER (
                  PARTITION BY username, day, only_active ORDER BY opens, closes
              )) - opens AS length
    FROM clipped WHERE closes > opens
)
SELECT username, day, sum(if(only_active, 0, length))::BIGINT AS covered_seconds,
       sum(if(only_active, length, 0))::BIGINT AS active_seconds
FROM disjoint GROUP BY ALL
"""


def daily_focus_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute focus time per user and day from runs of activity in a single application."""
    return activity.compute_focus_time(tables.log(spark, data_dir))


DAILY_FOCUS_TIME_SQL = f"""
WITH kept AS (
    SELECT username, workstation, day, datetime, min(application) AS application
    FROM {sql.ATTRIBUTED_SAMPLES}
    WHERE active AND workstation IS NOT NULL AND application IS NOT NULL GROUP BY ALL
), marked AS (
    SELECT *, lag(application) OVER w IS DISTINCT FROM application
              OR datetime - lag(datetime) OVER w >= INTERVAL 450 SECOND AS begins
    FROM kept WINDOW w AS (PARTITION BY username, workstation, day ORDER BY datetime)
), lengths AS (
    SELECT username, day, workstation, stretch, count(*) AS samples
    FROM (
        SELECT *, sum(begins::INT) OVER (
            PARTITION BY username, workstation, day ORDER BY datetime
        ) AS stretch FROM marked
    ) GROUP BY ALL
)
SELECT username, day, count(*) AS stretches, 5 * max(samples) AS longest_minutes,
       sum(if(samples >= 6, 5 * samples, 0))::BIGINT AS focus_minutes
FROM lengths GROUP BY ALL
"""


def activity_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate presence and activity by weekday and hour."""
    return activity.build_activity_heatmap(tables.log(spark, data_dir))


ACTIVITY_HEATMAP_SQL = f"""
SELECT day_of_week, hour_of_day, count(datetime) AS samples,
       count(*) FILTER ({sql.ACTIVE}) AS active_samples,
       count(DISTINCT [username]) FILTER (datetime IS NOT NULL) AS user_count,
       active_samples / nullif(samples, 0) AS active_share
FROM (SELECT (n // 24 + 1)::INT AS day_of_week, (n % 24)::INT AS hour_of_day FROM range(168) t(n))
LEFT JOIN activity_samples ON isodow(datetime) = day_of_week AND hour(datetime) = hour_of_day
GROUP BY 1, 2
"""


def application_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute active hours by department and application."""
    log = tables.log(spark, data_dir)
    employees = tables.employees(spark, data_dir)
    return activity.compute_application_hours(log, employees)


APPLICATION_USAGE_SQL = f"""
SELECT department,
       nullif(translate(trim(application, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                        'abcdefghijklmnopqrstuvwxyz'), '') AS application,
       count(*) * 5 / 60 AS active_hours, count(DISTINCT username) AS user_count,
       count(*) / sum(count(*)) OVER (PARTITION BY department) AS hours_share
FROM activity_samples LEFT JOIN employees USING (username)
WHERE {sql.ACTIVE} GROUP BY 1, 2
"""


def sampling_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each workstation's sampling gaps, which the hours reports count as time worked."""
    return workstations.find_sampling_gaps(tables.log(spark, data_dir))


SAMPLING_GAPS_SQL = f"""
SELECT *, {sql.epoch_seconds("gap_end")} - {sql.epoch_seconds("gap_start")} AS gap_seconds,
       (gap_seconds + 150) // 300 - 1 AS missed_samples
FROM (
    SELECT workstation, datetime AS gap_start, lead(datetime) OVER same_day AS gap_end
    FROM activity_samples WHERE workstation IS NOT NULL
    WINDOW same_day AS (PARTITION BY workstation, datetime::DATE ORDER BY datetime)
)
WHERE gap_seconds >= 450
"""


def workstation_user_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each workstation's user history as validity intervals for point-in-time lookups."""
    return registers.write_holder_history(
        tables.log(spark, data_dir), new_folder_path(spark, "holders")
    )


WORKSTATION_USER_HISTORY_SQL = f"""
WITH held AS (
    SELECT workstation, datetime, min(username) AS username
    FROM {sql.ATTRIBUTED_SAMPLES} WHERE workstation IS NOT NULL GROUP BY ALL
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY workstation ORDER BY datetime)
              - row_number() OVER (PARTITION BY workstation, username ORDER BY datetime) AS stretch
    FROM held
)
SELECT workstation, min(datetime) AS valid_from, username, max(datetime) AS last_seen,
       lead(min(datetime)) OVER (PARTITION BY workstation ORDER BY min(datetime)) AS valid_to
FROM numbered GROUP BY workstation, username, stretch
"""


def machine_load_without_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare CPU load with and without user input to tell unused workstations from busy ones."""
    file_samples = csv_log.intact_samples(tables.read_file_lines(spark, data_dir))
    return workstations.compute_idle_cpu_load(file_samples)


MACHINE_LOAD_WITHOUT_INPUT_SQL = f"""
SELECT workstation, count(*) AS samples, count(*) FILTER (NOT active) AS quiet_samples,
       count(*) FILTER (NOT active AND cpu_pct >= 25) AS busy_quiet_samples,
       avg(cpu_pct) FILTER (active) AS mean_cpu_input,
       avg(cpu_pct) FILTER (NOT active) AS mean_cpu_quiet
FROM (SELECT *, {sql.ACTIVE} AS active FROM {sql.VALID_CSV_SAMPLES})
WHERE workstation IS NOT NULL AND cpu_pct IS NOT NULL GROUP BY workstation
"""
