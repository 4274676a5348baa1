"""Queries that replay a data directory's log through the streaming jobs in the order received.

``batches`` is the minimum number of micro-batches. Larger logs use more, keeping the batch size
bounded. Results do not depend on how the log is batched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from deskhours.operators import roster
from deskhours.plans import fragments as sql
from deskhours.sources import tables
from deskhours.streaming.attendance import AttendanceBoard, NoShowAlerts, SitePresence
from deskhours.streaming.ingest import CorrectionMatching, SampleIngest
from deskhours.streaming.monitoring import (
    IdleAlerts,
    SilentWorkstations,
    WorkstationSessions,
)
from deskhours.streaming.replay import replay
from deskhours.workspace import new_folder_path


def stream_sample_ingest(
    spark: SparkSession, data_dir: str, batches: int = 3
) -> DataFrame:
    """Ingest and deduplicate samples, quarantining rows with no timestamp or over a day late."""
    job = SampleIngest(spark, new_folder_path(spark, "ingest"))
    return replay(job, tables.log(spark, data_dir), batches=batches)


STREAM_SAMPLE_INGEST_SQL = """
SELECT DISTINCT datetime, username, workstation, keyboard, mouse, application
FROM activity_samples WHERE received_at <= datetime + INTERVAL 24 HOUR
"""


def stream_daily_attendance(
    spark: SparkSession, data_dir: str, batches: int = 3
) -> DataFrame:
    """Track login time, latest sample, hours and lateness per user and day."""
    job = AttendanceBoard(spark, new_folder_path(spark, "board"))
    return replay(job, tables.log(spark, data_dir), batches=batches)


STREAM_DAILY_ATTENDANCE_SQL = f"""
SELECT username, day, login, logout, span_seconds / 3600 AS span_hours, samples, is_late
FROM {sql.SPANS} WHERE day IS NOT NULL
"""


def stream_idle_alerts(
    spark: SparkSession, data_dir: str, batches: int = 3
) -> DataFrame:
    """Raise an alert on a user's sixth consecutive inactive sample; clear it on new activity."""
    job = IdleAlerts(spark, new_folder_path(spark, "idle-alerts"))
    return replay(job, tables.log(spark, data_dir), batches=batches)


STREAM_IDLE_ALERTS_SQL = f"""
WITH timely AS (FROM activity_samples WHERE received_at <= datetime + INTERVAL 1 HOUR)
SELECT username, run_start AS idle_since, sixth AS alert_at, samples, resumed_at AS cleared_at
FROM {sql.inactive_runs("timely")} WHERE samples >= 6
"""


def stream_workstation_sessions(
    spark: SparkSession, data_dir: str, batches: int = 3
) -> DataFrame:
    """Sessionize samples by user and workstation, using a 30-minute session gap."""
    job = WorkstationSessions(spark, new_folder_path(spark, "sessions"))
    return replay(job, tables.log(spark, data_dir), batches=batches)


STREAM_WORKSTATION_SESSIONS_SQL = f"""
WITH timely AS (
    FROM {sql.ATTRIBUTED_SAMPLES}
    WHERE workstation IS NOT NULL AND received_at <= datetime + INTERVAL 24 HOUR
)
SELECT username, workstation, session_start, session_end, samples, active_samples
FROM {sql.sessions("timely", "username, workstation")}
"""


def stream_site_presence(
    spark: SparkSession, data_dir: str, batches: int = 3
) -> DataFrame:
    """Count present and active employees per site in 30-minute windows sliding every 10 minutes."""
    job = SitePresence(
        spark, new_folder_path(spark, "presence"), tables.employees(spark, data_dir)
    )
    return replay(job, tables.log(spark, data_dir), batches=batches)


STREAM_SITE_PRESENCE_SQL = f"""
SELECT site, time_bucket(INTERVAL 10 MINUTE, datetime) - to_minutes(back) AS period_start,
       count(*) AS samples, count(DISTINCT employee_id) AS present_employees,
       count(DISTINCT employee_id) FILTER (active) AS active_employees
FROM (SELECT *, unnest([0, 10, 20]) AS back FROM {sql.ATTRIBUTED_SAMPLES})
JOIN employees USING (username)
WHERE received_at <= datetime + INTERVAL 1 HOUR GROUP BY 1, 2
"""


def stream_no_shows(spark: SparkSession, data_dir: str, batches: int = 3) -> DataFrame:
    """Alert on scheduled employees with no sample received by 10:00 and track each outcome."""
    work_days = roster.due_days(
        tables.employees(spark, data_dir), tables.calendar(spark, data_dir)
    )
    job = NoShowAlerts(spark, new_folder_path(spark, "no-shows"), work_days)
    return replay(job, tables.log(spark, data_dir), batches=batches)


STREAM_NO_SHOWS_SQL = f"""
SELECT employee_id, day, login,
       CASE WHEN login IS NULL THEN 'absent' WHEN login > deadline THEN 'came_later'
            ELSE 'data_delayed' END AS outcome
FROM (SELECT *, day + TIME '10:00:00' AS deadline FROM {sql.SCHEDULED_DAYS})
LEFT JOIN (
    SELECT username, day, min(datetime) AS login, min(received_at) AS first_received
    FROM {sql.ATTRIBUTED_SAMPLES} GROUP BY ALL
) USING (username, day)
WHERE deadline < (SELECT max(received_at) FROM activity_samples)
  AND coalesce(first_received > deadline, true)
"""


def stream_silent_workstations(
    spark: SparkSession, data_dir: str, batches: int = 3
) -> DataFrame:
    """Detect when each workstation stops sending samples and when it resumes."""
    job = SilentWorkstations(spark, new_folder_path(spark, "silences"))
    return replay(job, tables.log(spark, data_dir), batches=batches)


STREAM_SILENT_WORKSTATIONS_SQL = """
SELECT workstation, received_at AS last_heard,
       lead(received_at) OVER (PARTITION BY workstation ORDER BY received_at) AS heard_again
FROM activity_samples WHERE workstation IS NOT NULL
QUALIFY coalesce(heard_again, (SELECT max(received_at) FROM activity_samples))
    > last_heard + INTERVAL 30 MINUTE
"""


def stream_correction_matching(
    spark: SparkSession, data_dir: str, batches: int = 3
) -> DataFrame:
    """Join the corrections change feed to samples, reporting matched and unmatched corrections."""
    job = CorrectionMatching(spark, new_folder_path(spark, "matches"))
    return replay(
        job, tables.log(spark, data_dir), tables.corrections(spark, data_dir), batches
    )


STREAM_CORRECTION_MATCHING_SQL = """
SELECT correction_id, is_delete, count(received_at) AS matched_samples,
       min(received_at) AS first_received
FROM (SELECT DISTINCT * FROM sample_corrections) c
LEFT JOIN activity_samples s
  ON s.username = c.username AND s.workstation = c.workstation AND s.datetime = c.datetime
 AND received_at BETWEEN issued_at - INTERVAL 72 HOUR AND issued_at + INTERVAL 72 HOUR
GROUP BY ALL
"""
