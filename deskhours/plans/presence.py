"""Attendance, absence and occupancy queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from deskhours.analyses import attendance
from deskhours.jobs import registers
from deskhours.operators import roster
from deskhours.operators.lateness import daily_first_login
from deskhours.plans import fragments as sql
from deskhours.sources import tables
from deskhours.workspace import new_folder_path


def working_days_headcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count present, late and absent users for each working day used by the leave report."""
    return attendance.compute_daily_headcount(
        daily_first_login(tables.log(spark, data_dir))
    )


WORKING_DAYS_HEADCOUNT_SQL = f"""
SELECT day, count(*) AS present_users, count(*) FILTER (is_late) AS late_users,
       (SELECT count(DISTINCT [username]) FROM activity_samples) - count(*) AS absent_users,
       count(*) OVER () AS working_days
FROM {sql.SPANS} WHERE day IS NOT NULL GROUP BY day
"""


def attendance_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each employee's attendance status, partitioned by day.

    The status distinguishes leave and non-working days from absence.
    """
    register = registers.write_attendance_register(
        tables.log(spark, data_dir),
        tables.employees(spark, data_dir),
        tables.calendar(spark, data_dir),
        tables.leave_requests(spark, data_dir),
        new_folder_path(spark, "register"),
    )
    return register.read()


ATTENDANCE_REGISTER_SQL = f"""
SELECT employee_id, day,
       CASE WHEN NOT is_employed THEN 'not_employed' WHEN is_present THEN 'present'
            WHEN NOT is_working THEN 'closed' WHEN on_leave THEN 'leave' ELSE 'absent'
       END AS attendance
FROM {sql.EMPLOYEE_DAYS}
"""


def absence_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each employee's streaks of unexplained absence.

    Non-working days and approved leave do not end a streak.
    """
    scheduled_days = roster.due_days(
        tables.employees(spark, data_dir), tables.calendar(spark, data_dir)
    )
    return attendance.absence_spells(
        tables.log(spark, data_dir),
        scheduled_days,
        tables.leave_requests(spark, data_dir),
    )


ABSENCE_SPELLS_SQL = f"""
SELECT employee_id, min(day) AS spell_start, max(day) AS spell_end, count(*) AS missed_days,
       returned_on
FROM (
    SELECT *, min(day) FILTER (is_present) OVER (PARTITION BY employee_id ORDER BY day DESC)
                  AS returned_on
    FROM {sql.SCHEDULED_DAYS} WHERE NOT on_leave
)
WHERE NOT is_present GROUP BY employee_id, returned_on
"""


def site_peak_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each site's daily headcount and peak five-minute slot for desk capacity planning."""
    return attendance.compute_peak_occupancy(
        tables.log(spark, data_dir), tables.employees(spark, data_dir)
    )


SITE_PEAK_OCCUPANCY_SQL = f"""
WITH seen AS (SELECT * FROM {sql.ATTRIBUTED_SAMPLES} JOIN employees USING (username))
SELECT site, day,
       (SELECT count(DISTINCT employee_id) FROM seen
        WHERE seen.site IS NOT DISTINCT FROM s.site AND seen.day = s.day) AS headcount,
       present AS peak_headcount, slot AS peak_slot
FROM (SELECT site, day, slot, count(DISTINCT employee_id) AS present FROM seen GROUP BY ALL) s
QUALIFY row_number() OVER (PARTITION BY site, day ORDER BY present DESC, slot) = 1
"""


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily sketches and estimate distinct users per date range from the sketches alone."""
    log = tables.log(spark, data_dir)
    path = new_folder_path(spark, "user-sketches")
    return attendance.estimate_users(registers.write_user_sketches(log, path).read())


def audit_day_sample(
    spark: SparkSession, data_dir: str, fraction: float = 0.02, seed: int = 0
) -> DataFrame:
    """Draw a seeded random sample of employee-days, stratified by department, for manual audits."""
    return attendance.sample_days_by_department(
        tables.log(spark, data_dir), tables.employees(spark, data_dir), fraction, seed
    )
