"""Working time queries for payroll and compliance, with organisational rollups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from deskhours.analyses import organisation, working_time
from deskhours.operators import idle, roster
from deskhours.operators.activity import filter_attributed
from deskhours.operators.hours import daily_login_logout
from deskhours.plans import fragments as sql
from deskhours.sources import tables


def _load_user_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_login_logout(filter_attributed(tables.log(spark, data_dir)))


def work_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionise each user's samples by time gap, so night shifts are not split at midnight."""
    return working_time.sessions(tables.log(spark, data_dir))


WORK_SESSIONS_SQL = f"""
SELECT username, session_start, session_end, samples, active_samples, workstations
FROM {sql.sessions(sql.ATTRIBUTED_SAMPLES, "username")}
"""


def weekly_overtime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each employee's weekly overtime as logged minutes minus scheduled minutes."""
    return working_time.compute_overtime(
        tables.log(spark, data_dir),
        roster.due_days(
            tables.employees(spark, data_dir), tables.calendar(spark, data_dir)
        ),
        tables.shift_assignments(spark, data_dir),
        tables.leave_requests(spark, data_dir),
    )


WEEKLY_OVERTIME_SQL = f"""
SELECT employee_id, week_start, scheduled_minutes, coalesce(minutes, 0) AS logged_minutes,
       logged_minutes - scheduled_minutes AS overtime_minutes
FROM (
    SELECT employee_id, username, date_trunc('week', day)::DATE AS week_start,
           sum(if(on_leave, 0, shift[2]))::BIGINT AS scheduled_minutes
    FROM {sql.SCHEDULED_DAYS} GROUP BY ALL
) LEFT JOIN (
    SELECT username, date_trunc('week', day)::DATE AS week_start,
           5 * count(DISTINCT slot) AS minutes
    FROM {sql.ATTRIBUTED_SAMPLES} GROUP BY 1, 2
) USING (username, week_start)
"""


def short_rest_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rest periods of under 11 hours between an employee's consecutive work periods."""
    return working_time.find_short_rest_periods(
        tables.log(spark, data_dir), tables.employees(spark, data_dir)
    )


SHORT_REST_PERIODS_SQL = f"""
SELECT *, {sql.epoch_seconds("rest_end")} - {sql.epoch_seconds("rest_start")} AS rest_seconds
FROM (
    SELECT employee_id, datetime AS rest_start,
           lead(datetime) OVER (PARTITION BY employee_id ORDER BY datetime) AS rest_end
    FROM {sql.ATTRIBUTED_SAMPLES} JOIN employees USING (username) WHERE active
)
WHERE rest_seconds >= 4 * 3600 AND rest_seconds < 11 * 3600
"""


def missed_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which an employee worked over six hours without a 30-minute break."""
    log = tables.log(spark, data_dir)
    employees = tables.employees(spark, data_dir)
    return working_time.missed_breaks(log, employees)


MISSED_BREAKS_SQL = f"""
WITH at_work AS (FROM {sql.ATTRIBUTED_SAMPLES} WHERE active)
SELECT employee_id, session_start AS spell_start, session_end AS spell_end,
       {sql.epoch_seconds("session_end")} - {sql.epoch_seconds("session_start")} AS spell_seconds
FROM {sql.sessions("at_work", "username")} JOIN employees USING (username)
WHERE spell_seconds > 6 * 3600
"""


def unsocial_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each employee's weekly night and non-working-day active minutes for premium pay."""
    log = tables.log(spark, data_dir)
    employees = tables.employees(spark, data_dir)
    return working_time.compute_premium_minutes(
        log, employees, tables.calendar(spark, data_dir)
    )


UNSOCIAL_HOURS_SQL = f"""
SELECT employee_id, date_trunc('week', day)::DATE AS week_start, 5 * count(*) AS active_minutes,
       5 * count(*) FILTER (is_working IS NOT false AND hour(slot) NOT BETWEEN 6 AND 21)
           AS night_minutes,
       5 * count(*) FILTER (is_working IS false) AS closed_day_minutes
FROM (SELECT DISTINCT username, day, slot FROM {sql.ATTRIBUTED_SAMPLES} WHERE active)
JOIN employees e USING (username)
LEFT JOIN work_calendar c ON c.site = e.site AND calendar_day = day
GROUP BY 1, 2
"""


def rolling_weekly_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's rolling seven-day hours and the ratio to the previous seven days."""
    return working_time.compute_rolling_hours(_load_user_days(spark, data_dir))


ROLLING_WEEKLY_HOURS_SQL = f"""
WITH days AS {sql.ATTRIBUTED_SPANS}
SELECT d.username, d.day, sum(if(d.day - e.day < 7, e.span_seconds, 0)) / 3600 AS week_hours,
       count(*) FILTER (d.day - e.day < 7) AS week_days,
       sum(if(d.day - e.day < 7, 0, e.span_seconds)) / 3600 AS previous_week_hours,
       week_hours / nullif(previous_week_hours, 0) AS change_ratio
FROM days d JOIN days e ON d.username = e.username AND d.day - e.day BETWEEN 0 AND 13
GROUP BY 1, 2
"""


def flexitime_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's running flexitime balance, clamped each day to +/-20 hours."""
    return working_time.compute_flexitime_balance(_load_user_days(spark, data_dir))


FLEXITIME_BALANCE_SQL = f"""
WITH RECURSIVE days AS (
    SELECT *, row_number() OVER (PARTITION BY username ORDER BY day) AS n FROM {sql.ATTRIBUTED_SPANS}
), carried AS (
    SELECT username, day, span_seconds, n, span_seconds - 28800 AS uncut FROM days WHERE n = 1
    UNION ALL
    SELECT d.username, d.day, d.span_seconds, d.n,
           greatest(-72000, least(72000, uncut)) + d.span_seconds - 28800
    FROM carried c JOIN days d ON d.username = c.username AND d.n = c.n + 1
)
SELECT username, day, span_seconds, greatest(-72000, least(72000, uncut)) AS balance_seconds,
       uncut - balance_seconds AS cut_seconds
FROM carried
"""


def organisation_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up hours, idle time and lateness by team, department and site, with a grand total."""
    user_days = idle.user_days(filter_attributed(tables.log(spark, data_dir)))
    return organisation.roll_up_by_org_level(
        user_days, tables.employees(spark, data_dir)
    )


ORGANISATION_ROLLUP_SQL = f"""
SELECT (3 - bit_count(grouping(site, department, team)))::INT AS depth, site, department, team,
       count(DISTINCT employee_id) AS headcount, count(day) AS attended_days,
       count(*) FILTER (is_late) AS late_days, coalesce(sum(span_seconds), 0) / 3600 AS span_hours,
       coalesce(sum(idle_samples), 0)::BIGINT AS idle_samples
FROM employees LEFT JOIN {sql.USER_DAYS} USING (username)
GROUP BY ROLLUP (site, department, team) HAVING count(*) > 0
"""


def department_peer_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank employees by working time within each department."""
    employees = tables.employees(spark, data_dir)
    return organisation.rank_among_peers(_load_user_days(spark, data_dir), employees)


DEPARTMENT_PEER_RANKING_SQL = f"""
SELECT *, rank() OVER (PARTITION BY department ORDER BY span_seconds DESC) AS place,
       (rank() OVER (PARTITION BY department ORDER BY span_seconds) - 1)
           / count(*) OVER (PARTITION BY department) AS share_below,
       median(span_seconds) OVER (PARTITION BY department) AS peer_median_seconds
FROM (
    SELECT employee_id, department, sum(span_seconds)::BIGINT AS span_seconds
    FROM {sql.ATTRIBUTED_SPANS} JOIN employees USING (username) GROUP BY 1, 2
)
"""


def manager_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate attendance and lateness over each manager's direct and indirect reports."""
    employees = tables.employees(spark, data_dir)
    return organisation.aggregate_by_manager(
        _load_user_days(spark, data_dir), employees
    )


MANAGER_ROLLUP_SQL = f"""
WITH RECURSIVE line AS (
    SELECT e.employee_id AS report, m.employee_id AS manager
    FROM employees e JOIN employees m ON m.employee_id = e.manager_id
), above AS (
    FROM line
    UNION
    SELECT a.report, l.manager FROM above a JOIN line l ON l.report = a.manager
), own AS (
    SELECT employee_id AS report, manager_id, count(day) AS days, count(*) FILTER (is_late) AS late
    FROM employees LEFT JOIN {sql.ATTRIBUTED_SPANS} USING (username) GROUP BY 1, 2
)
SELECT employee_id,
       (SELECT CASE WHEN bool_or(b.manager IN (SELECT report FROM above WHERE report = manager))
                    THEN NULL ELSE count(*) END
        FROM above b WHERE b.report = employee_id)::INT AS depth,
       count(*) FILTER (own.manager_id = employee_id) AS direct_reports,
       count(own.report) AS all_reports, coalesce(sum(days), 0)::BIGINT AS attended_days,
       coalesce(sum(late), 0)::BIGINT AS late_days
FROM employees
LEFT JOIN above a ON a.manager = employee_id AND a.report <> employee_id
LEFT JOIN own ON own.report = a.report
GROUP BY employee_id
"""


def team_time_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each employee's time overlap with teammates, to find those who mostly work alone."""
    log = tables.log(spark, data_dir)
    employees = tables.employees(spark, data_dir)
    return organisation.compute_team_overlap(log, employees)


TEAM_TIME_TOGETHER_SQL = f"""
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY team) - 1 AS teammates
    FROM employees WHERE team IS NOT NULL
), present AS (
    SELECT employee_id, count(*) OVER (PARTITION BY team, slot) - 1 AS company
    FROM (SELECT DISTINCT username, slot FROM {sql.ATTRIBUTED_SAMPLES}) JOIN members USING (username)
)
SELECT employee_id, team, teammates, 5 * count(company) AS present_minutes,
       5 * count(*) FILTER (company = 0) AS alone_minutes,
       5 * coalesce(sum(company), 0) / nullif(teammates, 0) AS mean_overlap_minutes
FROM members LEFT JOIN present USING (employee_id) GROUP BY 1, 2, 3
"""
