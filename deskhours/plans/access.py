"""Queries for identity resolution and account misuse detection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from deskhours.analyses import accounts, mirroring
from deskhours.jobs import registers
from deskhours.plans import fragments as sql
from deskhours.sources import tables
from deskhours.workspace import new_folder_path

SHARED_LOGINS = ("frontdesk@corp.example",)


def linked_accounts(
    spark: SparkSession, data_dir: str, shared_logins: Sequence[str] = SHARED_LOGINS
) -> DataFrame:
    """Write the account-to-person mapping, resolving account links transitively."""
    log = tables.log(spark, data_dir)
    links = tables.account_links(spark, data_dir)
    return registers.write_person_mapping(
        log, links, shared_logins, new_folder_path(spark, "persons")
    )


LINKED_ACCOUNTS_SQL = f"""
WITH RECURSIVE links AS (
    SELECT unnest([username, other_username]) AS a, unnest([other_username, username]) AS b
    FROM account_links
), reach AS (
    SELECT username, username AS other
    FROM (SELECT username FROM activity_samples UNION SELECT a FROM links)
    WHERE username IS NOT NULL
    UNION
    SELECT username, b FROM reach JOIN links ON a = other
    WHERE a NOT IN {list(SHARED_LOGINS)} AND b NOT IN {list(SHARED_LOGINS)}
)
SELECT username, min(other) AS person, count(*) AS accounts FROM reach GROUP BY username
"""


def person_attendance(
    spark: SparkSession, data_dir: str, shared_logins: Sequence[str] = SHARED_LOGINS
) -> DataFrame:
    """Compute hours, lateness and leave per person, so switching accounts is not an absence."""
    log = tables.log(spark, data_dir)
    links = tables.account_links(spark, data_dir)
    return accounts.compute_attendance_by_person(log, links, shared_logins)


PERSON_ATTENDANCE_SQL = f"""
WITH pooled AS (
    SELECT person AS username, username AS login_name, datetime, keyboard, mouse
    FROM {sql.ATTRIBUTED_SAMPLES} JOIN ({LINKED_ACCOUNTS_SQL}) USING (username)
)
SELECT username AS person, logins_used, total_hours, late_count, leave_count
FROM {sql.user_metrics(sql.user_days("pooled"))}
JOIN (SELECT username, count(DISTINCT login_name) AS logins_used FROM pooled GROUP BY 1)
USING (username)
"""


def concurrent_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts active on several workstations at once, which suggests account sharing."""
    return accounts.find_concurrent_logins(tables.log(spark, data_dir))


CONCURRENT_LOGINS_SQL = f"""
SELECT username, day, count(*) AS shared_slots, max(machines) AS peak_workstations,
       first(slot ORDER BY machines DESC, slot) AS peak_slot
FROM (
    SELECT username, day, slot, count(DISTINCT workstation) AS machines
    FROM {sql.ATTRIBUTED_SAMPLES} WHERE active GROUP BY ALL
)
WHERE machines > 1 GROUP BY ALL
"""


def activity_outside_employment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days with activity by users who were not on the roster, not employed or on leave."""
    return accounts.find_activity_outside_employment(
        tables.log(spark, data_dir),
        tables.employees(spark, data_dir),
        tables.leave_requests(spark, data_dir),
    )


ACTIVITY_OUTSIDE_EMPLOYMENT_SQL = f"""
SELECT * FROM (
    SELECT username, day,
           CASE WHEN employee_id IS NULL THEN 'not_on_roster'
                WHEN day < hired_on THEN 'before_hire' WHEN day > left_on THEN 'after_leaving'
                WHEN EXISTS (
                    FROM leave_requests r WHERE r.username = d.username AND status = 'approved'
                     AND day BETWEEN first_day AND coalesce(last_day, day)
                ) THEN 'on_leave' END AS finding,
           samples AS active_samples, login AS first_active, logout AS last_active
    FROM {sql.spans(f"(FROM {sql.ATTRIBUTED_SAMPLES} WHERE active)")} d
    LEFT JOIN employees USING (username)
)
WHERE finding IS NOT NULL
"""


def leaver_login_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts reachable via shared workstations from an account used after termination."""
    return accounts.find_accounts_exposed_to_leavers(
        tables.log(spark, data_dir), tables.employees(spark, data_dir)
    )


LEAVER_LOGIN_EXPOSURE_SQL = """
WITH RECURSIVE uses AS (
    SELECT DISTINCT username, workstation FROM activity_samples WHERE username <> ''
), reached(username, hops, nearest_source) USING KEY (username) AS (
    SELECT DISTINCT username, 0, username FROM activity_samples JOIN employees USING (username)
    WHERE datetime::DATE > left_on AND username <> ''
    UNION ALL
    SELECT b.username, min(r.hops) + 1, min(r.nearest_source)
    FROM reached r JOIN uses a USING (username) JOIN uses b USING (workstation)
    WHERE b.username NOT IN (SELECT username FROM recurring.reached) GROUP BY b.username
)
FROM reached
"""


def mirrored_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find account pairs with near-identical input samples, which suggests replay scripts."""
    return mirroring.find_mirrored_pairs(tables.log(spark, data_dir))


MIRRORED_ACCOUNTS_SQL = f"""
WITH traces AS (
    SELECT *, count(*) OVER (PARTITION BY username) AS size
    FROM (SELECT DISTINCT username, datetime, keyboard, mouse FROM {sql.ATTRIBUTED_SAMPLES} WHERE active)
    QUALIFY size >= 50
)
SELECT a.username, b.username AS other_username, count(*) AS shared_samples,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM traces a JOIN traces b ON a.datetime = b.datetime AND a.username < b.username
 AND a.keyboard IS NOT DISTINCT FROM b.keyboard AND a.mouse IS NOT DISTINCT FROM b.mouse
GROUP BY a.username, b.username, a.size, b.size HAVING similarity >= 0.8
"""
