"""DuckDB SQL fragments shared by the queries' SQL definitions."""

from __future__ import annotations

ACTIVE = "coalesce(keyboard > 0 OR mouse > 0, false)"


def epoch_seconds(timestamp: str) -> str:
    return f"epoch(date_trunc('second', {timestamp}))::BIGINT"


def rounded_divide(numerator: str, denominator: str | int) -> str:
    """Build SQL for integer division, rounding half away from zero."""
    magnitude = (
        f"(2 * abs({numerator}) + {denominator}) // nullif(2 * {denominator}, 0)"
    )
    return f"(sign({numerator}) * ({magnitude}))"


def inactive_runs(log: str = "activity_samples") -> str:
    """Build SQL for all maximal runs of inactive samples.

    Each run includes the timestamps of its sixth sample and of the active sample that ends it.
    """
    return f"""(
        SELECT username, day, count(*) FILTER (NOT active) AS samples,
               min(datetime) FILTER (NOT active) AS run_start,
               max(datetime) FILTER (NOT active) AS run_end,
               (list(datetime ORDER BY datetime) FILTER (NOT active))[6] AS sixth,
               max(datetime) FILTER (active) AS resumed_at
        FROM (
            SELECT *, sum(active::INT) OVER (
                PARTITION BY username, day ORDER BY datetime, active ROWS UNBOUNDED PRECEDING
            ) - active::INT AS run
            FROM (SELECT username, datetime, datetime::DATE AS day, {ACTIVE} AS active FROM {log})
            WHERE datetime IS NOT NULL
        )
        GROUP BY username, day, run
    )"""


def spans(log: str = "activity_samples") -> str:
    """Build SQL for the first sample, last sample and lateness per user and day.

    Samples with a null timestamp are grouped under a null day.
    """
    return f"""(
        SELECT *, {epoch_seconds("logout")} - {epoch_seconds("login")} AS span_seconds,
               {epoch_seconds("login")} - {epoch_seconds("day::TIMESTAMP")} AS arrival_seconds,
               day + TIME '09:00:00' AS entry_time,
               coalesce(login > entry_time, false) AS is_late,
               CASE WHEN is_late THEN arrival_seconds - 9 * 3600 ELSE 0 END AS late_seconds
        FROM (
            SELECT username, datetime::DATE AS day, min(datetime) AS login,
                   max(datetime) AS logout, count(*) AS samples
            FROM {log} GROUP BY 1, 2
        )
    )"""


def user_days(log: str = "activity_samples", min_idle_run: int = 6) -> str:
    """Extend :func:`spans` with daily idle sample counts and idle time in hundredths of an hour."""
    return f"""(
        SELECT d.*, coalesce(r.idle, 0)::BIGINT AS idle_samples,
               {rounded_divide("idle_samples * 500", 60)} AS idle_hundredths
        FROM {spans(log)} d
        LEFT JOIN (
            SELECT username, day, sum(samples) AS idle
            FROM {inactive_runs(log)} WHERE samples >= {min_idle_run} GROUP BY ALL
        ) r ON d.username IS NOT DISTINCT FROM r.username AND d.day = r.day
    )"""


def user_metrics(days: str, period_days: int = 6, keys: str = "username") -> str:
    """Build SQL that aggregates :func:`user_days` into the per-user report metrics."""
    total_hundredths = rounded_divide("sum(span_seconds) * 100", 3600)
    avg_late = rounded_divide(
        "sum(late_seconds) * 100", "3600 * count(*) FILTER (is_late)"
    )
    return f"""(
        SELECT {keys}, sum(idle_hundredths) / 100 AS idle_hours, {total_hundredths} / 100 AS total_hours,
               {rounded_divide(f"{total_hundredths} - sum(idle_hundredths)", period_days)} / 100 AS average_hours,
               count(*) FILTER (is_late) AS late_count, {avg_late} / 100 AS average_late_hours,
               sum(late_seconds) / 3600 AS total_late_hours, count(day) AS attended_days,
               any_value(working_days) - count(day) AS leave_count
        FROM (SELECT *, count(DISTINCT day) OVER () AS working_days FROM {days})
        GROUP BY {keys}
    )"""


def sessions(samples: str, keys: str) -> str:
    """Build SQL that sessionizes each key's samples, splitting on gaps of over 30 minutes."""
    return f"""(
        SELECT {keys}, min(datetime) AS session_start, max(datetime) AS session_end,
               count(*) AS samples, count(*) FILTER (active) AS active_samples,
               count(DISTINCT workstation) AS workstations
        FROM (
            SELECT *, count(*) FILTER (begins) OVER (PARTITION BY {keys} ORDER BY datetime) AS n
            FROM (
                SELECT *, datetime - lag(datetime) OVER (PARTITION BY {keys} ORDER BY datetime)
                              > INTERVAL 30 MINUTE AS begins
                FROM {samples}
            )
        )
        GROUP BY {keys}, n
    )"""


def latest_versions(log: str = "activity_samples") -> str:
    """Build SQL for the latest received version and version count of each timestamped sample."""
    return f"""(
        SELECT username, workstation, datetime, keyboard, mouse, application, received_at,
               count(*) OVER (PARTITION BY username, workstation, datetime) AS versions
        FROM {log} WHERE datetime IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY username, workstation, datetime
            ORDER BY received_at DESC, keyboard DESC NULLS LAST, mouse DESC NULLS LAST,
                     application DESC NULLS LAST
        ) = 1
    )"""


def apply_corrections(
    log: str = "activity_samples", corrections: str = "sample_corrections"
) -> str:
    """Build SQL that applies each sample's latest correction (upsert or delete) to the log."""
    return f"""(
        SELECT datetime, username, workstation, keyboard, mouse, false AS corrected
        FROM {log} ANTI JOIN {corrections} USING (username, workstation, datetime)
        UNION ALL
        SELECT datetime, username, workstation, keyboard, mouse, true
        FROM {corrections}
        QUALIFY row_number() OVER (
            PARTITION BY username, workstation, datetime ORDER BY issued_at DESC, correction_id DESC
        ) = 1 AND NOT is_delete
    )"""


CORRECTED_LOG = apply_corrections()
SPANS = spans()
USER_DAYS = user_days()
USER_METRICS = user_metrics(USER_DAYS)
ATTRIBUTED_SPANS = (
    f"(SELECT * FROM {SPANS} WHERE username IS NOT NULL AND day IS NOT NULL)"
)

ATTRIBUTED_SAMPLES = f"""(
    SELECT *, datetime::DATE AS day, time_bucket(INTERVAL 5 MINUTE, datetime) AS slot,
           {ACTIVE} AS active
    FROM activity_samples WHERE username IS NOT NULL AND datetime IS NOT NULL
)"""

CSV_LINES = r"""(
    SELECT file_name, line_no, line_text,
           line_text = '' OR f[1] IS NOT DISTINCT FROM 'Datetime' AS is_skipped,
           len(f) = 44 AND regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)*')
               AS is_whole,
           CASE WHEN f[1] SIMILAR TO '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?'
                 AND f[1] NOT LIKE '0000%' THEN try_cast(f[1] AS TIMESTAMP) END AS datetime,
           f[2] AS workstation, f[41] AS username, f[44] AS application,
           n[1] AS cpu_pct, n[2] AS keyboard, n[3] AS mouse,
           (f[42] IS NULL) = (n[2] IS NULL) AND (f[43] IS NULL) = (n[3] IS NULL) AS is_readable
    FROM (
        SELECT *, [
            CASE WHEN y SIMILAR TO '-?\d+(\.\d+)?' THEN try_cast(y AS DOUBLE) END
            FOR y IN [f[18], f[42], f[43]]
        ] AS n
        FROM (
            SELECT *, [
                CASE WHEN x IN ('', '""') THEN NULL
                     WHEN x LIKE '"%"' THEN replace(x[2:-2], '""', '"') ELSE x END
                FOR x IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
            ] AS f
            FROM log_file_lines
        )
    )
)"""
CSV_SAMPLES = f"(SELECT * FROM {CSV_LINES} WHERE NOT is_skipped)"
VALID_CSV_SAMPLES = (
    f"(SELECT * FROM {CSV_LINES} WHERE is_whole AND datetime IS NOT NULL)"
)

EMPLOYEE_DAYS = """(
    SELECT e.employee_id, e.username, c.calendar_day AS day, c.is_working,
           coalesce(c.calendar_day >= hired_on, true) AND coalesce(c.calendar_day <= left_on, true)
               AS is_employed,
           EXISTS (
               FROM activity_samples s
               WHERE s.username = e.username AND s.datetime::DATE = c.calendar_day
           ) AS is_present,
           EXISTS (
               FROM leave_requests r
               WHERE r.username = e.username AND status = 'approved'
                 AND c.calendar_day BETWEEN first_day AND coalesce(last_day, c.calendar_day)
           ) AS on_leave,
           coalesce((
               SELECT [start_minute, length_minutes] FROM shift_assignments a
               WHERE a.username = e.username AND valid_from <= c.calendar_day
               ORDER BY valid_from DESC, assignment_id DESC LIMIT 1
           ), [540, 480]) AS shift
    FROM employees e JOIN work_calendar c USING (site)
)"""
SCHEDULED_DAYS = f"(SELECT * FROM {EMPLOYEE_DAYS} WHERE is_working AND is_employed)"
