"""Entry points that run the report jobs on a data directory and return their output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskhours.analyses import quality
from deskhours.jobs import history
from deskhours.jobs import reports as report_jobs
from deskhours.jobs.publishing import Publisher
from deskhours.operators import activity, idle, reports
from deskhours.plans import fragments as sql
from deskhours.plans import timesheets
from deskhours.plans.trial import trial_settings
from deskhours.rules import Rules
from deskhours.sources import report_files, tables
from deskhours.workspace import bounded_tasks, materialize, new_folder_path


def idle_hours_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the idle hours ranking to a database table, XML and JSON."""
    return report_jobs.publish_idle_hours(spark, trial_settings(spark, data_dir))


IDLE_HOURS_REPORT_SQL = timesheets.HIGHEST_IDLE_HOURS_SQL


def highest_average_hours_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the upstream idle report, then net average hours in descending order."""
    settings = trial_settings(spark, data_dir)
    report_jobs.publish_idle_hours(spark, settings)
    return report_jobs.publish_highest_average_hours(spark, settings)


HIGHEST_AVERAGE_HOURS_REPORT_SQL = timesheets.HIGHEST_AVERAGE_HOURS_SQL


def lowest_average_hours_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the upstream idle report, then net average hours in ascending order."""
    settings = trial_settings(spark, data_dir)
    report_jobs.publish_idle_hours(spark, settings)
    return report_jobs.publish_lowest_average_hours(spark, settings)


LOWEST_AVERAGE_HOURS_REPORT_SQL = timesheets.LOWEST_AVERAGE_HOURS_SQL


def all_reports_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all six reports in a resumable run with a single scan of the log."""
    return report_jobs.publish_all(spark, trial_settings(spark, data_dir))


ALL_REPORTS_RUN_SQL = f"""
SELECT username, idle_hours, total_hours, average_hours, late_count, average_late_hours, leave_count
FROM {sql.USER_METRICS}
"""


def publish_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the late-arrival ranking from the database log to all three sinks."""
    publisher = Publisher.from_settings(trial_settings(spark, data_dir))
    metrics = publisher.publish(
        timesheets.late_count(spark, data_dir), reports.LATE_ARRIVALS
    )
    return reports.LATE_ARRIVALS.ranked(metrics)


PUBLISH_REPORT_SQL = timesheets.MOST_LATE_ARRIVALS_SQL


def report_publish_and_verify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish total hours and return the rows read back from each of the three sinks."""
    return report_jobs.publish_and_verify_total_hours(
        spark, trial_settings(spark, data_dir)
    )


REPORT_PUBLISH_AND_VERIFY_SQL = f"""
SELECT unnest(['database', 'xml', 'json']) AS target, username, total_hours FROM {sql.USER_METRICS}
"""


def jdbc_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write total hours to the JDBC sink only and read them back."""
    settings = trial_settings(spark, data_dir)
    table = settings.require("reports.table_prefix") + "total_hours"
    settings.database().replace(timesheets.total_hours(spark, data_dir), table)
    return settings.database().read(spark, table)


JDBC_SINK_SQL = timesheets.TOTAL_HOURS_SQL


def xml_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write total hours to the XML sink only and read them back."""
    totals = timesheets.total_hours(spark, data_dir)
    path = new_folder_path(spark, "xml-report")
    report_files.write_xml(totals, path)
    return report_files.read_xml(spark, path, totals.schema)


XML_SINK_SQL = timesheets.TOTAL_HOURS_SQL


def json_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write total hours to the JSON Lines sink only and read them back."""
    totals = timesheets.total_hours(spark, data_dir)
    path = new_folder_path(spark, "json-report")
    report_files.write_json(totals, path)
    return report_files.read_json(spark, path, totals.schema)


JSON_SINK_SQL = timesheets.TOTAL_HOURS_SQL


def weekly_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a history table with the report metrics for each week.

    The average hours divisor assumes a one-week reporting period.
    """
    return history.backfill_weeks(
        tables.log(spark, data_dir), new_folder_path(spark, "weeks")
    ).read()


WEEKLY_REPORTS_SQL = f"""
WITH days AS (
    SELECT *, date_trunc('week', day)::DATE AS week_start FROM {sql.USER_DAYS} WHERE day IS NOT NULL
)
SELECT week_start, username, idle_hours, average_hours, late_count, average_late_hours,
       (SELECT count(DISTINCT day) FROM days WHERE days.week_start = f.week_start) - attended_days
           AS leave_count
FROM {sql.user_metrics("days", keys="week_start, username")} f
"""


def cleaned_log_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all report metrics from the cleaned log.

    Cleaning removes duplicates and samples from reset clocks, and applies corrections.
    """
    log = tables.log(spark, data_dir)
    cleaned_log = quality.cleaned_log(log, tables.corrections(spark, data_dir))
    with bounded_tasks(spark, log.count()):
        return reports.compute_all_metrics(
            materialize(idle.user_days(cleaned_log), "user-days")
        )


CLEANED_LOG_REPORTS_SQL = f"""
WITH believable AS (FROM activity_samples WHERE received_at <= datetime + INTERVAL 365 DAY),
removed AS (FROM activity_samples WHERE received_at > datetime + INTERVAL 365 DAY),
changes AS (FROM sample_corrections ANTI JOIN removed USING (username, workstation, datetime)),
latest AS {sql.latest_versions("believable")},
cleaned AS (
    SELECT datetime, username, keyboard, mouse FROM {sql.apply_corrections("latest", "changes")}
    UNION ALL
    SELECT datetime, username, keyboard, mouse FROM activity_samples WHERE datetime IS NULL
)
SELECT username, idle_hours, total_hours, average_hours, late_count, average_late_hours, leave_count
FROM {sql.user_metrics(sql.user_days("cleaned"))}
"""


def event_log_reports(
    spark: SparkSession,
    data_dir: str,
    time: str = "ts",
    user: str = "user_id",
    keyboard: str = "if(event_type = 'signup', value, 0)",
    mouse: str = "if(event_type = 'click', value, 0)",
    min_idle_run: int = 2,
    days: int = 30,
) -> DataFrame:
    """Compute hours metrics for a sparse external event log with a column mapping and custom rules.

    ``time``, ``user``, ``keyboard`` and ``mouse`` are event column names or SQL expressions.
    """
    source_exprs = {
        "datetime": time,
        "username": user,
        "keyboard": keyboard,
        "mouse": mouse,
    }
    column_mapping = {name: F.expr(expr) for name, expr in source_exprs.items()}
    rules = Rules(min_idle_run=min_idle_run, days=days)
    log = activity.filter_timestamped(
        activity.to_activity_log(tables.events(spark, data_dir), column_mapping)
    )
    return reports.compute_hours_metrics(idle.user_days(log, rules), rules)


EVENT_LOG_REPORTS_SQL = f"""
WITH mapped AS (
    SELECT ts AS datetime, user_id::VARCHAR AS username,
           CASE WHEN event_type = 'signup' AND NOT isnan(value) THEN value END AS keyboard,
           CASE WHEN event_type = 'click' AND NOT isnan(value) THEN value END AS mouse
    FROM events WHERE ts IS NOT NULL
)
SELECT username, idle_hours, total_hours, average_hours
FROM {sql.user_metrics(sql.user_days("mapped", min_idle_run=2), period_days=30)}
"""
