"""Batch job entry points, registered by CLI name. Each takes a Spark session and settings."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from deskhours.jobs import history, imports, learning, registers, reports, upkeep
from deskhours.jobs.inputs import configured_log, configured_rows, staff_table
from deskhours.settings import Settings, names
from deskhours.sources import csv_log, folders, tables
from deskhours.sources.day_table import DayPartitionedTable


def _output_path(spark: SparkSession, settings: Settings, key: str) -> str:
    """Return the configured output path. Jobs overwrite it, so it must not overlap the stored log."""
    path = settings.require(key)
    if "log.path" in settings:
        folders.require_non_overlapping_paths(spark, path, settings.require("log.path"))
    return path


def _day_range(settings: Settings, section: str) -> list[date | None]:
    bound_keys = ("first_day", "last_day")
    return [
        settings.get(f"{section}.{key}", parse=date.fromisoformat) for key in bound_keys
    ]


def _run_time(settings: Settings) -> datetime | None:
    return settings.get("run.time", parse=datetime.fromisoformat)


def weekly_history(spark: SparkSession, settings: Settings) -> None:
    """Backfill the report history table for all weeks or a range of weeks."""
    history.backfill_weeks(
        configured_log(spark, settings),
        _output_path(spark, settings, "history.path"),
        settings.get("history.first_week", parse=date.fromisoformat),
        settings.get("history.last_week", parse=date.fromisoformat),
        settings.rules(),
    )


def daily_summary(spark: SparkSession, settings: Settings) -> None:
    """Incrementally update the user-day table with the samples received by a given time."""
    history.load_daily_summary(
        configured_rows(spark, settings),
        _output_path(spark, settings, "summary.path"),
        settings.require("summary.up_to", datetime.fromisoformat),
        settings.rules(),
        settings.get("summary.arrivals", parse=spark.read.parquet),
    )


def import_csv(spark: SparkSession, settings: Settings) -> None:
    """Load the CSV log into a typed table and quarantine invalid lines."""
    imports.import_csv_log(
        spark,
        *(settings.require(f"csv.{key}") for key in ("path", "table", "quarantine")),
    )


def deduplicate(spark: SparkSession, settings: Settings) -> None:
    """Write a deduplicated copy of the log."""
    path = _output_path(spark, settings, "deduplication.path")
    quarantine_path = _output_path(spark, settings, "deduplication.quarantine")
    folders.require_non_overlapping_paths(spark, path, quarantine_path)
    upkeep.deduplicate_log(configured_rows(spark, settings), path, quarantine_path)


def apply_corrections(spark: SparkSession, settings: Settings) -> None:
    """Merge a batch of corrections into the stored log."""
    corrections = spark.read.parquet(settings.require("corrections.path"))
    stored_log = DayPartitionedTable(spark, settings.require("log.path"))
    upkeep.apply_corrections(stored_log, corrections, _run_time(settings))


def backfill(spark: SparkSession, settings: Settings) -> None:
    """Backfill the stored log with samples that exist only in the CSV files."""
    stored_log = DayPartitionedTable(spark, settings.require("log.path"))
    lines = csv_log.read_lines(spark, settings.require("csv.path"))
    header = csv_log.first_header(lines)
    layout = csv_log.CsvLayout.from_header(header, imports.CSV_COLUMNS)
    csv_log.require_header(lines, header)
    file_samples = csv_log.intact_samples(lines, layout)
    upkeep.backfill_from_files(stored_log, file_samples, _run_time(settings))


def retention(spark: SparkSession, settings: Settings) -> None:
    """Write a copy of the log in which hourly summaries replace the expired samples."""
    upkeep.enforce_retention(
        spark,
        settings.require("log.path"),
        settings.require("retention.cutoff", datetime.fromisoformat),
        settings.require("retention.path"),
        settings.get("retention.earlier_hourly"),
    )


def expire(spark: SparkSession, settings: Settings) -> None:
    """Roll up expired samples into hourly summaries in place, rewriting only affected partitions."""
    upkeep.expire_in_place(
        DayPartitionedTable(spark, settings.require("log.path")),
        DayPartitionedTable(spark, settings.require("retention.hourly")),
        settings.require("retention.cutoff", datetime.fromisoformat),
    )


def person_mapping(spark: SparkSession, settings: Settings) -> None:
    """Write the login-to-person mapping table."""
    registers.write_person_mapping(
        configured_log(spark, settings),
        staff_table(spark, settings, tables.account_links),
        settings.get("persons.shared_logins", [], names),
        _output_path(spark, settings, "persons.path"),
    )


def workstation_history(spark: SparkSession, settings: Settings) -> None:
    """Write the history of each workstation's users with their validity periods."""
    path = _output_path(spark, settings, "holders.path")
    registers.write_holder_history(configured_log(spark, settings), path)


def attendance_register(spark: SparkSession, settings: Settings) -> None:
    """Write each employee's daily attendance status for all days or a date range."""
    registers.write_attendance_register(
        configured_log(spark, settings),
        staff_table(spark, settings, tables.employees),
        staff_table(spark, settings, tables.calendar),
        staff_table(spark, settings, tables.leave_requests),
        _output_path(spark, settings, "register.path"),
        *_day_range(settings, "register"),
    )


def user_sketches(spark: SparkSession, settings: Settings) -> None:
    """Write daily sketches for counting distinct users over any date range."""
    registers.write_user_sketches(
        configured_log(spark, settings),
        _output_path(spark, settings, "sketches.path"),
        *_day_range(settings, "sketches"),
    )


COMMANDS: dict[str, Callable[[SparkSession, Settings], DataFrame | None]] = {
    "idle-hours": reports.publish_idle_hours,
    "highest-average-hours": reports.publish_highest_average_hours,
    "lowest-average-hours": reports.publish_lowest_average_hours,
    "lateness-and-leave": reports.publish_lateness_and_leave,
    "all-reports": reports.publish_all,
    "total-hours": reports.publish_and_verify_total_hours,
    "weekly-history": weekly_history,
    "daily-summary": daily_summary,
    "import-database": imports.import_database_log,
    "import-csv": import_csv,
    "deduplicate": deduplicate,
    "apply-corrections": apply_corrections,
    "backfill": backfill,
    "retention": retention,
    "expire": expire,
    "person-mapping": person_mapping,
    "workstation-history": workstation_history,
    "attendance-register": attendance_register,
    "user-sketches": user_sketches,
    "simulated-input": learning.detect_simulated_input,
    "late-arrival-model": learning.predict_late_arrivals,
    "activity-states": learning.label_activity_states,
    "work-patterns": learning.find_work_patterns,
    "headcount-forecast": learning.forecast_headcount,
}
