"""Look up a streaming job by its CLI name, configure it from settings and run it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from deskhours.jobs.inputs import staff_table
from deskhours.operators import roster
from deskhours.settings import Settings
from deskhours.sources import tables
from deskhours.streaming import feeds
from deskhours.streaming.attendance import (
    AttendanceBoard,
    CsvLatenessTracker,
    NoShowAlerts,
    SitePresence,
)
from deskhours.streaming.ingest import CorrectionMatching, SampleIngest
from deskhours.streaming.job import StreamJob
from deskhours.streaming.monitoring import (
    IdleAlerts,
    SilentWorkstations,
    WorkstationSessions,
)

STREAM_JOBS: dict[str, type[StreamJob]] = {
    "ingest": SampleIngest,
    "correction-matching": CorrectionMatching,
    "attendance-board": AttendanceBoard,
    "csv-lateness": CsvLatenessTracker,
    "no-shows": NoShowAlerts,
    "site-presence": SitePresence,
    "idle-alerts": IdleAlerts,
    "sessions": WorkstationSessions,
    "silent-workstations": SilentWorkstations,
}


def _create_job(
    spark: SparkSession, job_class: type[StreamJob], settings: Settings
) -> StreamJob:
    folder = settings.require("stream.path")
    if job_class in (AttendanceBoard, CsvLatenessTracker, IdleAlerts):
        return job_class(spark, folder, rules=settings.rules())
    if job_class is SitePresence:
        return SitePresence(
            spark, folder, staff_table(spark, settings, tables.employees)
        )
    if job_class is NoShowAlerts:
        employees_df = staff_table(spark, settings, tables.employees)
        calendar_df = staff_table(spark, settings, tables.calendar)
        return NoShowAlerts(spark, folder, roster.due_days(employees_df, calendar_df))
    return job_class(spark, folder)


def _create_input_streams(
    spark: SparkSession, job_class: type[StreamJob], settings: Settings
) -> list[DataFrame]:
    batch_bytes = settings.get("stream.batch_bytes", feeds.BATCH_BYTES, int)
    if job_class is CsvLatenessTracker:
        return [feeds.read_csv_lines(spark, settings.require("csv.path"), batch_bytes)]
    sample_stream = feeds.samples(
        spark, settings.require("stream.samples"), batch_bytes
    )
    if job_class is CorrectionMatching:
        return [
            sample_stream,
            feeds.corrections(
                spark, settings.require("stream.corrections"), batch_bytes
            ),
        ]
    return [sample_stream]


def run_stream(spark: SparkSession, job_name: str, settings: Settings) -> None:
    """Run a job at the ``stream.every`` interval or, if unset, process available data and stop."""
    job_class = STREAM_JOBS[job_name]
    job = _create_job(spark, job_class, settings)
    job.run(
        *_create_input_streams(spark, job_class, settings),
        every=settings.get("stream.every"),
    )
