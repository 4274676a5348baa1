"""Maintenance jobs for the stored log. Each is idempotent and safe to rerun after an interruption."""

from __future__ import annotations

import uuid
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskhours.functions import clock
from deskhours.operators import revisions
from deskhours.operators.activity import (
    require_columns,
    with_activity_flag,
    with_day,
    filter_date_range,
)
from deskhours.operators.revisions import SAMPLE_KEY
from deskhours.sources import folders
from deskhours.sources.day_table import DayPartitionedTable, collect_distinct_days
from deskhours.sources.stored_log import live_samples, store_log, stored_rows
from deskhours.workspace import bounded_tasks, materialize


def deduplicate_log(
    log: DataFrame, path: str, quarantine_path: str
) -> DayPartitionedTable:
    """Write deduplicated samples to ``path`` and quarantine rows with a null timestamp.

    The log is shuffled once: each aggregation task writes its own part of every day partition.
    """
    samples = revisions.deduplicate(log)
    log.filter(F.col("datetime").isNull()).write.parquet(quarantine_path, "overwrite")
    with bounded_tasks(log.sparkSession, log.count()):
        return store_log(samples, path)


def _ingestion_time(received_at: datetime | None) -> Column:
    """Return the ingestion timestamp, which later incremental loads use to detect new rows."""
    return (
        F.localtimestamp()
        if received_at is None
        else clock.timestamp_ntz_lit(received_at)
    )


def apply_corrections(
    stored_log: DayPartitionedTable,
    corrections: DataFrame,
    received_at: datetime | None = None,
) -> None:
    """Merge a batch of inserts, updates and deletes, rewriting only the affected partitions.

    Changed samples are stamped with ``received_at``, which defaults to the current time.
    """
    require_columns(
        stored_log.read().columns, [*SAMPLE_KEY, "correction"], "the stored log"
    )
    merge_fn = partial(
        revisions.merge_corrections, received_at=_ingestion_time(received_at)
    )
    stored_log.merge(
        revisions.corrections_as_rows(corrections), merge_fn, rebalance=False
    )


def backfill_from_files(
    stored_log: DayPartitionedTable,
    file_samples: DataFrame,
    received_at: datetime | None = None,
) -> DataFrame:
    """Append the file samples missing from the stored log, and return them.

    Existing rows are never rewritten. Samples are compared with the current log, so a rerun adds
    only those still missing. Deleted samples are not restored. New samples are stamped with
    ``received_at``, which defaults to the current time.
    """
    columns_to_keep = {
        *SAMPLE_KEY,
        "keyboard",
        "mouse",
        "application",
        "file_name",
        "line_no",
    }
    projected = file_samples.select(
        *(name for name in file_samples.columns if name in columns_to_keep)
    )
    with bounded_tasks(projected.sparkSession):
        incoming = materialize(with_day(projected), "file-samples")
    existing = stored_log.read(collect_distinct_days(incoming))
    with bounded_tasks(incoming.sparkSession, incoming.count() + existing.count()):
        missing = materialize(
            revisions.missing_samples(incoming, existing), "missing-samples"
        )
    new_rows = with_activity_flag(with_day(missing)).withColumn(
        "received_at", _ingestion_time(received_at)
    )
    stored_log.append(new_rows.to(existing.schema))
    return missing


def enforce_retention(
    spark: SparkSession,
    log_path: str,
    cutoff: datetime,
    output_dir: str,
    previous_hourly_path: str | None = None,
) -> DayPartitionedTable:
    """Roll up samples before ``cutoff`` into hourly summaries and copy all other rows unchanged.

    Summaries go to ``<output_dir>/hourly``, which is returned, and rows to ``<output_dir>/log``.
    The inputs are not modified, so an interruption loses no data and a rerun does not double-count.
    The old log can be dropped once readers have switched to the new directory. For the next cutoff,
    pass both outputs as the inputs, or to :func:`expire_in_place`, which avoids the copy.
    """
    has_expired = F.col("datetime") < clock.timestamp_ntz_lit(cutoff)
    folders.require_non_overlapping_paths(spark, log_path, output_dir)
    log = stored_rows(spark, log_path)
    summaries = revisions.hourly_summary(live_samples(log).filter(has_expired))
    if previous_hourly_path is not None:
        folders.require_non_overlapping_paths(spark, previous_hourly_path, output_dir)
        previous_summaries = DayPartitionedTable(spark, previous_hourly_path).read()
        summaries = revisions.add_hourly_summaries(previous_summaries, summaries)
    hourly = DayPartitionedTable(spark, f"{output_dir}/hourly")
    hourly.replace(summaries.withColumn("day", clock.day_of("hour_start")))
    retained = log.filter(F.col("datetime").isNull() | ~has_expired)
    DayPartitionedTable(spark, f"{output_dir}/log").replace(
        with_day(retained), rebalance=False
    )
    return hourly


def _drop_summarised_samples(
    log: DayPartitionedTable, hourly: DayPartitionedTable
) -> None:
    """Delete the log samples rolled up by the last expiry run, unless already deleted."""
    expiry = hourly.progress().get("expiry")
    if expiry and expiry != log.progress().get("expiry"):
        cutoff = datetime.fromisoformat(expiry["cutoff"])
        affected_days = collect_distinct_days(_filter_before_cutoff(log, cutoff))
        retained = log.read(affected_days).filter(
            F.col("datetime") >= clock.timestamp_ntz_lit(cutoff)
        )
        log.revise(
            retained, {"expiry": expiry}, covering=affected_days, rebalance=False
        )


def _filter_before_cutoff(log: DayPartitionedTable, cutoff: datetime) -> DataFrame:
    candidate_rows = filter_date_range(log.read(), None, cutoff.date())
    return candidate_rows.filter(F.col("datetime") < clock.timestamp_ntz_lit(cutoff))


def expire_in_place(
    log: DayPartitionedTable, hourly: DayPartitionedTable, cutoff: datetime
) -> None:
    """Roll up samples before ``cutoff`` into hourly summaries and delete them from the stored log.

    Only expired partitions are read and rewritten. The summaries are committed first, with an
    expiry marker; a run that finds the log behind that marker completes the pending deletion
    first. An interruption therefore loses no data, and a rerun does not double-count.
    """

    def with_summary_day(summaries: DataFrame) -> DataFrame:
        return summaries.withColumn("day", clock.day_of("hour_start"))

    folders.require_non_overlapping_paths(log.spark, log.path, hourly.path)
    _drop_summarised_samples(log, hourly)
    hourly.merge(
        with_summary_day(
            revisions.hourly_summary(live_samples(_filter_before_cutoff(log, cutoff)))
        ),
        lambda existing, incoming: with_summary_day(
            revisions.add_hourly_summaries(existing, incoming)
        ),
        {"expiry": {"cutoff": cutoff.isoformat(), "run": uuid.uuid4().hex}},
    )
    _drop_summarised_samples(log, hourly)
