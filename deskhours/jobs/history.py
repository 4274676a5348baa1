"""Incrementally maintained tables: the weekly report history and the user-day summary."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskhours.functions import clock
from deskhours.operators import idle, reports
from deskhours.operators.activity import (
    to_activity_log,
    filter_timestamped,
    with_partition_day,
    filter_date_range,
)
from deskhours.operators.joins import join_null_safe
from deskhours.rules import DEFAULT_RULES, Rules
from deskhours.sources.day_table import (
    DayPartitionedTable,
    collect_distinct_days,
    is_in_days,
)
from deskhours.sources.stored_log import live_samples
from deskhours.workspace import materialize, scratch

_USER_DAY_KEYS = ["username", "day"]


def backfill_weeks(
    log: DataFrame,
    path: str,
    first_week: date | None = None,
    last_week: date | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DayPartitionedTable:
    """Write weekly reports to a history table partitioned by ``week_start``.

    A bound can be any date in its week; without bounds, all weeks are written. Stored weeks in the
    requested range are cleared if the log no longer has samples for them. If only ``last_week`` is
    given, only that week can be cleared. Earlier weeks without samples are preserved, so the
    history outlives the raw log's retention period.
    """
    if first_week and last_week and first_week > last_week:
        raise ValueError(
            f"the first week {first_week} is after the last week {last_week}"
        )
    start_date = first_week and first_week - timedelta(days=first_week.weekday())
    end_date = last_week and last_week + timedelta(days=6 - last_week.weekday())
    log = to_activity_log(filter_date_range(log, start_date, end_date))
    user_days = materialize(idle.user_days(filter_timestamped(log), rules), "user-days")
    history = DayPartitionedTable(log.sparkSession, path, day_column="week_start")
    overwrite_from = start_date or (end_date and end_date - timedelta(days=6))
    stored_weeks = (
        collect_distinct_days(history.read(), "week_start")
        if overwrite_from and history.exists()
        else []
    )
    weeks_to_overwrite = [
        week
        for week in stored_weeks
        if overwrite_from <= week <= (end_date or date.max)
    ]
    history.revise(
        reports.compute_weekly_metrics(user_days, rules), covering=weeks_to_overwrite
    )
    return history


def load_daily_summary(
    log: DataFrame,
    path: str,
    up_to: datetime,
    rules: Rules = DEFAULT_RULES,
    arrivals: DataFrame | None = None,
) -> DayPartitionedTable:
    """Incrementally update the user-day table with the samples received by ``up_to``.

    The batch contains rows received at or after the previous high-water mark. The bound is
    inclusive because the last load may have stopped between rows with the same timestamp. A
    late-arriving sample can extend, create or split an idle run, so each affected user-day is
    recomputed from its samples. Only changed partitions are rewritten, and they are committed with
    the high-water mark, so the load is idempotent and safe to interrupt.

    Args:
        log: the samples, including tombstones for deleted samples if it is a stored log.
        arrivals: a subset of the log containing at least the batch, such as the latest ingested
            rows. Each row marks its user-day as affected, and only those partitions of a stored
            log are read. If omitted, the whole log is scanned for the batch.
    """
    summary = DayPartitionedTable(log.sparkSession, path)
    watermark_iso = summary.progress().get("loaded_up_to")
    watermark = watermark_iso and datetime.fromisoformat(watermark_iso)
    up_to = max(up_to, watermark or up_to)
    received_samples = to_activity_log(
        with_partition_day(live_samples(log)), keep=["day", "received_at"]
    )
    is_received = F.col("received_at") <= clock.timestamp_ntz_lit(up_to)
    received_samples = filter_timestamped(received_samples).filter(is_received)
    progress = {"loaded_up_to": up_to.isoformat()}
    if not watermark:
        summary.revise(idle.user_days(received_samples, rules), progress)
        return summary

    if arrivals is None:
        arrivals = log.filter(
            F.col("received_at") >= clock.timestamp_ntz_lit(watermark)
        )
    batch = with_partition_day(filter_timestamped(arrivals)).filter(is_received)
    with scratch(log.sparkSession, "daily-summary") as materialize_temp:
        affected_keys = materialize_temp(
            batch.select(*_USER_DAY_KEYS).distinct(), "touched"
        )
        affected_days = collect_distinct_days(affected_keys)
        samples = join_null_safe(
            received_samples.filter(is_in_days("day", affected_days)),
            affected_keys,
            _USER_DAY_KEYS,
            "semi",
        )
        new_rows = materialize_temp(idle.user_days(samples, rules), "user-days")
        old_rows = join_null_safe(
            summary.read(affected_days), affected_keys, _USER_DAY_KEYS, "semi"
        )
        changed_days = collect_distinct_days(
            new_rows.unionByName(old_rows)
            .groupBy(*new_rows.columns)
            .count()
            .filter("count = 1")
        )
        unaffected_rows = join_null_safe(
            summary.read(changed_days), affected_keys, _USER_DAY_KEYS, "anti"
        )
        merged_rows = unaffected_rows.unionByName(
            new_rows.filter(is_in_days("day", changed_days))
        )
        summary.revise(merged_rows, progress, covering=changed_days)
    return summary
