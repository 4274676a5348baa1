"""Streaming attendance jobs: daily board, lateness from CSV files, no-shows and site presence.

The first three accept arbitrarily late samples, so no watermark could ever finalize a day.
They keep their state in the stored table instead: each batch is aggregated and merged into the
affected day partitions, so untouched partitions add no processing cost.
"""

from __future__ import annotations

from datetime import datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskhours.functions import clock, measures
from deskhours.operators import hours
from deskhours.operators.activity import filter_timestamped
from deskhours.rules import DEFAULT_RULES, Rules
from deskhours.sources import csv_log
from deskhours.sources.day_table import DayPartitionedTable, collect_distinct_days
from deskhours.streaming import feeds
from deskhours.streaming.job import StreamOutput, StreamJob, get_max_received_time
from deskhours.streaming.stores import (
    BatchPartitionedTable,
    SnapshotTable,
    read_or_empty,
)
from deskhours.workspace import scratch


class AttendanceBoard(StreamJob):
    """Maintains the login time, latest sample time, hours and lateness per user and day."""

    SAMPLE_COLUMNS = ("username", "datetime", "received_at")
    _SCHEMA = (
        "username string, day date, login timestamp_ntz, logout timestamp_ntz, "
        "span_hours double, samples long, is_late boolean"
    )

    def __init__(
        self, spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
    ) -> None:
        super().__init__(spark, folder)
        self.rules = rules
        self.board = DayPartitionedTable(spark, f"{self.folder}/board")

    def flows(self, sample_stream: DataFrame) -> list[StreamOutput]:
        return [
            StreamOutput(
                "board",
                filter_timestamped(sample_stream).select("username", "datetime"),
                self._upsert,
            )
        ]

    def _upsert(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > self.board.progress().get("batch", -1):
            updates_df = hours.daily_login_logout(
                batch_df, F.count("*").alias("samples")
            )
            self.board.merge(updates_df, self._combine, {"batch": batch_id})

    def _combine(self, existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        daily_df = (
            updates_df.unionByName(existing_df.select(*updates_df.columns))
            .groupBy("username", "day")
            .agg(
                F.min("login").alias("login"),
                F.max("logout").alias("logout"),
                F.sum("samples").alias("samples"),
            )
        )
        is_late = measures.is_late(measures.expected_arrival(self.rules))
        return hours.with_span_hours(daily_df).withColumn("is_late", is_late)

    def result(self) -> DataFrame:
        return read_or_empty(self.spark, self.board.path, self._SCHEMA)


class CsvLatenessTracker(StreamJob):
    """Maintains late-arrival and leave counts as CSV files arrive, in any order.

    Each batch reads the stored logins for the affected days only, and applies the resulting
    deltas to each user's totals.
    """

    _SCHEMA = "username string, attended_days long, late_count long, leave_count long"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rules: Rules = DEFAULT_RULES,
        layout: csv_log.CsvLayout = csv_log.AGENT_LAYOUT,
    ) -> None:
        super().__init__(spark, folder)
        self.rules, self.layout = rules, layout
        self.logins = DayPartitionedTable(spark, f"{self.folder}/logins")
        self.report = SnapshotTable(spark, f"{self.folder}/report", self._SCHEMA)

    def flows(self, csv_stream: DataFrame) -> list[StreamOutput]:
        return [StreamOutput("report", csv_stream, self._refresh)]

    def _refresh(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch(self.spark, "csv-batch") as materialize:
            updates_df = csv_log.first_logins(batch_df, self.layout, materialize)
            existing_df = (
                self.logins.read(collect_distinct_days(updates_df))
                if self.logins.exists()
                else updates_df.limit(0)
            )
            grouped = existing_df.unionByName(updates_df).groupBy("username", "day")
            merged_df = grouped.agg(F.min("login").alias("login"))
            # Update the report first: on a batch retry, the old logins may already be overwritten.
            if batch_id > self.report.progress().get("batch", -1):
                self._update_report(existing_df, merged_df, batch_id)
            self.logins.revise(merged_df)

    def _update_report(
        self, existing_df: DataFrame, merged_df: DataFrame, batch_id: int
    ) -> None:
        def compute_deltas(logins_df: DataFrame, sign: int) -> DataFrame:
            flags = F.col("day").isNotNull(), measures.is_late(
                measures.expected_arrival(self.rules)
            )
            return logins_df.select(
                "username", *(flag.cast("long") * sign for flag in flags)
            )

        new_dates = {*collect_distinct_days(merged_df)} - {
            *collect_distinct_days(existing_df),
            None,
        }
        working_days = self.report.progress().get("working_days", 0) + len(new_dates)
        totals_df = (
            self.report.read()
            .drop("leave_count")
            .union(compute_deltas(merged_df, 1))
            .union(compute_deltas(existing_df, -1))
            .groupBy("username")
            .agg(*(F.sum(name).alias(name) for name in ("attended_days", "late_count")))
            .withColumn("leave_count", working_days - F.col("attended_days"))
        )
        self.report.replace(totals_df, batch=batch_id, working_days=working_days)

    def result(self) -> DataFrame:
        return self.report.read()


class NoShowAlerts(StreamJob):
    """Raises and resolves alerts for scheduled employees with no sample received by the deadline.

    An alert's ``outcome`` is ``absent`` until a sample for that day arrives. It then becomes
    ``came_later``, or ``data_delayed`` if the sample was taken by the deadline.
    """

    SAMPLE_COLUMNS = ("username", "datetime", "received_at")
    _SCHEMA = "employee_id long, day date, login timestamp_ntz, outcome string"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        scheduled_days_df: DataFrame,
        deadline: time = time(10),
    ) -> None:
        super().__init__(spark, folder)
        self.due_days = scheduled_days_df
        self.deadline = deadline
        self.sightings = DayPartitionedTable(spark, f"{self.folder}/sightings")

    def flows(self, sample_stream: DataFrame) -> list[StreamOutput]:
        return [
            StreamOutput(
                "alerts", sample_stream.select(*self.SAMPLE_COLUMNS), self._settle
            )
        ]

    def _settle(self, batch_df: DataFrame, batch_id: int) -> None:
        max_received_at = get_max_received_time(batch_df)
        if max_received_at is None:
            return
        deadline = clock.at_time("day", self.deadline)
        past_deadline_df = self.due_days.filter(
            deadline < clock.timestamp_ntz_lit(max_received_at)
        )
        if prev_max_received_at := self.sightings.progress().get("received_up_to"):
            past_deadline_df = past_deadline_df.filter(
                deadline
                >= clock.timestamp_ntz_lit(datetime.fromisoformat(prev_max_received_at))
            )
        logins_df = hours.daily_login_logout(
            batch_df, F.min("received_at").alias("first_received")
        )
        updates_df = (
            logins_df.join(self.due_days, ["username", "day"])
            .select(
                "employee_id",
                "day",
                "login",
                "first_received",
                F.lit(False).alias("is_past"),
            )
            .unionByName(
                past_deadline_df.select(
                    "employee_id", "day", F.lit(True).alias("is_past")
                ),
                allowMissingColumns=True,
            )
        )
        progress = {"batch": batch_id, "received_up_to": max_received_at.isoformat()}
        self.sightings.merge(updates_df, self._combine, progress)

    def _combine(self, existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        deadline = clock.at_time("day", self.deadline)
        outcome = (
            F.when(~F.col("is_past") | (F.col("first_received") <= deadline), None)
            .when(F.col("login").isNull(), "absent")
            .when(F.col("login") > deadline, "came_later")
            .otherwise("data_delayed")
        )
        return (
            updates_df.unionByName(existing_df.select(*updates_df.columns))
            .groupBy("employee_id", "day")
            .agg(
                F.min("login").alias("login"),
                F.min("first_received").alias("first_received"),
                F.bool_or("is_past").alias("is_past"),
            )
            .withColumn("outcome", outcome)
        )

    def result(self) -> DataFrame:
        attendance_df = read_or_empty(self.spark, self.sightings.path, self._SCHEMA)
        return attendance_df.filter(F.col("outcome").isNotNull())


class SitePresence(StreamJob):
    """Computes exact counts of present and active employees per site over sliding windows.

    State holds one small entry per window and employee rather than a set per site, so a large
    site is spread across all tasks. A window is emitted and evicted once the watermark passes it.
    """

    SAMPLE_COLUMNS = ("username", "datetime", "keyboard", "mouse", "received_at")
    _SCHEMA = (
        "site string, period_start timestamp_ntz, samples long, "
        "present_employees long, active_employees long"
    )

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        employees: DataFrame,
        window_minutes: int = 30,
        slide_minutes: int = 10,
        max_delay_minutes: int = 60,
    ) -> None:
        super().__init__(spark, folder)
        self.employees = employees.select("username", "site")
        self.period = f"{window_minutes} minutes"
        self.step = f"{slide_minutes} minutes"
        self.max_delay = max_delay_minutes * clock.MINUTE
        self.periods = BatchPartitionedTable(
            spark, f"{self.folder}/periods", self._SCHEMA
        )
        self.overdue = BatchPartitionedTable(
            spark, f"{self.folder}/overdue", "rows long"
        )

    def flows(self, sample_stream: DataFrame) -> list[StreamOutput]:
        # Aggregate before joining the roster, reducing a high-volume user to one row per window.
        user_windows_df = (
            feeds.filter_on_time_samples(sample_stream, self.max_delay)
            .groupBy(F.window("event_time", self.period, self.step), "username")
            .agg(
                F.count("*").alias("samples"),
                F.max(measures.is_active()).alias("is_active"),
            )
        )
        late_df = (
            filter_timestamped(sample_stream)
            .filter(~feeds.is_received_on_time(self.max_delay))
            .select("received_at")
        )
        return [
            StreamOutput("periods", user_windows_df, self._store_periods),
            StreamOutput("overdue", late_df, self._count),
        ]

    def _store_periods(self, user_windows_df: DataFrame, batch_id: int) -> None:
        self.periods.write(self._by_site(user_windows_df), batch_id)

    def _count(self, late_df: DataFrame, batch_id: int) -> None:
        self.overdue.write(late_df.agg(F.count("*").alias("rows")), batch_id)

    def _by_site(self, user_windows_df: DataFrame) -> DataFrame:
        window_start = clock.from_epoch_seconds(F.unix_seconds("window.start"))
        # Spark estimates a batch's size from its input, not the state it emits. Without the hint, a
        # small or empty batch that finalizes many windows would broadcast all their rows.
        return (
            user_windows_df.join(self.employees.hint("shuffle_hash"), "username")
            .groupBy("site", window_start.alias("period_start"))
            .agg(
                F.sum("samples").alias("samples"),
                F.count("*").alias("present_employees"),
                F.count_if("is_active").alias("active_employees"),
            )
        )

    def too_late_rows(self) -> int:
        """Return the number of timestamped rows dropped so far for arriving too late."""
        return self.overdue.read().agg(F.sum("rows")).first()[0] or 0

    def result(self) -> DataFrame:
        """Return the finalized windows plus partial results for those still open."""
        last_batch_id = self._last_batch("periods")
        if last_batch_id is None:
            return self.periods.read(up_to_batch=-1)
        state_df = self._open_groups("periods", last_batch_id).select(
            "key.*", "value.*"
        )
        open_windows_df = state_df.toDF("window", "username", "samples", "is_active")
        return self.periods.read(last_batch_id).unionByName(
            self._by_site(open_windows_df)
        )
