"""Live monitoring: idle alerts, logon sessions and workstations that stop reporting.

Idle alerts and reporting gaps depend on row order within a key. A per-key stateful function would
send all rows of a hot key through one task. Instead, each micro-batch is unioned with the small
remaining state and processed by the same skew-resistant operators as the batch reports.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskhours.functions import clock, measures
from deskhours.operators import idle, timeline
from deskhours.operators.activity import with_day
from deskhours.operators.joins import join_null_safe
from deskhours.rules import DEFAULT_RULES, Rules
from deskhours.streaming import feeds
from deskhours.streaming.job import StreamOutput, StreamJob, get_max_received_time
from deskhours.streaming.stores import (
    BatchPartitionedTable,
    BatchStateTable,
    SnapshotTable,
)
from deskhours.workspace import cached


def _union_finalized_and_open(
    finalized_table: BatchPartitionedTable, open_table: SnapshotTable
) -> DataFrame:
    """Union finalized and open rows without duplicates, even after a stop between their writes."""
    return finalized_table.read(open_table.progress().get("batch", -1)).unionByName(
        open_table.read()
    )


class IdleAlerts(StreamJob):
    """Raises an alert when a user's inactive samples reach the idle threshold, and clears it.

    A sample may arrive up to ``max_delay_minutes`` late and still change an alert. Alerts stay in
    the ``open`` table until late data can no longer affect them, then move to ``settled``.
    """

    SAMPLE_COLUMNS = ("username", "datetime", "keyboard", "mouse", "received_at")
    _SCHEMA = (
        "username string, idle_since timestamp_ntz, alert_at timestamp_ntz, "
        "samples long, cleared_at timestamp_ntz"
    )
    _CARRIED = "username string, datetime timestamp_ntz, keyboard double, mouse double"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        max_delay_minutes: int = 60,
        rules: Rules = DEFAULT_RULES,
    ) -> None:
        super().__init__(spark, folder)
        self.max_delay = max_delay_minutes * clock.MINUTE
        self.rules = rules
        self.settled = BatchPartitionedTable(
            spark, f"{self.folder}/settled", self._SCHEMA
        )
        self.open = SnapshotTable(spark, f"{self.folder}/open", self._SCHEMA)
        self.carry = BatchStateTable(spark, f"{self.folder}/carry", self._CARRIED)

    def flows(self, stream_df: DataFrame) -> list[StreamOutput]:
        on_time_df = stream_df.filter(feeds.is_received_on_time(self.max_delay)).select(
            *self.SAMPLE_COLUMNS
        )
        return [StreamOutput("alerts", on_time_df, self._update)]

    def _update(self, batch_df: DataFrame, batch_id: int) -> None:
        max_received_at = get_max_received_time(batch_df)
        watermark_time = (
            max_received_at - timedelta(seconds=self.max_delay)
            if max_received_at
            else datetime.min
        )
        watermark = clock.timestamp_ntz_lit(watermark_time)
        samples_df = self.carry.received(batch_id).unionByName(
            batch_df.drop("received_at")
        )
        alerts_df = idle.idle_runs(samples_df, self.rules).select(
            "username",
            F.col("run_start").alias("idle_since"),
            F.col("confirmed_at").alias("alert_at"),
            "samples",
            F.col("resumed_at").alias("cleared_at"),
        )
        was_cleared = F.coalesce(F.col("cleared_at") < watermark, F.lit(False))
        is_finalized = was_cleared | (
            clock.day_of("idle_since") < clock.day_of(watermark)
        )
        with cached(alerts_df):
            self.settled.write(alerts_df.filter(is_finalized), batch_id)
            self.open.replace(alerts_df.filter(~is_finalized), batch=batch_id)
        self.carry.hand_on(self._unsettled(samples_df, watermark), batch_id)

    @staticmethod
    def _unsettled(samples_df: DataFrame, watermark: Column) -> DataFrame:
        """Return the samples to retain as state for the next batch.

        Evicts completed days and, for each user and open day, everything up to and including the
        last active sample before the watermark.
        """
        open_days_df = with_day(samples_df).filter(
            F.col("day") >= clock.day_of(watermark)
        )
        cutoffs_df = (
            open_days_df.filter(measures.is_active() & (F.col("datetime") < watermark))
            .groupBy("username", "day")
            .agg(F.max("datetime").alias("cut"))
        )
        return (
            join_null_safe(open_days_df, cutoffs_df, ["username", "day"], "left")
            .filter(F.col("cut").isNull() | (F.col("datetime") > F.col("cut")))
            .select(*samples_df.columns)
        )

    def result(self) -> DataFrame:
        return _union_finalized_and_open(self.settled, self.open)


class WorkstationSessions(StreamJob):
    """Groups samples into logon sessions per user and workstation using Spark's session windows.

    A session is written and evicted from state once no sample within the allowed lateness can
    extend it.
    """

    SAMPLE_COLUMNS = (
        "username",
        "workstation",
        "datetime",
        "keyboard",
        "mouse",
        "received_at",
    )
    _SCHEMA = (
        "username string, workstation string, session_start timestamp_ntz, "
        "session_end timestamp_ntz, samples long, active_samples long"
    )

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        gap_minutes: int = 30,
        max_delay_hours: int = 24,
    ) -> None:
        super().__init__(spark, folder)
        self.pause = f"{gap_minutes} minutes"
        self.max_delay = max_delay_hours * clock.HOUR
        self.sessions = BatchPartitionedTable(
            spark, f"{self.folder}/sessions", self._SCHEMA
        )

    def flows(self, stream_df: DataFrame) -> list[StreamOutput]:
        sessions_df = (
            feeds.filter_on_time_samples(
                stream_df.dropna(subset=["username", "workstation"]), self.max_delay
            )
            .groupBy(
                F.session_window("event_time", self.pause), "username", "workstation"
            )
            .agg(
                F.min("datetime").alias("session_start"),
                F.max("datetime").alias("session_end"),
                F.count("*").alias("samples"),
                F.sum(measures.is_active().cast("long")).alias("active_samples"),
            )
            .drop("session_window")
        )
        return [StreamOutput("sessions", sessions_df, self.sessions.write)]

    def result(self) -> DataFrame:
        """Return the closed sessions and the current state of the open ones."""
        last_batch_id = self._last_batch("sessions")
        if last_batch_id is None:
            return self.sessions.read(up_to_batch=-1)
        open_sessions_df = self._open_groups("sessions", last_batch_id).select(
            "key.username",
            "key.workstation",
            "value.min",
            "value.max",
            "value.count",
            "value.sum",
        )
        return self.sessions.read(last_batch_id).union(open_sessions_df)


class SilentWorkstations(StreamJob):
    """Reports when a workstation sends no data for over ``silence_minutes``, and when it resumes.

    Only each workstation's last-seen time carries over to the next batch. Ongoing gaps stay in the
    ``open`` table and move to ``settled`` when the workstation reports again.
    """

    SAMPLE_COLUMNS = ("workstation", "received_at")
    _SCHEMA = "workstation string, last_heard timestamp_ntz, heard_again timestamp_ntz"

    def __init__(
        self, spark: SparkSession, folder: str, silence_minutes: int = 30
    ) -> None:
        super().__init__(spark, folder)
        self.silence = silence_minutes * clock.MINUTE
        self.settled = BatchPartitionedTable(
            spark, f"{self.folder}/settled", self._SCHEMA
        )
        self.open = SnapshotTable(spark, f"{self.folder}/open", self._SCHEMA)
        self.carry = BatchStateTable(spark, f"{self.folder}/carry", self._SCHEMA)

    def flows(self, stream_df: DataFrame) -> list[StreamOutput]:
        return [
            StreamOutput(
                "silences", stream_df.select(*self.SAMPLE_COLUMNS), self._update
            )
        ]

    def _update(self, batch_df: DataFrame, batch_id: int) -> None:
        is_ongoing = F.col("heard_again").isNull()
        state_df = self.carry.received(batch_id).filter(is_ongoing)
        heartbeats_df = state_df.select(
            "workstation", F.col("last_heard").alias("received_at")
        ).union(batch_df)
        gaps_df = timeline.find_gaps(
            heartbeats_df, ["workstation"], self.silence, "received_at"
        ).select(
            "workstation",
            F.col("pause_start").alias("last_heard"),
            F.col("pause_end").alias("heard_again"),
        )
        gaps_df = self.carry.hand_on(gaps_df, batch_id)
        # Rows with a null workstation are not reported, but they still advance the stream time.
        max_received_at = gaps_df.agg(F.max("last_heard")).scalar()
        workstation_gaps_df = gaps_df.filter(F.col("workstation").isNotNull())
        timeout_at = clock.add_seconds("last_heard", self.silence)
        self.settled.write(
            workstation_gaps_df.filter(F.col("heard_again") > timeout_at), batch_id
        )
        self.open.replace(
            workstation_gaps_df.filter(is_ongoing & (max_received_at > timeout_at)),
            batch=batch_id,
        )

    def result(self) -> DataFrame:
        return _union_finalized_and_open(self.settled, self.open)
