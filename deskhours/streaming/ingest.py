"""Streaming ingestion: deduplicate samples and match corrections to the samples they affect."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskhours.functions import clock
from deskhours.operators.activity import with_day
from deskhours.operators.joins import split_join_candidates
from deskhours.operators.revisions import SAMPLE_KEY
from deskhours.sources.day_table import (
    DayPartitionedTable,
    collect_distinct_days,
    is_in_days,
)
from deskhours.sources.tables import SAMPLE_SCHEMA
from deskhours.streaming import feeds
from deskhours.streaming.job import StreamOutput, StreamJob, get_max_received_time
from deskhours.streaming.stores import (
    BatchPartitionedTable,
    BatchStateTable,
    read_or_empty,
)
from deskhours.workspace import cached


class SampleIngest(StreamJob):
    """Writes deduplicated samples by day, and quarantines rows that are late or lack a timestamp.

    State is keyed by username, workstation and clock hour, so the key is shuffled and stored once
    for all samples in that hour. No duplicate is accepted more than ``max_delay_hours`` after the
    sample was taken, so each hour's state is evicted that long after the hour ends.
    """

    _COLUMNS = (
        "datetime",
        "username",
        "workstation",
        "keyboard",
        "mouse",
        "application",
    )
    _SCHEMA = (
        "datetime timestamp_ntz, username string, workstation string, keyboard double, "
        "mouse double, application string, day date"
    )

    def __init__(
        self, spark: SparkSession, folder: str, max_delay_hours: int = 24
    ) -> None:
        super().__init__(spark, folder)
        self.max_delay = max_delay_hours * clock.HOUR
        self.samples = BatchPartitionedTable(
            spark, f"{self.folder}/samples", self._SCHEMA, ["day"]
        )
        self.quarantine = BatchPartitionedTable(
            spark, f"{self.folder}/quarantine", f"{SAMPLE_SCHEMA}, reason string"
        )

    def flows(self, sample_stream: DataFrame) -> list[StreamOutput]:
        deduplicated_df = self._first_copies(
            feeds.filter_on_time_samples(sample_stream, self.max_delay)
        )
        reason = F.when(F.col("datetime").isNull(), "undated").otherwise("too_late")
        rejected_df = sample_stream.filter(
            ~feeds.is_received_on_time(self.max_delay)
        ).withColumn("reason", reason)
        return [
            StreamOutput(
                "samples", with_day(deduplicated_df), self.samples.write, "update"
            ),
            StreamOutput("quarantine", rejected_df, self.quarantine.write),
        ]

    def _first_copies(self, on_time_df: DataFrame) -> DataFrame:
        # Unlike dropDuplicates, an aggregation collapses bursts of duplicates before the shuffle.
        # The current timestamp is fixed per batch, so it identifies the batch a sample arrived in.
        batch_time = F.current_timestamp()
        seen = F.col("seen")
        sample = F.struct("datetime", "keyboard", "mouse", "application").alias(
            "sample"
        )
        occurrences = F.transform(
            F.collect_set(F.struct(sample, "batch_time")),
            lambda x: F.struct(
                x.sample.alias("sample"), (x.batch_time == batch_time).alias("new")
            ),
        )

        def is_new_sample(occurrence: Column, index: Column) -> Column:
            """Check if a sample is new in this batch. Duplicates sort right after earlier ones."""
            return occurrence.new & ~occurrence.sample.eqNullSafe(
                F.get(seen, index - 1).sample
            )

        return (
            on_time_df.withColumn("batch_time", batch_time)
            .groupBy("username", "workstation", F.window("event_time", "1 hour"))
            .agg(F.sort_array(occurrences).alias("seen"))
            .select(
                "username",
                "workstation",
                F.explode(F.filter(seen, is_new_sample)).alias("first"),
            )
            .select("username", "workstation", "first.sample.*")
            .select(*self._COLUMNS)
        )

    def result(self) -> DataFrame:
        return self.samples.read().select(*self._COLUMNS)


class CorrectionMatching(StreamJob):
    """Counts each correction's matching samples received within ``window_hours`` of its issue time.

    A stream-stream join would retain every sample in state while the correction stream is idle.
    Instead, sample keys are written to a table partitioned by arrival date, and each lookup reads
    only the partitions in the correction's match window, never older ones. The lookup is repeated
    whenever a matching sample arrives, and the correction is evicted once the sample stream passes
    the end of its window. Only samples that could match a correction are shuffled.
    """

    SAMPLE_COLUMNS = (*SAMPLE_KEY, "received_at")
    _KEY = "username string, workstation string, datetime timestamp_ntz"
    _SEEN = f"{_KEY}, received_at timestamp_ntz, copies long, received_on date"
    _WAITING = f"correction_id long, is_delete boolean, issued_at timestamp_ntz, {_KEY}"
    _SCHEMA = (
        "correction_id long, is_delete boolean, matched_samples long, "
        "first_received timestamp_ntz, day date"
    )

    def __init__(
        self, spark: SparkSession, folder: str, window_hours: int = 72
    ) -> None:
        super().__init__(spark, folder)
        self.reach = window_hours * clock.HOUR
        self.seen = BatchPartitionedTable(
            spark, f"{self.folder}/seen", self._SEEN, ["received_on"]
        )
        self.waiting = BatchStateTable(spark, f"{self.folder}/waiting", self._WAITING)
        self.matches = DayPartitionedTable(spark, f"{self.folder}/matches")

    def flows(
        self, sample_stream: DataFrame, correction_stream: DataFrame
    ) -> list[StreamOutput]:
        samples_df = sample_stream.select(*self.SAMPLE_COLUMNS)
        corrections_df = correction_stream.drop("keyboard", "mouse")
        combined_df = samples_df.unionByName(corrections_df, allowMissingColumns=True)
        return [StreamOutput("matches", combined_df, self._match)]

    def _match(self, batch_df: DataFrame, batch_id: int) -> None:
        samples_df = batch_df.select(*self.SAMPLE_COLUMNS).dropna()
        counts_df = samples_df.withColumn("copies", F.lit(1).cast("long"))
        self.seen.write(
            counts_df.withColumn("received_on", clock.day_of("received_at")), batch_id
        )

        pending_df = self.waiting.received(batch_id)
        new_corrections_df = batch_df.filter(F.col("correction_id").isNotNull()).select(
            *pending_df.columns
        )
        candidates_df, _ = split_join_candidates(
            samples_df.select(*SAMPLE_KEY), pending_df, SAMPLE_KEY
        )
        affected_df = pending_df.join(candidates_df.distinct(), SAMPLE_KEY, "semi")
        with cached(
            new_corrections_df.unionByName(affected_df).distinct()
        ) as to_match_df:
            if not to_match_df.isEmpty():
                self.matches.merge(self._look_up(to_match_df), self._fuller_counts)

        max_received_at = clock.timestamp_ntz_lit(
            get_max_received_time(batch_df) or datetime.min
        )
        is_unexpired = clock.add_seconds("issued_at", self.reach) >= max_received_at
        self.waiting.hand_on(
            pending_df.union(new_corrections_df).filter(is_unexpired).distinct(),
            batch_id,
        )

    def _look_up(self, corrections_df: DataFrame) -> DataFrame:
        window_start, window_end = (
            clock.add_seconds("issued_at", sign * self.reach) for sign in (-1, 1)
        )
        dates = F.explode(
            F.sequence(clock.day_of(window_start), clock.day_of(window_end))
        ).alias("day")
        samples_df = self.seen.read().filter(
            is_in_days(
                "received_on", collect_distinct_days(corrections_df.select(dates))
            )
        )
        candidates_df, _ = split_join_candidates(samples_df, corrections_df, SAMPLE_KEY)
        counts_df = candidates_df.groupBy(*self.SAMPLE_COLUMNS).agg(
            F.sum("copies").alias("copies")
        )
        is_in_window = F.col("received_at").between(window_start, window_end)
        return (
            corrections_df.join(counts_df, SAMPLE_KEY)
            .filter(is_in_window)
            .unionByName(
                corrections_df.withColumn("copies", F.lit(0)), allowMissingColumns=True
            )
            .groupBy(
                "correction_id", "is_delete", clock.day_of("issued_at").alias("day")
            )
            .agg(
                F.sum("copies").alias("matched_samples"),
                F.min("received_at").alias("first_received"),
            )
        )

    @staticmethod
    def _fuller_counts(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        """Keep the highest match count and earliest arrival time for each correction.

        Every lookup recounts from scratch, so the merge is idempotent under retries and redelivery.
        """
        grouped = existing_df.unionByName(updates_df).groupBy(
            "correction_id", "is_delete", "day"
        )
        return grouped.agg(
            F.max("matched_samples").alias("matched_samples"),
            F.min("first_received").alias("first_received"),
        )

    def result(self) -> DataFrame:
        return read_or_empty(self.spark, self.matches.path, self._SCHEMA).drop("day")
