"""Streaming readers for the live feeds, plus event-time and watermark helpers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from deskhours.functions import clock
from deskhours.sources import csv_log
from deskhours.sources.tables import CORRECTION_SCHEMA, SAMPLE_SCHEMA

BATCH_BYTES = 1 << 30


def _file_stream_reader(
    spark: SparkSession, batch_bytes: int | None
) -> DataStreamReader:
    """Create a file stream reader limited to ``batch_bytes`` per batch, or unlimited if None.

    Files are read oldest first, and a batch takes at least one file even if it exceeds the limit.
    """
    reader = spark.readStream.option("recursiveFileLookup", True)
    return reader.option("maxBytesPerTrigger", batch_bytes) if batch_bytes else reader


def samples(
    spark: SparkSession, folder: str, batch_bytes: int | None = BATCH_BYTES
) -> DataFrame:
    """Stream samples from the Parquet files arriving under a folder."""
    return _file_stream_reader(spark, batch_bytes).schema(SAMPLE_SCHEMA).parquet(folder)


def corrections(
    spark: SparkSession, folder: str, batch_bytes: int | None = BATCH_BYTES
) -> DataFrame:
    """Stream corrections from the Parquet files arriving under a folder."""
    return (
        _file_stream_reader(spark, batch_bytes)
        .schema(CORRECTION_SCHEMA)
        .parquet(folder)
    )


def read_csv_lines(
    spark: SparkSession, folder: str, batch_bytes: int | None = BATCH_BYTES
) -> DataFrame:
    """Stream lines from the CSV files arriving under a folder, regardless of file age."""
    reader = _file_stream_reader(spark, batch_bytes).option("maxFileAge", "36500d")
    return csv_log.with_file(reader.text(folder))


def is_received_on_time(max_delay_seconds: int) -> Column:
    """Return whether a sample has a timestamp and arrived within the allowed delay; never null."""
    deadline = clock.add_seconds("datetime", max_delay_seconds)
    return F.coalesce(F.col("received_at") <= deadline, F.lit(False))


def with_watermark(
    stream: DataFrame, time_column: str, delay_seconds: int, event_time_column: str
) -> DataFrame:
    """Add a watermarked ``event_time_column`` derived from the wall-clock ``time_column``.

    Spark drops rows whose event time equals the watermark, so one second is added to the delay.
    """
    event_time_df = stream.withColumn(
        event_time_column, clock.as_event_time(time_column)
    )
    return event_time_df.withWatermark(
        event_time_column, f"{delay_seconds + 1} seconds"
    )


def filter_on_time_samples(
    sample_stream: DataFrame, max_delay_seconds: int
) -> DataFrame:
    """Return the on-time samples, with an ``event_time`` whose watermark drops none of them.

    With a watermark on sample time alone, one workstation with a fast clock could advance it and
    cause on-time samples from all others to be dropped. Spark uses the minimum of multiple
    watermarks, so a second branch that emits no rows bounds the watermark by arrival time.
    """
    on_time_df = sample_stream.filter(is_received_on_time(max_delay_seconds))
    sample_time_df = with_watermark(
        on_time_df, "datetime", max_delay_seconds, "event_time"
    )
    arrival_time_df = with_watermark(
        sample_stream, "received_at", max_delay_seconds, "event_time"
    )
    return sample_time_df.unionByName(
        arrival_time_df.filter(F.col("event_time").isNull())
    )
