"""Replay historical data through a streaming job, to test it or to rebuild its tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskhours.sources import folders
from deskhours.sources.ranges import compute_load_cutoffs
from deskhours.streaming import feeds
from deskhours.streaming.job import StreamJob
from deskhours.workspace import new_folder_path, partitioned_writes

BATCH_ROWS = 50_000_000


def deliver_batches(
    job: StreamJob, streams: Sequence[DataFrame], staging_dirs: Sequence[str]
) -> DataFrame:
    """Feed a job by moving folders from ``waiting`` to ``inbox`` in each staging directory.

    Folders are moved in name order, and those with the same name are delivered together. After each
    delivery the job resumes from its checkpoint, catches up and stops. Returns the job's result.
    """
    spark = job.spark
    pending = {
        staging_dir: folders.list_folder(spark, f"{staging_dir}/waiting")
        for staging_dir in staging_dirs
    }
    batch_names = sorted(
        {name for names in pending.values() for name in names} - {"_SUCCESS"}
    )
    for name in batch_names:
        for staging_dir in staging_dirs:
            if name in pending[staging_dir]:
                folders.move(
                    spark,
                    f"{staging_dir}/waiting/{name}",
                    f"{staging_dir}/inbox/{name}",
                )
        # Each batch emits the results finalized by the previous one, so only the last needs a
        # no-data micro-batch to flush them.
        flush_settings = {
            "spark.sql.streaming.noDataMicroBatches.enabled": str(
                name == batch_names[-1]
            )
        }
        job.run(*streams, settings=flush_settings)
    return job.result()


def _bucket_index(timestamp: Column, cutoffs: Sequence[datetime]) -> Column:
    """Count the sorted cutoffs strictly before ``timestamp`` using binary search."""
    cutoff_array = F.split(F.lit(",".join(map(str, [*cutoffs, datetime.max]))), ",")
    cutoff_array = cutoff_array.cast("array<timestamp_ntz>")
    steps = F.lit([1 << bit for bit in range(len(cutoffs).bit_length(), -1, -1)])

    def advance(index: Column, step: Column) -> Column:
        return F.when(
            F.get(cutoff_array, index + step - 1) < timestamp, index + step
        ).otherwise(index)

    return F.aggregate(steps, F.lit(0), advance)


def replay(
    job: StreamJob,
    log_df: DataFrame,
    corrections_df: DataFrame | None = None,
    batches: int = 3,
    batch_rows: int = BATCH_ROWS,
) -> DataFrame:
    """Replay a stored log, and corrections if the job accepts them, in arrival order.

    Uses at least ``batches`` batches, adding more as needed to keep each near ``batch_rows`` rows.
    """
    cutoffs = compute_load_cutoffs(log_df, batches, batch_rows)[:-1]
    sources = [(log_df.select(*job.SAMPLE_COLUMNS), "received_at", feeds.samples)]
    if corrections_df is not None:
        sources.append((corrections_df, "issued_at", feeds.corrections))

    streams, staging_dirs = [], []
    for df, arrival_col, read_stream in sources:
        staging_dir = new_folder_path(job.spark, "replay")
        batch_number = F.lpad(
            _bucket_index(F.col(arrival_col), cutoffs).cast("string"),
            len(str(len(cutoffs))),
            "0",
        )
        batched_df = df.withColumn("delivery", batch_number)
        with partitioned_writes(df.sparkSession):
            batched_df.write.partitionBy("delivery").parquet(f"{staging_dir}/waiting")
        folders.make_folder(job.spark, f"{staging_dir}/inbox")
        # Files within a delivery are not time-ordered, so they must be read as one micro-batch.
        streams.append(read_stream(job.spark, f"{staging_dir}/inbox", batch_bytes=None))
        staging_dirs.append(staging_dir)
    return deliver_batches(job, streams, staging_dirs)
