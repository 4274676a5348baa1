"""Idempotent Parquet sinks that stay correct when Spark retries a micro-batch after a restart."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from deskhours.sources import folders
from deskhours.workspace import partitioned_writes, store


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet table, or return an empty DataFrame if it does not exist yet."""
    paths = [path] if folders.exists(spark, path) else []
    return (
        spark.read.schema(schema)
        .parquet(*paths)
        .select(*StructType.fromDDL(schema).names)
    )


class BatchPartitionedTable:
    """A table partitioned by batch ID; a retried batch overwrites its own partition."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self.partition_by = partition_by

    def write(self, df: DataFrame, batch_id: int) -> None:
        writer = df.withColumn("batch", F.lit(batch_id)).write.mode("overwrite")
        writer = writer.option("partitionOverwriteMode", "dynamic")
        with partitioned_writes(df.sparkSession):
            writer.partitionBy(*self.partition_by, "batch").parquet(self.path)

    def read(self, up_to_batch: int | None = None) -> DataFrame:
        df = read_or_empty(self.spark, self.path, f"{self.schema}, batch long")
        if up_to_batch is not None:
            df = df.filter(F.col("batch") <= up_to_batch)
        return df.drop("batch")


class SnapshotTable:
    """A table that every batch fully replaces, without exposing incomplete writes to readers.

    Each new version is written to the inactive one of two folders. Only then is the metadata file
    ``current.json``, which also records the writer's progress, updated to point to it.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema

    def progress(self) -> dict[str, Any]:
        """Return the metadata recorded with the current version."""
        return folders.read_metadata(self.spark, f"{self.path}/current.json")

    def read(self) -> DataFrame:
        """Read the current version, or return an empty DataFrame if there is none yet."""
        active_folder = self.progress().get("folder")
        paths = [f"{self.path}/{active_folder}"] if active_folder else []
        return self.spark.read.schema(self.schema).parquet(*paths)

    def replace(self, df: DataFrame, **progress: Any) -> None:
        next_folder = "even" if self.progress().get("folder") == "odd" else "odd"
        store(df, f"{self.path}/{next_folder}")
        folders.write_note(
            self.spark, f"{self.path}/current.json", {**progress, "folder": next_folder}
        )


class BatchStateTable:
    """State persisted from one micro-batch to the next.

    Batches alternate between two folders, so a retried batch finds its input state intact and
    storage does not grow over the lifetime of the stream.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema

    def received(self, batch_id: int) -> DataFrame:
        """Read the state written by the previous batch."""
        return read_or_empty(
            self.spark, f"{self.path}/{(batch_id - 1) % 2}", self.schema
        )

    def hand_on(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write the state for the next batch and read it back."""
        return store(df, f"{self.path}/{batch_id % 2}")
