"""Working storage that is shared by all executors and survives executor loss."""

from __future__ import annotations

import math
import os
import re
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from deskhours.sources import folders

LOCAL_FOLDER_VARIABLE = "DESKHOURS_LOCAL_FOLDER"
# A sample takes about ten bytes in Parquet, but twenty times as much when sorted or hashed.
TASK_BYTES = 16 << 20
TASK_ROWS = 500_000
_FREE_SHUFFLE_FILES = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_OPEN_FILES = {"spark.sql.maxConcurrentOutputFileWriters": "32"}

Materializer = Callable[[DataFrame, str], DataFrame]


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark runs in local mode, with all tasks in the driver process."""
    return re.fullmatch(r"local(\[.*\])?", spark.conf.get("spark.master")) is not None


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a local session may leave that unset. It then works in ``$DESKHOURS_LOCAL_FOLDER``, or
    else in its warehouse.
    """
    folder = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not folder:
        if not is_local_mode(spark):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = os.environ.get(LOCAL_FOLDER_VARIABLE) or spark.conf.get(
            "spark.sql.warehouse.dir"
        )
    return folder.rstrip("/")


def new_folder_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under this application's directory in the shared folder."""
    app_id = spark.sparkContext.applicationId
    return f"{get_shared_folder(spark)}/deskhours/{app_id}/{label}-{uuid.uuid4().hex}"


def store(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` with ``rows`` and read it back."""
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Materialize ``rows`` as a table in the shared folder.

    This truncates the lineage and gives Spark accurate size statistics, so later joins broadcast
    the table only if it is small.
    """
    return store(rows, new_folder_path(rows.sparkSession, label))


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Override session settings for the duration of a ``with`` block."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _cap_at_task_bytes(spark: SparkSession, key: str) -> dict[str, str]:
    size = spark.conf.get(key, None) or str(TASK_BYTES)
    size_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
        size
    )
    return {key: str(min(size_bytes, TASK_BYTES))}


@contextmanager
def bounded_tasks(spark: SparkSession, shuffled_rows: int = 0) -> Iterator[None]:
    """Cap partition sizes within a ``with`` block, so more input means more tasks, not larger ones.

    Applies to file scans and, given a row estimate in ``shuffled_rows``, to shuffles. Session
    settings that already produce smaller tasks take precedence.
    """
    settings = _cap_at_task_bytes(spark, "spark.sql.files.maxPartitionBytes")
    if shuffled_rows:
        key = "spark.sql.shuffle.partitions"
        settings[key] = str(
            max(int(spark.conf.get(key)), math.ceil(shuffled_rows / TASK_ROWS))
        )
        settings |= _cap_at_task_bytes(
            spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes"
        )
    with configured(spark, settings):
        yield


@contextmanager
def partitioned_writes(spark: SparkSession) -> Iterator[None]:
    """Allow enough concurrent writers per task for a month of daily partitions, to avoid a sort."""
    with bounded_tasks(spark), configured(spark, _OPEN_FILES):
        yield


@contextmanager
def scratch(spark: SparkSession, label: str) -> Iterator[Materializer]:
    """Yield a function like ``materialize`` whose tables are deleted when the ``with`` block exits.

    Each table's shuffle files are cleaned up as soon as it is written, so peak disk usage depends
    on the largest step rather than on the sum of all steps.
    """
    folder = new_folder_path(spark, label)

    def materialize_temp(rows: DataFrame, name: str) -> DataFrame:
        with configured(spark, _FREE_SHUFFLE_FILES):
            return store(rows, f"{folder}/{name}-{uuid.uuid4().hex}")

    try:
        yield materialize_temp
    finally:
        file_system, location = folders.locate(spark, folder)
        file_system.delete(location, True)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block; lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
