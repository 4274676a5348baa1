"""A day-partitioned Parquet table with crash-safe partition updates."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from deskhours.functions import clock
from deskhours.sources import folders
from deskhours.workspace import cached, partitioned_writes, store

_ROWS_PER_FILE = 20_000_000


def collect_distinct_days(df: DataFrame, column: str = "day") -> list[date | None]:
    """Collect distinct dates. The result size is bounded by the date range, not the row count."""
    return [row[0] for row in df.select(column).distinct().collect()]


def is_in_days(column: str, days: Sequence[date | None]) -> Column:
    """Return whether a date column is in ``days``, where None matches a null date."""
    dates = [clock.calendar_date(day) for day in days if day is not None]
    return F.col(column).isin(dates) | (F.col(column).isNull() & (None in days))


class DayPartitionedTable:
    """A Parquet table with one partition per day. Concurrent writers are not supported.

    Any Parquet reader can read the table or a single partition. A metadata file next to the data
    holds the schema and the ``progress`` recorded by the writing job.

    Spark overwrites partitions one at a time, so a failure partway through could lose or reapply
    rows derived from the table itself. :meth:`revise` therefore stages them first and records a
    pending commit. The next access completes it: new partitions are renamed into place, and Spark
    overwrites existing ones, whose staged copies stay in ``_staged`` until the next revision.
    """

    def __init__(self, spark: SparkSession, path: str, day_column: str = "day") -> None:
        if not path or not str(path).strip():
            raise ValueError("the table path must not be empty")
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.day_column = day_column
        self._note_path = f"{self.path}/_table.json"
        self._staged_path = f"{self.path}/_staged/rows"

    def exists(self) -> bool:
        return bool(folders.read_metadata(self.spark, self._note_path))

    def progress(self) -> dict[str, Any]:
        """Return the progress recorded by the last revision, such as its input offset."""
        return self._settled_note().get("progress", {})

    def read(self, days: Sequence[date | None] | None = None) -> DataFrame:
        """Read the whole table or only ``days``, where a None entry selects null dates."""
        metadata = self._settled_note()
        if not metadata:
            raise FileNotFoundError(f"no complete table at {self.path}")
        df = self.spark.read.schema(StructType.fromJson(metadata["schema"])).parquet(
            self.path
        )
        df = df.select(*(field["name"] for field in metadata["schema"]["fields"]))
        return df if days is None else df.filter(is_in_days(self.day_column, days))

    def replace(self, df: DataFrame, *, rebalance: bool = True) -> None:
        """Overwrite the whole table.

        Rebalancing produces evenly sized files even when days are skewed. Disable it to avoid the
        shuffle when the input is already roughly ordered by time.
        """
        self._write(self._rebalanced(df) if rebalance else df, "static")
        folders.write_note(
            self.spark, self._note_path, {"schema": df.schema.jsonValue()}
        )

    def replace_days(self, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df``, which must not be derived from this table."""
        metadata = self._settled_note()
        self._write(self._rebalanced(df), "dynamic")
        folders.write_note(
            self.spark, self._note_path, {**metadata, "schema": df.schema.jsonValue()}
        )

    def append(self, df: DataFrame) -> None:
        """Append ``df``, which must match the table's schema."""
        self._settled_note()
        self._rebalanced(df).write.mode("append").partitionBy(self.day_column).parquet(
            self.path
        )

    def revise(
        self,
        df: DataFrame,
        progress: dict[str, Any] | None = None,
        *,
        covering: Sequence[date] = (),
        rebalance: bool = True,
    ) -> None:
        """Atomically overwrite the partitions present in ``df`` and record ``progress``.

        Days listed in ``covering`` are also overwritten, even if ``df`` has no rows for them.
        """
        progress = {**self.progress(), **(progress or {})}
        self._write(
            self._rebalanced(df) if rebalance else df, "static", self._staged_path
        )
        staged_partitions = self._day_folders(self._staged_path)
        empty_days = {
            day
            for day in covering
            if f"{self.day_column}={day}" not in staged_partitions
        }
        metadata = {
            "schema": df.schema.jsonValue(),
            "progress": progress,
            "staged": True,
            "new": sorted(staged_partitions - self._day_folders(self.path)),
            "emptied": sorted(day.isoformat() for day in empty_days),
        }
        folders.write_note(self.spark, self._note_path, metadata)
        self._settled_note()

    def merge(
        self,
        updates_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        progress: dict[str, Any] | None = None,
        *,
        rebalance: bool = True,
    ) -> None:
        """Overwrite the affected partitions with ``merge_fn(existing_df, updates_df)``."""
        with cached(updates_df):
            if self.exists():
                existing_df = self.read(
                    collect_distinct_days(updates_df, self.day_column)
                )
            else:
                existing_df = updates_df.limit(0)
            self.revise(
                merge_fn(existing_df, updates_df), progress, rebalance=rebalance
            )

    def _settled_note(self) -> dict[str, Any]:
        metadata = folders.read_metadata(self.spark, self._note_path)
        if metadata.pop("staged", False):
            schema = StructType.fromJson(metadata["schema"])
            staged_dirs = self._day_folders(self._staged_path)
            new_dirs = set(metadata.pop("new"))
            for name in staged_dirs & new_dirs:
                self._move_in(name)
            reader = self.spark.read.schema(schema).option(
                "basePath", self._staged_path
            )
            staged_df = reader.parquet(
                *(f"{self._staged_path}/{name}" for name in staged_dirs - new_dirs)
            )
            if staged_dirs - new_dirs:
                self._write(staged_df, "dynamic")
            for day in metadata.pop("emptied"):
                store(
                    staged_df.drop(self.day_column).limit(0),
                    f"{self.path}/{self.day_column}={day}",
                )
            folders.write_note(self.spark, self._note_path, metadata)
        return metadata

    def _move_in(self, partition: str) -> None:
        """Move a new partition into place. Object stores move file by file and may fail partway."""
        source = f"{self._staged_path}/{partition}"
        target = f"{self.path}/{partition}"
        if not folders.exists(self.spark, target):
            folders.move(self.spark, source, target)
            return
        moved_files = folders.list_folder(self.spark, target)
        for file in set(folders.list_folder(self.spark, source)).difference(
            moved_files
        ):
            folders.move(self.spark, f"{source}/{file}", f"{target}/{file}")

    def _rebalanced(self, df: DataFrame) -> DataFrame:
        return df.hint("rebalance", self.day_column)

    def _day_folders(self, path: str) -> set[str]:
        names = folders.list_folder(self.spark, path)
        return {name for name in names if name.startswith(f"{self.day_column}=")}

    def _write(
        self, df: DataFrame, overwrite_mode: str, path: str | None = None
    ) -> None:
        options = {
            "partitionOverwriteMode": overwrite_mode,
            "maxRecordsPerFile": _ROWS_PER_FILE,
        }
        writer = df.write.mode("overwrite").options(**options)
        with partitioned_writes(df.sparkSession):
            writer.partitionBy(self.day_column).parquet(path or self.path)
