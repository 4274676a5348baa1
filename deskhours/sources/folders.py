"""Path and JSON metadata utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import json
from contextlib import closing, suppress
from itertools import permutations
from typing import Any

from pyspark.sql import SparkSession

_DRAFT = ".draft"


def locate(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = locate(spark, path)
    return file_system.exists(hadoop_path)


def absolute_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI without a trailing slash, so paths can be compared."""
    file_system, hadoop_path = locate(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toString().rstrip("/")


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or an empty list if it is missing."""
    file_system, hadoop_path = locate(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        entry.getPath().getName() for entry in file_system.listStatus(hadoop_path)
    )


def make_folder(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = locate(spark, path)
    file_system.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder. The target must not already exist."""
    file_system, source_path = locate(spark, source)
    if exists(spark, target) or not file_system.rename(
        source_path, locate(spark, target)[1]
    ):
        raise OSError(f"could not move {source} to {target}")


def require_non_overlapping_paths(spark: SparkSession, *paths: str) -> None:
    """Raise ValueError for equal or nested paths, as writing to one would overwrite another."""
    for inner, outer in permutations(
        [f"{absolute_uri(spark, path)}/" for path in paths], 2
    ):
        if inner.startswith(outer):
            raise ValueError(
                f"{inner} and {outer} must not be the same or lie in one another"
            )


def read_metadata(spark: SparkSession, path: str) -> dict[str, Any]:
    """Read the JSON metadata at ``path``, or return an empty dict if none has been written.

    Renames are not atomic on some file systems. If an interrupted rename left the file missing,
    fall back to the temporary file, provided it was fully written.
    """
    if exists(spark, path):
        return _read_json(spark, path)
    if exists(spark, f"{path}{_DRAFT}"):
        with suppress(json.JSONDecodeError):
            return _read_json(spark, f"{path}{_DRAFT}")
    return {}


def _read_json(spark: SparkSession, path: str) -> dict[str, Any]:
    file_system, hadoop_path = locate(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return json.loads(bytes(stream.readAllBytes()))


def write_note(spark: SparkSession, path: str, note: dict[str, Any]) -> None:
    """Write JSON metadata via a temporary file and rename, so a crash cannot leave it truncated."""
    file_system, hadoop_path = locate(spark, path)
    temp_path = hadoop_path.suffix(_DRAFT)
    with closing(file_system.create(temp_path, True)) as stream:
        stream.write(json.dumps(note, indent=2).encode())
    hadoop = spark._jvm.org.apache.hadoop.fs
    rename_options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    rename_options[0] = hadoop.Options.Rename.OVERWRITE
    context = hadoop.FileContext.getFileContext(
        file_system.getUri(), file_system.getConf()
    )
    context.rename(temp_path, hadoop_path, rename_options)
