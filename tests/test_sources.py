"""Round-trip tests for the database, CSV, XML, JSON and day-partitioned tables."""

import json
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from deskhours.sources import folders
from deskhours.sources.day_table import DayPartitionedTable
from deskhours.workspace import scratch
from tests.support import (
    SimulatedCrash,
    at,
    data_file_mtimes,
    make_df,
    collect_sorted,
    sample,
    inject_crash,
)

REPORT_SCHEMA = "username string, hours double"
MARKUP = ["a<&b>", '"o\'x"', "]]>"]
NAMES = [None, "", " ", " ann ", "007", "null", *MARKUP, "a\r\nb", "é🦊", "x" * 40000]
MONDAY = date(2024, 1, 1)
TUESDAY = date(2024, 1, 2)


@pytest.fixture
def report(spark):
    return make_df(
        spark,
        [*((name, n / 4) for n, name in enumerate(NAMES)), ("idle", None)],
        REPORT_SCHEMA,
    )


def test_read_metadata_recovers_from_interrupted_rename(spark, tmp_path):
    (tmp_path / "whole.json.draft").write_text('{"load": 2}')
    (tmp_path / "torn.json.draft").write_text('{"load"')

    assert folders.read_metadata(spark, f"{tmp_path}/whole.json") == {"load": 2}
    assert folders.read_metadata(spark, f"{tmp_path}/torn.json") == {}


def test_scratch_tables_are_cleaned_up_on_error(spark):
    with pytest.raises(SimulatedCrash), scratch(spark, "trial") as materialize:
        files = materialize(spark.range(3), "numbers").inputFiles()
        assert all(folders.exists(spark, file) for file in files)
        raise SimulatedCrash

    assert files and not any(folders.exists(spark, file) for file in files)


def counts(spark, *rows):
    return make_df(spark, rows, "day date, samples long")


def added(stored, changes):
    return (
        stored.unionByName(changes)
        .groupBy("day")
        .agg(F.sum("samples").alias("samples"))
    )


def test_merge_rewrites_only_affected_partitions(spark, tmp_path):
    table = DayPartitionedTable(spark, str(tmp_path))
    table.replace(counts(spark, (MONDAY, 1), (TUESDAY, 2), (None, 3)))
    monday_mtimes = data_file_mtimes(tmp_path / f"day={MONDAY}")

    table.merge(counts(spark, (TUESDAY, 10), (None, 10)), added, {"load": 1})

    assert collect_sorted(table.read()) == [(None, 13), (MONDAY, 1), (TUESDAY, 12)]
    assert collect_sorted(table.read([MONDAY])) == [(MONDAY, 1)]
    assert data_file_mtimes(tmp_path / f"day={MONDAY}") == monday_mtimes
    assert table.progress() == {"load": 1}


@pytest.mark.parametrize(
    ("note", "afterwards", "samples", "progress"),
    [(1, False, 1, {}), (1, True, 11, {"load": 1}), (2, False, 11, {"load": 1})],
)
def test_interrupted_merge_is_atomic(
    spark, tmp_path, monkeypatch, note, afterwards, samples, progress
):
    DayPartitionedTable(spark, str(tmp_path)).replace(counts(spark, (MONDAY, 1)))
    inject_crash(monkeypatch, folders, "write_note", note, afterwards=afterwards)

    with pytest.raises(SimulatedCrash):
        DayPartitionedTable(spark, str(tmp_path)).merge(
            counts(spark, (MONDAY, 10)), added, {"load": 1}
        )

    reopened_table = DayPartitionedTable(spark, str(tmp_path))
    assert reopened_table.progress() == progress
    assert collect_sorted(reopened_table.read()) == [(MONDAY, samples)]


def test_recovery_completes_interrupted_rename_of_new_partition(
    spark, tmp_path, monkeypatch
):
    counts_df = counts(spark, (MONDAY, 1), (MONDAY, 2)).repartitionByRange(2, "samples")
    inject_crash(monkeypatch, folders, "move", 1)
    with pytest.raises(SimulatedCrash):
        DayPartitionedTable(spark, str(tmp_path)).revise(counts_df, rebalance=False)
    staged_file, _ = (tmp_path / f"_staged/rows/day={MONDAY}").glob("part-*")
    (tmp_path / f"day={MONDAY}").mkdir()
    staged_file.rename(tmp_path / f"day={MONDAY}" / staged_file.name)

    assert collect_sorted(DayPartitionedTable(spark, str(tmp_path)).read()) == [
        (MONDAY, 1),
        (MONDAY, 2),
    ]
