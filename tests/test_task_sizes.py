"""Tests that larger logs produce more tasks of bounded size, with no unnecessary shuffles."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from deskhours import workspace
from deskhours.operators import joins
from deskhours.plans import log_upkeep, reporting
from deskhours.streaming.ingest import CorrectionMatching
from deskhours.streaming.job import StreamOutput
from deskhours.streaming.monitoring import WorkstationSessions
from deskhours.streaming.replay import replay
from tests.support import (
    make_correction,
    make_corrections_df,
    make_log_df,
    collect_sorted,
    make_samples,
)

ONE_DAY_SAMPLES = make_samples("ann", "2024-01-01", "1" * 240)


@pytest.fixture
def spark(spark):
    """Plan small tables like large ones: no automatic broadcasts, and full input partitions."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.files.minPartitionNum", 1)
    session.conf.set("spark.sql.shuffle.partitions", 2)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    return session


@pytest.fixture
def log(spark, tmp_path):
    """Return one day of samples in 12 files. At a 4 MB open cost each, they span three tasks."""
    path = f"{tmp_path}/activity_samples.parquet"
    make_log_df(spark, ONE_DAY_SAMPLES).repartition(12).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture
def shuffle_widths(monkeypatch, capsys):
    """Target 40 rows per task and capture the partition counts of sample shuffles in writes."""
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, *args, **kwargs):
        writer._df.explain()
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(workspace, "TASK_ROWS", 40)
    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    shuffle_pattern = re.compile(r"hashpartitioning\([^()]*datetime[^()]*, (\d+)\)")
    return lambda: set(map(int, shuffle_pattern.findall(capsys.readouterr().out)))


@pytest.mark.parametrize("kind", ["long", "int"])
def test_undersized_filter_has_no_false_negatives_or_duplicate_rows(
    spark, monkeypatch, kind
):
    monkeypatch.setattr(joins, "_FILTER_WORDS", 4)
    df = spark.range(1000).select(F.nullif("id", F.lit(999)).alias("id"))
    keys_df = spark.range(100).select(F.col("id").cast(kind))

    candidates_df, unmatched_df = joins.split_join_candidates(df, keys_df, ["id"])

    assert set(collect_sorted(keys_df)) < set(collect_sorted(candidates_df))
    assert collect_sorted(candidates_df.union(unmatched_df)) == collect_sorted(df)


def test_stream_splits_large_batch_into_bounded_tasks(
    spark, log, tmp_path, monkeypatch
):
    job = WorkstationSessions(spark, f"{tmp_path}/job")
    task_counts = []
    original_flows = job.flows

    def count_tasks(batch_df, _):
        task_counts.append(batch_df.select(F.spark_partition_id()).distinct().count())

    monkeypatch.setattr(
        job,
        "flows",
        lambda df: [*original_flows(df), StreamOutput("tasks", df, count_tasks)],
    )

    sessions_df = replay(job, log.repartition(12), batches=1)

    assert task_counts == [3]
    assert collect_sorted(sessions_df.select("samples")) == [(240,)]


def test_quality_profile_scales_shuffle_partitions_with_row_count(
    spark, log, tmp_path, shuffle_widths
):
    profile_df = log_upkeep.log_quality_profile(spark, str(tmp_path))

    assert shuffle_widths() == {6}
    assert collect_sorted(profile_df.select("samples", "surplus_copies")) == [(240, 0)]
    assert spark.conf.get("spark.sql.shuffle.partitions") == "2"


def test_matching_writes_samples_without_shuffle(
    spark, log, tmp_path, monkeypatch, capsys
):
    job = CorrectionMatching(spark, f"{tmp_path}/job")
    original_write = job.seen.write
    monkeypatch.setattr(
        job.seen, "write", lambda *args: args[0].explain() or original_write(*args)
    )
    corrections_df = make_corrections_df(
        spark, [make_correction(1, "2024-01-01", "ann", "2024-01-01 15:00")]
    )

    matches_df = replay(job, log.union(log), corrections_df, batches=2)

    plans = capsys.readouterr().out
    assert "Scan" in plans and "Exchange" not in plans
    assert collect_sorted(matches_df.select("correction_id", "matched_samples")) == [
        (1, 2)
    ]


def test_deduplication_scales_shuffle_partitions_with_row_count(
    spark, log, tmp_path, shuffle_widths
):
    deduplicated_df = log_upkeep.log_deduplication(spark, str(tmp_path))

    assert shuffle_widths() == {6}
    assert deduplicated_df.count() == 240


def test_cleaned_reports_scale_shuffle_partitions_with_row_count(
    spark, log, tmp_path, shuffle_widths
):
    delete_last_sample = [
        make_correction(1, "2024-01-02", "ann", "2024-01-01 19:55", delete=True)
    ]
    make_corrections_df(spark, delete_last_sample).write.parquet(
        f"{tmp_path}/sample_corrections.parquet"
    )

    metrics_df = reporting.cleaned_log_reports(spark, str(tmp_path))

    assert shuffle_widths() == {6}
    assert collect_sorted(metrics_df.select("username", "total_hours")) == [
        ("ann", 19.83)
    ]
