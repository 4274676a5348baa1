"""Tests for the batch jobs: backfills, incremental loads and reruns."""

import json
from datetime import date, datetime
from pathlib import Path

import pytest

from deskhours.jobs import history
from tests.support import (
    at,
    collect_as_dict,
    data_file_mtimes,
    make_log_df,
    collect_sorted,
    sample,
    make_samples,
)

SAMPLE_ROWS = [
    *make_samples("ann", "2024-01-01 09:30", "1" + "0" * 12 + "1" * 12),
    *make_samples("bo", "2024-01-02 08:00", "1" * 37),
]


def test_backfill_overwrites_only_requested_week(spark, tmp_path):
    def make_two_week_log(user):
        return make_log_df(
            spark, [sample(user, "2024-01-07 23:59:59"), sample(user, "2024-01-08")]
        )

    history.backfill_weeks(make_two_week_log("ann"), str(tmp_path))
    wednesday = date(2024, 1, 10)

    table = history.backfill_weeks(
        make_two_week_log("bo"), str(tmp_path), wednesday, wednesday
    )

    assert collect_as_dict(table.read().select("week_start", "username")) == {
        date(2024, 1, 1): "ann",
        date(2024, 1, 8): "bo",
    }


def test_backfill_clears_week_without_samples_only_when_requested(spark, tmp_path):
    mondays = [date(2024, 1, day) for day in (1, 8, 15)]
    rows = [sample("ann", str(monday)) for monday in mondays]
    history.backfill_weeks(make_log_df(spark, rows), str(tmp_path))

    history.backfill_weeks(make_log_df(spark, rows[2:]), str(tmp_path))
    table = history.backfill_weeks(
        make_log_df(spark, rows[2:]), str(tmp_path), mondays[1], mondays[1]
    )

    assert collect_sorted(table.read().select("week_start")) == [
        (mondays[0],),
        (mondays[2],),
    ]


@pytest.mark.parametrize("with_arrivals", [False, True])
def test_incremental_load_includes_new_rows_received_at_previous_cutoff(
    spark, tmp_path, with_arrivals
):
    cutoff = at("2024-01-01 09:00")
    first = sample("a", cutoff)
    second = sample("b", cutoff)
    history.load_daily_summary(make_log_df(spark, [first]), str(tmp_path), cutoff)

    arrivals = make_log_df(spark, [second]) if with_arrivals else None
    log = make_log_df(spark, [first, second])
    summary = history.load_daily_summary(log, str(tmp_path), cutoff, arrivals=arrivals)

    assert collect_as_dict(summary.read().select("username", "samples")) == {
        "a": 1,
        "b": 1,
    }


def test_late_arriving_sample_splits_previously_loaded_idle_run(spark, tmp_path):
    log = make_log_df(
        spark, [*SAMPLE_ROWS, sample("ann", "2024-01-01 09:57", received="2024-01-05")]
    )
    summary = history.load_daily_summary(log, str(tmp_path), datetime(2024, 1, 3))
    initial_idle_counts = collect_as_dict(
        summary.read().select("username", "idle_samples")
    )
    unaffected_partition_mtimes = data_file_mtimes(tmp_path / "day=2024-01-02")

    history.load_daily_summary(log, str(tmp_path), datetime(2024, 1, 5))
    mtimes_before_rerun = data_file_mtimes(tmp_path)
    history.load_daily_summary(log, str(tmp_path), datetime(2024, 1, 5))

    assert initial_idle_counts == {"ann": 12, "bo": 0}
    assert collect_as_dict(summary.read().select("username", "idle_samples")) == {
        "ann": 7,
        "bo": 0,
    }
    assert data_file_mtimes(tmp_path / "day=2024-01-02") == unaffected_partition_mtimes
    assert data_file_mtimes(tmp_path) == mtimes_before_rerun
