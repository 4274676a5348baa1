"""Tests for the business rules of the six reports, using handwritten samples with known results."""

import itertools
import math
import random
import re
from datetime import date, datetime, time, timedelta

import pytest
from pyspark.errors import DateTimeException
from pyspark.sql import functions as F

from deskhours import Rules
from deskhours.operators import activity, hours, idle, lateness, reports
from tests.support import (
    at,
    collect_as_dict,
    make_df,
    make_log_df,
    collect_sorted,
    sample,
    make_samples,
)

ONE_DAY_RULES = Rules(days=1)


def test_all_reports_handle_edge_cases(spark):
    rows = [
        *make_samples("two runs", "2024-01-01 09:00", "11100000001000000"),
        *make_samples("run of five", "2024-01-01 10:30", "1000001"),
        *make_samples("run of six", "2024-01-01 08:00", "000000"),
        *make_samples("midnight", "2024-01-01 23:45", "000000"),
        *make_samples("gap", "2024-01-01 08:00", "000"),
        *make_samples("gap", "2024-01-01 15:00", "000"),
        *make_samples("no counters", "2024-01-01 08:00", "1nnnnnn1"),
        *make_samples("two days", "2024-01-01 10:00", "100000001"),
        *make_samples("two days", "2024-01-02 09:00", "100000001"),
        sample("exact half", "2024-01-01 08:00"),
        sample("exact half", "2024-01-01 09:00:18"),
        sample("fraction", "2024-01-01 09:00:00.5"),
        *make_samples(None, "2024-01-02 09:30", "0000001"),
        *[sample("undated", None, keyboard=0.0)] * 6,
    ]
    metrics_df = reports.compute_all_metrics(
        idle.user_days(make_log_df(spark, rows)), ONE_DAY_RULES
    )

    assert {row[0]: tuple(row[1:]) for row in metrics_df.collect()} == {
        "two runs": (1.08, 1.33, 0.25, 0, None, 1),
        "run of five": (0.0, 0.5, 0.5, 1, 1.5, 1),
        "run of six": (0.5, 0.42, -0.08, 0, None, 1),
        "midnight": (0.0, 0.33, 0.33, 1, 14.75, 0),
        "gap": (0.5, 7.17, 6.67, 0, None, 1),
        "no counters": (0.5, 0.58, 0.08, 0, None, 1),
        "two days": (1.16, 1.33, 0.17, 1, 1.0, 0),
        "exact half": (0.0, 1.01, 1.01, 0, None, 1),
        "fraction": (0.0, 0.0, 0.0, 1, 0.0, 1),
        None: (0.5, 0.5, 0.0, 1, 0.5, 1),
        "undated": (0.0, None, None, 0, None, 2),
    }


@pytest.mark.parametrize("minutes_apart", [1, 25, 130])
def test_idle_runs_match_regex_for_all_short_sequences(spark, minutes_apart):
    """Vary the sample interval so runs stay within an hour, cross hour boundaries or skip hours."""
    patterns = [
        "".join(p) for n in range(1, 11) for p in itertools.product("01", repeat=n)
    ]

    def timestamp_at(index):
        return datetime(2024, 1, 1) + timedelta(minutes=minutes_apart * index)

    rows = [
        sample(p, timestamp_at(n), float(flag))
        for p in patterns
        for n, flag in enumerate(p)
    ]
    random.Random(1).shuffle(rows)
    log_df = make_log_df(spark, rows).repartition(5)
    rules = Rules(min_idle_run=3)
    expected_runs = [(p, run) for p in patterns for run in re.finditer("0{3,}", p)]

    assert collect_as_dict(
        idle.user_days(log_df, rules).select("username", "idle_samples")
    ) == {p: sum(map(len, re.findall("0{3,}", p))) for p in patterns}
    assert set(map(tuple, idle.idle_runs(log_df, rules).collect())) == {
        (
            p,
            timestamp_at(run.start()),
            timestamp_at(run.end() - 1),
            len(run.group()),
            timestamp_at(run.end()) if run.end() < len(p) else None,
            timestamp_at(run.start() + 2),
        )
        for p, run in expected_runs
    }
    assert all(
        row.username == row.flags for row in idle.activity_sequences(log_df).collect()
    )


def test_inactive_samples_sort_first_on_ties_and_duplicates_are_counted(spark):
    rows = [
        sample("ann", "2024-01-01 09:00"),
        *[sample("ann", "2024-01-01 09:00", 0.0)] * 6,
    ]
    log_df = make_log_df(
        spark, [*rows, *make_samples("ann", "2024-01-01 09:05", "00000")]
    )

    assert idle.user_days(log_df).first().idle_samples == 6
    sequence = idle.activity_arrays(log_df).first()
    assert sequence.flags == [0] * 6 + [1] + [0] * 5


def test_only_positive_counters_count_as_activity(spark):
    counters = [
        (10.0, 41.0),
        (10.0, 0.0),
        (None, 0.5),
        (0.0, 0.0),
        (-1.0, None),
        (math.nan, 0.0),
    ]
    log_df = make_log_df(
        spark, [sample(str(n), None, *pair) for n, pair in enumerate(counters)]
    )

    flags = (
        activity.with_activity_flag(log_df)
        .orderBy("username")
        .select("active")
        .collect()
    )

    assert [row.active for row in flags] == [1, 1, 1, 0, 0, 0]


def test_computes_hours_from_string_timestamps(spark):
    source_df = make_df(
        spark,
        [
            ("2019-05-21 06:05:02", "ann", 10, 41),
            ("2019-05-21 15:05:02", "ann", 10, 41),
            ("2019-05-21 06:05:02", "bo", 30, 45),
            ("2019-05-21 06:00:00", None, 1, 1),
            ("2019-05-21 09:00:00", None, 1, 1),
        ],
        "Datetime string, login string, keyboard int, mouse int",
    )
    log_df = activity.to_activity_log(source_df, {"username": "login"})
    idle_hours_df = make_df(
        spark,
        [("ann", 2.0), (None, 0.5), ("gone", 1.0)],
        "username string, idle_hours double",
    )
    daily_df = hours.with_span_hours(hours.daily_login_logout(log_df))
    averages_df = hours.net_average_hours(
        hours.total_hours(daily_df), idle_hours_df, ONE_DAY_RULES
    )

    assert collect_sorted(daily_df.filter("username = 'ann'")) == [
        (
            "ann",
            date(2019, 5, 21),
            at("2019-05-21 06:05:02"),
            at("2019-05-21 15:05:02"),
            9.0,
        )
    ]
    highest_rows = list(
        map(tuple, reports.HIGHEST_AVERAGE_HOURS.ranked(averages_df).collect())
    )
    assert highest_rows == [("ann", 7.0), (None, 2.5), ("bo", 0.0)]
    lowest_df = reports.LOWEST_AVERAGE_HOURS.ranked(averages_df)
    assert list(map(tuple, lowest_df.collect())) == highest_rows[::-1]


def test_averages_round_half_away_from_zero(spark):
    totals_df = make_df(
        spark, [("up", 0.03), ("down", 0.0)], "username string, total_hours double"
    )
    idle_hours_df = make_df(
        spark, [("down", 0.03)], "username string, idle_hours double"
    )

    assert collect_as_dict(hours.net_average_hours(totals_df, idle_hours_df)) == {
        "up": 0.01,
        "down": -0.01,
    }


@pytest.mark.parametrize("day", ["2024-03-10", "1969-12-31"])
def test_span_endpoints_are_truncated_to_wall_clock_seconds(spark, day):
    log_df = make_log_df(
        spark, [sample("ann", f"{day} 01:30:00.9"), sample("ann", f"{day} 03:30:01.1")]
    )

    assert (
        hours.with_span_hours(hours.daily_login_logout(log_df)).first().span_hours
        == 7201 / 3600
    )


def test_lateness_is_averaged_over_late_days_only(spark):
    arrivals = [
        ("ann", 12, "10:30"),
        ("ann", 13, "10:30"),
        ("bo", 12, "10:00"),
        ("bo", 13, "09:00"),
    ]
    log_df = make_log_df(
        spark,
        [sample(user, f"2019-10-{day} {time_str}") for user, day, time_str in arrivals],
    )
    logins_df = lateness.daily_first_login(log_df)
    later_shift_rules = Rules(shift_start=time(10, 15))

    assert collect_sorted(
        lateness.user_lateness(lateness.with_entry_time(logins_df))
    ) == [
        ("ann", 2, 3.0, 1.5),
        ("bo", 1, 1.0, 1.0),
    ]
    assert collect_sorted(
        lateness.user_lateness(lateness.with_entry_time(logins_df, later_shift_rules))
    ) == [
        ("ann", 2, 0.5, 0.25),
        ("bo", 0, 0.0, None),
    ]


def test_error_message_names_missing_columns(spark):
    log_df = make_log_df(spark, [])

    with pytest.raises(ValueError, match="keyboard, mouse"):
        activity.to_activity_log(log_df.drop("keyboard", "mouse"))
    with pytest.raises(ValueError, match="clicks"):
        activity.to_activity_log(log_df, {"mouse": F.col("clicks") * 2})
    with pytest.raises(ValueError, match="pointer"):
        activity.to_activity_log(log_df, {"pointer": "mouse"})


def test_malformed_timestamps_raise_unless_lenient(spark):
    source_df = make_log_df(spark, [sample("ann", None)]).withColumn(
        "datetime", F.lit("yesterday noon")
    )

    assert activity.to_activity_log(source_df, lenient=True).first().datetime is None
    with pytest.raises(DateTimeException):
        activity.to_activity_log(source_df).collect()


@pytest.mark.parametrize(
    "bad",
    [
        {"days": 0},
        {"min_idle_run": -1},
        {"sample_minutes": 2.5},
        {"shift_start": "09:00"},
    ],
)
def test_rejects_invalid_rules(bad):
    with pytest.raises(ValueError, match=next(iter(bad))):
        Rules(**bad)
