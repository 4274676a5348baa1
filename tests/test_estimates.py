"""Tests comparing sketch estimates and stratified samples with exact results."""

import math
from collections import Counter

import pytest

from deskhours.analyses import attendance
from deskhours.plans import arrivals, log_upkeep, presence
from deskhours.plans import fragments as sql
from deskhours.sources import tables
from tests.support import collect_sorted, connect_duckdb


@pytest.fixture(params=["typical", "awkward"])
def data_dir(request, data_root, awkward_dir):
    return awkward_dir if request.param == "awkward" else str(data_root / "sf0.01")


def run_exact_query(data_dir, query):
    return connect_duckdb(data_dir).sql(query).fetchall()


def assert_quantiles(values, estimates, probabilities, tolerance):
    assert list(estimates) == sorted(estimates)
    for estimate, probability in zip(estimates, probabilities, strict=True):
        assert estimate in values
        assert (
            sum(v < estimate for v in values)
            <= (probability + tolerance) * len(values) + 1
        )
        assert (
            sum(v <= estimate for v in values)
            >= (probability - tolerance) * len(values) - 1
        )


def test_active_users(spark, data_dir):
    user_days = run_exact_query(
        data_dir, f"SELECT day, username FROM {sql.ATTRIBUTED_SPANS}"
    )
    estimates = presence.approx_active_users(spark, data_dir).collect()

    assert sorted(row.day for row in estimates) == sorted({day for day, _ in user_days})
    for window_end, *counts in estimates:
        for count, window_days in zip(counts, (1, 7, math.inf), strict=True):
            exact_count = len(
                {
                    user
                    for day, user in user_days
                    if 0 <= (window_end - day).days < window_days
                }
            )
            assert abs(count - exact_count) <= max(2, 0.05 * exact_count)


def test_user_sketch_is_compact_and_accurate_at_high_cardinality(spark):
    log = spark.range(300_000).selectExpr(
        "string(id) AS username", "timestamp_ntz'2024-01-01 09:00:00' AS datetime"
    )
    sketches = attendance.build_user_sketches(log)

    assert len(sketches.first().users) < 17_000
    estimate = attendance.estimate_users(sketches).first()
    assert estimate.daily_users == pytest.approx(300_000, rel=0.03)


def test_arrival_percentiles(spark, data_dir):
    groups = run_exact_query(
        data_dir,
        f"""SELECT site, isodow(day), list(arrival_seconds)
            FROM {sql.ATTRIBUTED_SPANS} JOIN employees USING (username) GROUP BY 1, 2""",
    )
    estimates = arrivals.approx_arrival_percentiles(spark, data_dir)
    actual = {row[:2]: row[2:] for row in estimates.collect()}

    assert len(actual) == len(groups)
    for site, weekday, values in groups:
        count, *estimates = actual[site, weekday]
        assert count == len(values)
        assert_quantiles(values, estimates, (0.1, 0.5, 0.9), 0.01)


def test_delivery_delays(spark, data_dir):
    delay = f"{sql.epoch_seconds('received_at')} - {sql.epoch_seconds('datetime')}"
    groups = run_exact_query(
        data_dir,
        f"""SELECT received_at::DATE, list({delay})
            FROM activity_samples WHERE datetime IS NOT NULL GROUP BY 1""",
    )
    actual = {
        row[0]: row[1:]
        for row in log_upkeep.approx_delivery_delay(spark, data_dir).collect()
    }

    assert len(actual) == len(groups)
    for day, values in groups:
        count, *estimates = actual[day]
        assert count == len(values)
        assert_quantiles(values, estimates, (0.5, 0.95, 0.99), 0.001)


def test_heavy_hitters(spark, data_dir):
    estimates = {
        row[:2]: row[2]
        for row in log_upkeep.approx_heavy_hitters(spark, data_dir).collect()
    }

    for column in ("username", "workstation", "application"):
        count_query = f"SELECT {column}, count(*) FROM activity_samples GROUP BY 1"
        counts = dict(run_exact_query(data_dir, count_query))
        total_rows = sum(counts.values())
        for value, count in counts.items():
            if (column, value) in estimates:
                assert value is not None and count >= 0.005 * total_rows
                assert abs(estimates.pop((column, value)) - count) <= 0.005 * total_rows
            else:
                assert value is None or count <= 0.01 * total_rows
    assert not estimates


@pytest.mark.parametrize("percent", [2, 50])
def test_audit_sample_has_exact_size_per_department(spark, data_dir, percent):
    population = run_exact_query(
        data_dir,
        "SELECT employee_id, day, department "
        f"FROM {sql.ATTRIBUTED_SPANS} JOIN employees USING (username)",
    )
    stratum_sizes = Counter(department for _, _, department in population)

    sampled_rows = presence.audit_day_sample(spark, data_dir, percent / 100).collect()

    quotas = {
        department: -(-size * percent // 100)
        for department, size in stratum_sizes.items()
    }
    assert Counter(row.department for row in sampled_rows) == quotas
    assert len({row[:3] for row in sampled_rows} & set(population)) == len(sampled_rows)
    for row in sampled_rows:
        assert row.stratum_days == stratum_sizes[row.department]
        assert row.weight == stratum_sizes[row.department] / quotas[row.department]


def test_audit_sample_is_unbiased_and_deterministic_per_seed(spark, data_root):
    log = tables.log(spark, data_root / "sf0.01")
    employees = tables.employees(spark, data_root / "sf0.01")

    def get_weekday_distribution(rows):
        return [
            sum(row[1].weekday() == day for row in rows) / len(rows) for day in range(7)
        ]

    sampled_rows = collect_sorted(
        attendance.sample_days_by_department(log, employees, 0.5, seed=1)
    )

    duplicated_log = log.union(log).repartition(3)
    assert sampled_rows == collect_sorted(
        attendance.sample_days_by_department(duplicated_log, employees, 0.5, 1)
    )
    assert sampled_rows != collect_sorted(
        attendance.sample_days_by_department(log, employees, 0.5, seed=2)
    )
    population = collect_sorted(attendance.sample_days_by_department(log, employees, 1))
    assert get_weekday_distribution(sampled_rows) == pytest.approx(
        get_weekday_distribution(population), abs=0.05
    )
