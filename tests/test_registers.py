"""Tests for settings-driven jobs that write lookup tables and models to their own paths."""

import json
from datetime import date

import pytest

from deskhours.analyses import attendance
from deskhours.jobs.commands import COMMANDS
from deskhours.settings import Settings
from deskhours.sources import tables
from deskhours.sources.day_table import DayPartitionedTable
from tests.awkward_tables import KIOSK
from tests.support import (
    collect_as_dict,
    data_file_mtimes,
    make_log_df,
    collect_sorted,
    sample,
)


@pytest.fixture
def run(spark, awkward_dir, tmp_path):
    """Run a job on the edge-case tables, optionally using the given samples as the log."""

    def run_job(name, config, samples=None):
        log_path = tables.table_path(awkward_dir, "activity_samples")
        if samples is not None:
            log_path = str(tmp_path / "log")
            make_log_df(spark, samples).write.parquet(log_path, "overwrite")
        input_paths = {"log.path": log_path, "staff.path": awkward_dir}
        return COMMANDS[name](spark, Settings(input_paths, config))

    return run_job


def test_person_mapping_is_overwritten_and_shared_logins_do_not_link_accounts(
    spark, run, tmp_path
):
    def count_kiosk_accounts(shared_logins):
        path = str(tmp_path / "persons")
        run(
            "person-mapping",
            {"persons": {"path": path, "shared_logins": shared_logins}},
        )
        mapping_df = spark.read.parquet(path)
        (kiosk_row,) = mapping_df.filter(mapping_df.username == KIOSK).collect()
        return kiosk_row.accounts

    assert count_kiosk_accounts([]) > 1
    assert count_kiosk_accounts([KIOSK]) == 1


def test_workstation_history_is_overwritten(spark, run, tmp_path):
    path = str(tmp_path / "holders")

    for user in ("ann", "bo"):
        run("workstation-history", {"holders.path": path}, [sample(user, "2024-01-01")])

    assert collect_sorted(
        spark.read.parquet(path).select("workstation", "username")
    ) == [("ws", "bo")]


def test_attendance_register_overwrites_only_requested_day(spark, run, tmp_path):
    path = tmp_path / "register"
    tuesday = date(2024, 2, 20)
    run("attendance-register", {"register.path": path})
    register = DayPartitionedTable(spark, str(path))
    rows_before = collect_sorted(register.read([tuesday]))
    monday_mtimes = data_file_mtimes(path / "day=2024-02-19")

    single_day_config = {"path": path, "first_day": tuesday, "last_day": tuesday}
    run(
        "attendance-register",
        {"register": single_day_config},
        [sample("stranger", "2024-02-20")],
    )

    rows_after = collect_sorted(register.read([tuesday]))
    assert len(rows_after) == len(rows_before)
    assert "present" in {row[2] for row in rows_before} - {row[2] for row in rows_after}
    assert monday_mtimes and data_file_mtimes(path / "day=2024-02-19") == monday_mtimes


def test_earlier_sketches_are_retained_when_log_is_replaced(spark, run, tmp_path):
    path = str(tmp_path / "sketches")
    run(
        "user-sketches",
        {"sketches.path": path},
        [sample(u, "2024-01-01") for u in ("ann", "bo")],
    )

    new_samples = [sample(user, "2024-01-09") for user in ("bo", "cy")] + [
        sample("di", "2024-01-01")
    ]
    run(
        "user-sketches",
        {"sketches": {"path": path, "first_day": "2024-01-02"}},
        new_samples,
    )

    assert collect_sorted(
        attendance.estimate_users(DayPartitionedTable(spark, path).read())
    ) == [
        (date(2024, 1, 1), 2, 2, 2),
        (date(2024, 1, 9), 2, 2, 3),
    ]


def test_rejects_output_path_containing_input_log(run, tmp_path):
    with pytest.raises(ValueError, match="lie in one another"):
        run(
            "workstation-history",
            {"holders.path": tmp_path},
            [sample("ann", "2024-01-01")],
        )

    assert data_file_mtimes(tmp_path / "log")


@pytest.mark.parametrize(
    ("job", "model"),
    [
        ("simulated-input", "model"),
        ("late-arrival-model", "model"),
        ("activity-states", "model.json"),
    ],
)
def test_saved_model_scores_new_data_without_retraining(run, tmp_path, job, model):
    output_dir = tmp_path / "job"
    config = {"path": output_dir, "first_unseen_day": "2024-03-11"}
    run(job, {"model": config})
    model_mtime = (output_dir / model).stat().st_mtime_ns

    scored_df = run(
        job, {"model": {**config, "retrain": False}}, [sample("newcomer", "2024-04-01")]
    )

    assert [row.username for row in scored_df.collect()] == ["newcomer"]
    assert (output_dir / model).stat().st_mtime_ns == model_mtime
    if model == "model":
        assert (
            json.loads((output_dir / "quality.json").read_text())["area_under_roc"]
            is None
        )


def test_pattern_and_forecast_jobs_write_summaries(spark, run, tmp_path):
    config = {"model": {"path": tmp_path, "first_unseen_day": "2024-03-11"}}

    users_df = run("work-patterns", config)
    forecasts_df = run("headcount-forecast", config)

    clusters_df, errors_df = (
        spark.read.parquet(f"{tmp_path}/{name}") for name in ("clusters", "errors")
    )
    cluster_sizes = collect_as_dict(users_df.groupBy("cluster_id").count())
    assert collect_as_dict(clusters_df.select("cluster_id", "users")) == cluster_sizes
    assert collect_sorted(errors_df.select("site")) == collect_sorted(
        forecasts_df.select("site").distinct()
    )
