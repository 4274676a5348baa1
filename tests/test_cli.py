"""Tests for running jobs, streams and queries from the command line."""

import pytest

from deskhours.cli import main
from deskhours.plans import catalogue
from deskhours.settings import PASSWORD_VARIABLE, Settings
from deskhours.streaming.commands import STREAM_JOBS, run_stream
from deskhours.streaming.job import StreamJob
from tests.support import (
    at,
    collect_as_dict,
    make_log_df,
    make_samples,
)


@pytest.fixture
def log_path(spark, tmp_path):
    path = tmp_path / "activity_samples.parquet"
    make_log_df(spark, make_samples("ann", "2024-01-01 09:30", "1000")).write.parquet(
        str(path)
    )
    return path


def test_job_merges_config_file_environment_and_overrides(
    spark, tmp_path, log_path, monkeypatch
):
    config_path = tmp_path / "deskhours.toml"
    config_path.write_text(f"""
        log.path = "{log_path}"
        reports.path = "{tmp_path}/reports"
        rules.min_idle_run = 9
        [database]
        url = "jdbc:derby:"
        name = "memory:command_line"
        user = "app"
        options.create = true
    """)
    # Dummy password for this test only.
    monkeypatch.setenv(PASSWORD_VARIABLE, "made-up")

    main(
        [
            "job",
            "idle-hours",
            "--config",
            str(config_path),
            "--set",
            "rules.min_idle_run=3",
        ]
    )

    report = spark.read.json(f"{tmp_path}/reports/idle_hours.json")
    assert collect_as_dict(report.select("username", "idle_hours")) == {"ann": 0.25}


def test_stream_processes_available_data_and_terminates(spark, tmp_path, log_path):
    path_args = [
        f"--set=stream.samples={log_path}",
        f"--set=stream.path={tmp_path}/job",
    ]

    main(["stream", "attendance-board", *path_args])

    assert spark.read.parquet(f"{tmp_path}/job/board").first().samples == 4


@pytest.mark.parametrize("name", STREAM_JOBS)
def test_every_stream_can_be_built_from_settings(
    spark, awkward_dir, tmp_path, monkeypatch, name
):
    flows = []
    monkeypatch.setattr(
        StreamJob, "run", lambda job, *sources, **_: flows.extend(job.flows(*sources))
    )
    source_paths = dict.fromkeys(
        ["stream.samples", "stream.corrections", "csv.path"], tmp_path
    )
    job_paths = {"stream.path": tmp_path / "job", "staff.path": awkward_dir}

    run_stream(spark, name, Settings(source_paths, job_paths))

    assert flows and all(flow.stream.isStreaming for flow in flows)


def test_query_writes_result(spark, tmp_path, log_path):
    main(
        [
            "query",
            "late_count",
            "--data",
            str(log_path.parent),
            "--output",
            f"{tmp_path}/late",
        ]
    )

    assert collect_as_dict(spark.read.parquet(f"{tmp_path}/late")) == {"ann": 1}


@pytest.mark.parametrize("value", ["0", "six"])
def test_invalid_setting_error_includes_name(value):
    with pytest.raises(ValueError, match="days"):
        Settings({"rules.days": value}).rules()


def test_query_accepts_parameters(spark, tmp_path, log_path):
    path_args = ["--data", str(log_path.parent), "--output", f"{tmp_path}/hourly"]

    main(
        [
            "query",
            "log_retention_rollup",
            *path_args,
            "--set",
            "cutoff=2024-01-01T09:40",
        ]
    )

    assert spark.read.parquet(f"{tmp_path}/hourly").first().samples == 2


@pytest.mark.parametrize("name", ["late_count", "linked_accounts", "audit_day_sample"])
def test_unknown_parameter_error_includes_name(name):
    with pytest.raises(ValueError, match="no parameter colour"):
        catalogue.parameters(name, {"colour": "red"})
