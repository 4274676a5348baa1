"""Tests for streaming jobs across micro-batches: interim results, restarts and state eviction."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from deskhours.plans import catalogue
from deskhours.sources import folders
from deskhours.sources.day_table import DayPartitionedTable
from deskhours.streaming import feeds, stores
from deskhours.streaming.attendance import (
    AttendanceBoard,
    CsvLatenessTracker,
    NoShowAlerts,
    SitePresence,
)
from deskhours.streaming.ingest import CorrectionMatching, SampleIngest
from deskhours.streaming.job import stopping
from deskhours.streaming.monitoring import (
    IdleAlerts,
    SilentWorkstations,
    WorkstationSessions,
)
from deskhours.streaming.replay import replay
from deskhours.streaming.stores import BatchPartitionedTable
from tests.support import (
    assert_same_rows,
    at,
    collect_as_dict,
    make_correction,
    make_corrections_df,
    make_csv_line,
    data_file_mtimes,
    make_df,
    make_log_df,
    collect_sorted,
    sample,
    make_samples,
    connect_duckdb,
    inject_crash,
    write_csv,
)


@pytest.fixture
def spark(spark):
    """Use two state partitions, which is enough for these tests and starts much faster."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    return session


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "job")


@pytest.fixture
def send(spark, tmp_path):
    """Append samples to the input, run the job on all available data and return its result."""
    input_dir = str(tmp_path / "inbox")

    def append_and_run(job, *rows):
        if rows:
            make_log_df(spark, rows).coalesce(1).write.parquet(input_dir, "append")
        job.run(feeds.samples(spark, input_dir))
        return job.result()

    return append_and_run


def on_monday(time_str):
    return at(f"2024-01-01 {time_str}")


def test_ingest_deduplicates_and_tolerates_clock_skew(spark, folder, send):
    job = SampleIngest(spark, folder)
    first_sample = sample("ann", on_monday("09:00"))
    future_sample = sample("fast", "2031-01-01", received=on_monday("09:00"))
    send(job, first_sample, first_sample, future_sample, sample("undated", None))
    next_day = "2024-01-02 09:00"
    send(job, sample("ann", first_sample[0], received=next_day), sample("bo", next_day))

    ingested_df = send(
        job,
        sample("ann", first_sample[0], received="2024-01-09"),
        sample("fast", future_sample[0], received="2024-01-09"),
    )

    assert sorted(row.username for row in ingested_df.collect()) == [
        "ann",
        "bo",
        "fast",
    ]
    assert collect_as_dict(job.quarantine.read().select("username", "reason")) == {
        "undated": "undated",
        "ann": "too_late",
    }
    state_df = spark.read.format("statestore").load(f"{folder}/checkpoints/samples")
    assert [row.key.username for row in state_df.collect()] == ["fast"]


def test_ingest_deduplicates_with_one_state_entry_per_hour(spark, folder, send):
    job = SampleIngest(spark, folder)
    hour_samples = make_samples(None, on_monday("09:00"), "10n" * 4, app=None)
    near_duplicate = sample(
        None, on_monday("09:00"), 7.0, app=None, received=on_monday("09:59")
    )
    send(job, *hour_samples[:8], *hour_samples[:3])
    send(job, *hour_samples[2:], near_duplicate, near_duplicate)

    ingested_df = send(job, *hour_samples)

    assert_same_rows(
        ingested_df.collect(),
        make_log_df(spark, [*hour_samples, near_duplicate])
        .select(*ingested_df.columns)
        .collect(),
    )
    assert (
        spark.read.format("statestore").load(f"{folder}/checkpoints/samples").count()
        == 1
    )


def test_ingest_is_idempotent_on_batch_retry(spark, folder, send, monkeypatch):
    job = SampleIngest(spark, folder)
    inject_crash(monkeypatch, job.samples, "write", 1, afterwards=True)
    with pytest.raises(StreamingQueryException):
        send(job, *make_samples("ann", on_monday("09:00"), "11"))

    assert send(SampleIngest(spark, folder)).count() == 2


def test_attendance_board_applies_late_data_and_recovers_from_crash(
    spark, folder, send, monkeypatch
):
    assert (
        send(AttendanceBoard(spark, folder), sample("ann", on_monday("09:30")))
        .first()
        .is_late
    )
    inject_crash(monkeypatch, folders, "write_note", 2)
    delayed_sample = sample("ann", on_monday("08:30"), received="2024-06-01")
    with pytest.raises(StreamingQueryException):
        send(AttendanceBoard(spark, folder), delayed_sample)

    board_df = send(AttendanceBoard(spark, folder))

    assert collect_sorted(board_df.select("span_hours", "samples", "is_late")) == [
        (1.0, 2, False)
    ]


def test_new_csv_file_retracts_late_day_and_adds_leave(spark, folder, tmp_path):
    def process_csv(name, *lines):
        write_csv(tmp_path / "csv" / name, *lines)
        job = CsvLatenessTracker(spark, folder)
        job.run(feeds.read_csv_lines(spark, str(tmp_path / "csv")))
        return collect_sorted(job.result())

    assert process_csv(
        "a/1.csv", make_csv_line("2024-01-01 10:00:00", "ann"), make_csv_line("?", "cy")
    ) == [
        ("ann", 1, 1, 0),
        ("cy", 0, 0, 1),
    ]
    assert process_csv(
        "b/2.csv",
        make_csv_line("2024-01-01 08:00:00", "ann"),
        make_csv_line("2024-01-02 08:00:00", "bo"),
        make_csv_line("?", "bo"),
    ) == [("ann", 1, 0, 1), ("bo", 1, 0, 1), ("cy", 0, 0, 2)]


@pytest.mark.parametrize(
    ("owner", "step", "late_days"),
    [(stores, "store", 1), (DayPartitionedTable, "revise", 2)],
)
def test_csv_report_keeps_malformed_lines_and_stays_consistent_after_crash(
    spark, folder, tmp_path, monkeypatch, owner, step, late_days
):
    # These lines are deliberately malformed.
    write_csv(
        tmp_path / "csv/1.csv",
        make_csv_line("2024-01-01 10:00:00", "ann") + ",x" * 25_000,
        "  ",
    )
    job = CsvLatenessTracker(spark, folder)
    stream_df = feeds.read_csv_lines(spark, str(tmp_path / "csv"))
    job.run(stream_df)
    write_csv(tmp_path / "csv/2.csv", make_csv_line("2024-01-02 10:00:00", "ann"))
    inject_crash(monkeypatch, owner, step, 1, afterwards=True)

    with pytest.raises(StreamingQueryException):
        job.run(stream_df)
    assert collect_sorted(job.result()) == [
        (None, 0, 0, late_days),
        ("ann", late_days, late_days, 0),
    ]

    job.run(stream_df)
    assert collect_sorted(job.result()) == [(None, 0, 0, 2), ("ann", 2, 2, 0)]


def test_idle_alerts_are_raised_retracted_finalized_and_evicted(
    spark, folder, send, monkeypatch
):
    job = IdleAlerts(spark, folder)
    idle_samples = [
        row
        for user in ("ann", "bo")
        for row in make_samples(user, on_monday("09:00"), "000000")
    ]
    assert collect_as_dict(send(job, *idle_samples).select("username", "alert_at")) == {
        "ann": on_monday("09:25"),
        "bo": on_monday("09:25"),
    }

    inject_crash(monkeypatch, BatchPartitionedTable, "write", 1, afterwards=True)
    with pytest.raises(StreamingQueryException):
        send(
            job,
            sample("bo", on_monday("09:12"), received=on_monday("10:12")),
            sample("ann", on_monday("10:15")),
            sample("cy", on_monday("12:00")),
        )
    alerts_df = send(job, sample("cy", "2024-01-03 09:00"))
    assert collect_sorted(alerts_df.select("username", "samples", "cleared_at")) == [
        ("ann", 6, on_monday("10:15"))
    ]

    send(job, sample("cy", "2024-01-03 09:05"))
    assert job.carry.received(4).count() == 2


def test_late_sample_merges_sessions_before_they_are_written(spark, folder, send):
    job = WorkstationSessions(spark, folder)
    unmerged_df = send(
        job, sample("ann", on_monday("09:00")), sample("ann", on_monday("10:00"))
    )
    assert unmerged_df.count() == 2
    assert job.sessions.read().count() == 0

    send(job, sample("ann", on_monday("09:30"), 0.0, received="2024-01-02 09:30"))
    sessions_df = send(job, sample("bo", "2024-01-04"))

    assert collect_sorted(job.sessions.read()) == [
        ("ann", "ws", on_monday("09:00"), on_monday("10:00"), 3, 2)
    ]
    assert sessions_df.count() == 2


def test_site_presence_writes_closed_windows_and_counts_dropped_late_rows(
    spark, folder, send
):
    employees_df = make_df(
        spark, [("ann", "north"), ("bo", "north")], "username string, site string"
    )
    job = SitePresence(spark, folder, employees_df)
    send(
        job,
        *make_samples("ann", on_monday("09:00"), "11"),
        sample("stranger", on_monday("09:00")),
    )

    send(
        job,
        sample("bo", on_monday("09:05"), 0.0, received=on_monday("10:05")),
        sample("bo", on_monday("09:00"), received=on_monday("10:05")),
        sample("bo", on_monday("15:00")),
    )

    window_starts = [on_monday(start) for start in ("08:40", "08:50", "09:00")]
    assert collect_sorted(job.periods.read()) == [
        ("north", start, 3, 2, 1) for start in window_starts
    ]
    assert job.result().count() == 6
    assert job.too_late_rows() == 1


def test_site_presence_does_not_broadcast_closed_windows(
    spark, folder, send, monkeypatch, capsys
):
    employees = [(f"user{n}", "north") for n in range(100)]
    job = SitePresence(
        spark, folder, make_df(spark, employees, "username string, site string")
    )
    original_write = job.periods.write
    monkeypatch.setattr(
        job.periods, "write", lambda *args: args[0].explain() or original_write(*args)
    )

    send(job, sample("user1", on_monday("09:00")), sample("user2", on_monday("15:00")))

    plans = capsys.readouterr().out
    assert "Join" in plans and "Broadcast" not in plans
    assert job.periods.read().count() == 3


def test_no_show_alerts_are_raised_at_deadline_and_resolved_later(spark, folder, send):
    schedule = [
        (n, user, date(2024, 1, 1))
        for n, user in enumerate(["here", "late", "slow", "away"])
    ]
    job = NoShowAlerts(
        spark,
        folder,
        make_df(spark, schedule, "employee_id long, username string, day date"),
    )

    def get_outcomes_after(*rows):
        return collect_as_dict(send(job, *rows).select("employee_id", "outcome"))

    assert get_outcomes_after(sample("here", on_monday("10:00"))) == {}
    assert get_outcomes_after(
        sample(None, None, received=on_monday("10:01"))
    ) == dict.fromkeys([1, 2, 3], "absent")
    assert get_outcomes_after(
        sample("late", on_monday("11:00")),
        sample("slow", on_monday("08:00"), received="2024-01-05"),
    ) == {1: "came_later", 2: "data_delayed", 3: "absent"}


def test_silent_workstation_is_reported_before_it_resumes(spark, folder, send):
    job = SilentWorkstations(spark, folder)

    def send_heartbeat(workstation, time_str):
        heartbeat = sample(
            "ann", None, workstation=workstation, received=on_monday(time_str)
        )
        return collect_sorted(send(job, heartbeat))

    assert send_heartbeat("ws", "09:00") == []
    assert send_heartbeat(None, "09:30") == []
    assert send_heartbeat(None, "09:31") == [("ws", on_monday("09:00"), None)]
    assert send_heartbeat("ws", "11:00") == [
        ("ws", on_monday("09:00"), on_monday("11:00"))
    ]


def test_corrections_match_in_either_arrival_order_across_dst_change(
    spark, tmp_path, monkeypatch
):
    samples_dir = str(tmp_path / "samples")
    corrections_dir = str(tmp_path / "corrections")
    event_time = "2024-03-08 09:00"

    def run_matching(samples, corrections):
        make_log_df(spark, samples).write.parquet(samples_dir, "append")
        make_corrections_df(spark, corrections).write.parquet(corrections_dir, "append")
        job = CorrectionMatching(spark, str(tmp_path / "job"))
        job.run(
            feeds.samples(spark, samples_dir), feeds.corrections(spark, corrections_dir)
        )
        return collect_as_dict(job.result().select("correction_id", "matched_samples"))

    early_correction = make_correction(1, event_time, "bo", event_time)
    assert run_matching(
        [sample("ann", event_time)] * 2, [early_correction, early_correction]
    ) == {1: 0}

    boundary_correction = make_correction(2, "2024-03-11 09:00", "ann", event_time)
    inject_crash(monkeypatch, folders, "write_note", 2)
    with pytest.raises(StreamingQueryException):
        run_matching(
            [sample("bo", event_time, received="2024-03-11 09:00")],
            [boundary_correction],
        )

    too_late_correction = make_correction(3, "2024-03-11 09:00:01", "ann", event_time)
    assert run_matching([], [boundary_correction, too_late_correction]) == {
        1: 1,
        2: 2,
        3: 0,
    }


def test_matching_keeps_no_state_when_no_corrections_arrive(spark, tmp_path):
    input_dirs = str(tmp_path / "samples"), str(tmp_path / "corrections")
    job = CorrectionMatching(spark, str(tmp_path / "job"))

    def append_and_run(samples, corrections):
        make_log_df(spark, samples).write.parquet(input_dirs[0], "append")
        make_corrections_df(spark, corrections).write.parquet(input_dirs[1], "append")
        job.run(
            feeds.samples(spark, input_dirs[0]), feeds.corrections(spark, input_dirs[1])
        )

    append_and_run(
        [sample("ann", "2024-01-01")],
        [make_correction(1, "2024-01-01", "ann", "2024-01-01")],
    )
    append_and_run([sample("ann", "2024-06-01")] * 2, [])
    # Deliberately corrupt the January partition so that any read of it fails.
    for file in data_file_mtimes(tmp_path / "job/seen/received_on=2024-01-01"):
        file.write_text("damaged")
    append_and_run([], [make_correction(2, "2024-06-03", "ann", "2024-06-01")])

    assert collect_as_dict(job.result().select("correction_id", "matched_samples")) == {
        1: 1,
        2: 2,
    }
    assert collect_sorted(job.waiting.received(3).select("correction_id")) == [(2,)]
    assert not (tmp_path / "job/checkpoints/matches/state").exists()


def test_replay_limits_batch_size_and_uses_session_shuffle_partitions(spark, folder):
    job = SampleIngest(spark, folder)

    ingested_df = replay(
        job,
        make_log_df(spark, make_samples("ann", "2024-01-01", "1" * 40)),
        None,
        1,
        10,
    )

    assert ingested_df.count() == 40
    batch_sizes_df = spark.read.parquet(job.samples.path).groupBy("batch").count()
    assert collect_as_dict(batch_sizes_df) == dict.fromkeys(range(4), 10)
    state_dir = Path(folder, "checkpoints/samples/state/0")
    assert {file.parent.name for file in state_dir.glob("*/*.zip")} == {"0", "1"}


def test_file_backlog_is_processed_in_bounded_batches(spark, folder, tmp_path):
    for time_str in ("09:00", "10:00"):
        log_df = make_log_df(spark, [sample("ann", on_monday(time_str))])
        log_df.coalesce(1).write.parquet(f"{tmp_path}/inbox", "append")
    job = AttendanceBoard(spark, folder)

    job.run(feeds.samples(spark, f"{tmp_path}/inbox", batch_bytes=1))

    assert job.board.progress() == {"batch": 1}
    assert job.result().first().samples == 2


@pytest.mark.parametrize("batches", [1, 6])
@pytest.mark.parametrize("name", ["stream_idle_alerts", "stream_silent_workstations"])
def test_stateful_results_are_independent_of_batch_count(
    spark, awkward_dir, name, batches
):
    expected = (
        connect_duckdb(awkward_dir)
        .sql(catalogue.get_sql_definitions()[name])
        .fetchall()
    )

    assert_same_rows(
        catalogue.get_queries()[name](spark, awkward_dir, batches).collect(), expected
    )


def test_job_with_trigger_interval_keeps_processing_new_files(spark, folder, tmp_path):
    (tmp_path / "inbox").mkdir()
    job = AttendanceBoard(spark, folder)
    stream_df = feeds.samples(spark, f"{tmp_path}/inbox")

    with stopping(job.start(stream_df, every="100 milliseconds")) as (query,):
        for time_str in ("09:00", "10:00"):
            make_log_df(spark, [sample("ann", on_monday(time_str))]).write.parquet(
                f"{tmp_path}/upload"
            )
            (tmp_path / "upload").rename(tmp_path / "inbox" / time_str[:2])
            query.processAllAvailable()

    assert collect_sorted(job.result().select("span_hours", "samples")) == [(1.0, 2)]
