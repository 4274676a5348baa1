"""Boundary tests for the analyses, using small inputs and hand-computed expected results.

All names and malformed lines are synthetic. 1 January 2024 is a Monday.
"""

from datetime import date, datetime, timedelta

import pytest

from deskhours.plans import catalogue
from tests import awkward_tables
from tests.support import (
    CSV_HEADER,
    assert_same_rows,
    at,
    make_correction,
    make_csv_line,
    sample,
    make_samples,
)


@pytest.fixture
def check(spark, tmp_path):
    """Run a query on the given table rows and assert its result. Other tables are empty."""

    def assert_query_result(name, expected, *parameters, log=(), **tables):
        awkward_tables.write(tmp_path, {"activity_samples": log, **tables})
        result = catalogue.get_queries()[name](spark, str(tmp_path), *parameters)
        assert_same_rows(result.collect(), expected)

    return assert_query_result


def jan(day, time_of_day=None):
    return at(f"2024-01-{day:02} {time_of_day}") if time_of_day else date(2024, 1, day)


def make_workday_samples(user, day, hours):
    login = at(f"{day} 04:00")
    return [sample(user, login), sample(user, login + timedelta(hours=hours))]


def make_employees(
    *users, site="north", department="sales", team="red", hired=None, left=None, first=1
):
    return [
        (employee_id, user, site, department, team, None, hired, left)
        for employee_id, user in enumerate(users, first)
    ]


def make_calendar(num_days):
    return [
        ("north", jan(day), jan(day).weekday() < 5) for day in range(1, num_days + 1)
    ]


def make_file_lines(file_name, *lines):
    return [
        (file_name, line_number, line)
        for line_number, line in enumerate([CSV_HEADER, *lines], 1)
    ]


def test_flexitime_balance_is_clamped_to_both_limits_across_month_end(check):
    days = [jan(30), jan(31), date(2024, 2, 1), date(2024, 2, 5)]
    hours = {"eager": [18, 18, 9, 0], "brief": [0, 0, 0, 10]}
    log = [
        row
        for user in hours
        for day in zip(days, hours[user])
        for row in make_workday_samples(user, *day)
    ]
    expected = [
        ("eager", days[0], 64800, 36000, 0),
        ("eager", days[1], 64800, 72000, 0),
        ("eager", days[2], 32400, 72000, 3600),
        ("eager", days[3], 0, 43200, 0),
        ("brief", days[0], 0, -28800, 0),
        ("brief", days[1], 0, -57600, 0),
        ("brief", days[2], 0, -72000, -14400),
        ("brief", days[3], 36000, -64800, 0),
    ]
    check("flexitime_balance", expected, log=log)


def test_mirrored_accounts_require_80_percent_similarity_and_50_shared_samples(check):
    day_and_count = {"a": (1, 100), "b": (1, 80), "c": (2, 100), "d": (2, 79)}
    day_and_count |= {"e": (3, 50), "f": (3, 50), "g": (4, 50), "h": (4, 49)}
    log = [
        row
        for user, (d, n) in day_and_count.items()
        for row in make_samples(user, jan(d, "08:00"), "1" * n)
    ]
    check("mirrored_accounts", [("a", "b", 80, 0.8), ("e", "f", 50, 1.0)], log=log * 2)


def test_elapsed_active_time_is_split_at_midnight(check):
    log = [sample("ann", jan(1, "23:56:00.9")), sample("ann", jan(1, "23:58"), 0.0)]
    log += [sample("bo", jan(1, "23:55"))]
    expected = [
        ("ann", jan(1), 240, 240),
        ("ann", jan(2), 180, 60),
        ("bo", jan(1), 300, 300),
    ]
    check("elapsed_active_time", expected, log=log)


def test_absence_streak_spans_leave_and_weekend_despite_samples(check):
    check(
        "absence_spells",
        [(1, jan(3), jan(8), 3, jan(9)), (1, jan(10), jan(10), 1, None)],
        log=[sample("ann", jan(day, "09:00")) for day in (2, 4, 6, 9)],
        employees=make_employees("ann", hired=jan(2), left=jan(10)),
        work_calendar=make_calendar(12),
        leave_requests=[
            (1, "ann", jan(4), jan(4), "approved"),
            (2, "ann", jan(5), None, None),
        ],
    )


def test_overtime_compares_logged_slots_with_shifts_excluding_leave(check):
    times = [jan(1, "09:00"), jan(1, "09:04:59"), jan(1, "09:05"), jan(7, "23:59:59")]
    check(
        "weekly_overtime",
        [(1, jan(1), 480 + 480 + 60 + 60, 15, -1065), (1, jan(8), 0, 0, 0)],
        log=[sample("ann", time, 0.0) for time in times],
        employees=make_employees("ann"),
        work_calendar=make_calendar(8),
        shift_assignments=[(1, "ann", jan(3), 540, 300), (2, "ann", jan(3), 540, 60)],
        leave_requests=[(1, "ann", jan(5), None, "approved")],
    )


def test_session_spans_midnight_and_gap_of_exactly_30_minutes(check):
    first = jan(1, "23:45")
    second = jan(2, "00:15")
    third = jan(2, "00:45:00.000001")
    log = [*[sample("ann", first)] * 2, sample("ann", second, 0.0, workstation="other")]
    log += [sample("ann", third, workstation=None)]
    expected = [("ann", first, second, 3, 2, 2), ("ann", third, third, 1, 1, 0)]
    check("work_sessions", expected, log=log)


def test_heatmap_wraps_from_sunday_to_monday(check):
    log = [sample("ann", jan(7, "23:59:59.9")), sample("ann", None)]
    log += [sample("ann", jan(1, "00:00")), *[sample(None, jan(8, "00:59"), None)] * 3]
    populated = {(7, 23): (1, 1, 1, 1.0), (1, 0): (4, 1, 2, 0.25)}
    cells = [(day, hour) for day in range(1, 8) for hour in range(24)]
    check(
        "activity_heatmap",
        [(*c, *populated.get(c, (0, 0, 0, None))) for c in cells],
        log=log,
    )


def test_employment_period_includes_hire_and_termination_dates(check):
    def make_expected_row(user, day, finding):
        return user, jan(day), finding, 1, jan(day, "09:00"), jan(day, "09:00")

    log = [sample("ann", jan(day, "09:00")) for day in (1, 2, 3, 4)]
    log += [sample("guest", jan(1, "09:00")), sample("quiet", jan(1, "09:00"), 0.0)]
    findings = [(1, "before_hire"), (3, "on_leave"), (4, "after_leaving")]
    check(
        "activity_outside_employment",
        [
            *(make_expected_row("ann", *finding) for finding in findings),
            make_expected_row("guest", 1, "not_on_roster"),
        ],
        log=log,
        employees=make_employees("ann", hired=jan(2), left=jan(3)),
        leave_requests=[(1, "ann", jan(3), None, "approved")],
    )


def test_application_names_are_trimmed_and_ascii_lowercased(check):
    log = [
        sample("ann", None, app=name) for name in (" MAIL ", "mail", "mail", "Écran")
    ] * 3
    log += [sample(None, None, app=" ")] * 6 + [sample("ann", None, 0.0, app="unused")]
    expected = [
        ("sales", "mail", 0.75, 1, 0.75),
        ("sales", "Écran", 0.25, 1, 0.25),
        (None, None, 0.5, 0, 1.0),
    ]
    check("application_usage", expected, log=log, employees=make_employees("ann"))


def test_arrival_trend_requires_five_days_and_regresses_on_calendar_date(check):
    log = [sample("ann", jan(day, f"09:{day - 1:02}")) for day in (1, 2, 3, 4, 10)]
    log += [sample("bo", jan(day, "09:00")) for day in (1, 2, 3, 4, 4)]
    check("arrival_trend", [("ann", 5, 60.0, 32580.0, 32940.0)], log=log)


def test_cleaned_log_keeps_null_timestamp_users_and_excludes_corrected_clock_resets(
    check,
):
    clock_reset_sample = sample("ann", "2001-01-01", received="2024-01-01")
    log = [
        *make_samples("ann", jan(1, "09:00"), "1000001") * 2,
        clock_reset_sample,
        sample("undated", None),
    ]
    check(
        "cleaned_log_reports",
        [("ann", 0.0, 6.0, 1.0, 0, None, 0), ("undated", 0.0, None, None, 0, None, 1)],
        log=log,
        sample_corrections=[
            make_correction(1, "2024-01-02", "ann", "2001-01-01", keyboard=5.0),
            make_correction(2, "2024-01-02", "ann", jan(1, "15:00"), keyboard=5.0),
        ],
    )


def test_concurrent_logins_require_active_samples_in_same_slot(check):
    workstations = {
        "09:04:59": "a",
        "09:05": "b",
        "09:10": "ab",
        "09:15": "ab",
        "09:20": "aa",
    }
    log = [
        sample("ann", jan(1, time), workstation=ws)
        for time in workstations
        for ws in workstations[time]
    ]
    log += [sample("ann", jan(1, "09:15"), 0.0, workstation="c")]
    check("concurrent_logins", [("ann", jan(1), 2, 2, jan(1, "09:10"))], log=log)


def test_restates_only_days_changed_by_corrections(check):
    start, end = jan(1, "09:00"), jan(1, "09:25")
    check(
        "corrected_days_restatement",
        [
            ("ann", jan(1), start, start, end, end, 6, 0),
            ("bo", jan(1), start, None, start, None, 0, None),
        ],
        log=[
            *make_samples("ann", start, "000000"),
            sample("bo", start),
            sample("cy", start),
        ],
        sample_corrections=[
            make_correction(1, "2024-01-02", "ann", start, delete=True),
            make_correction(2, "2024-01-02", "ann", start, keyboard=1.0),
            make_correction(3, "2024-01-02", "bo", start, delete=True),
            make_correction(4, "2024-01-02", "cy", start, keyboard=9.0),
        ],
    )


def test_csv_audit_counts_each_line_in_first_matching_category(check):
    event_time = jan(1, "09:00")
    valid_line = make_csv_line(str(event_time), "ann")
    bad_counter_line = make_csv_line(str(event_time), "ann", "err")
    lines = make_file_lines(
        "a",
        valid_line,
        valid_line,
        "",
        valid_line + ",",
        make_csv_line("soon", "ann", "err"),
        bad_counter_line,
    )
    expected = [
        ("a", 2, 1, 1, 1, 2, 1, event_time, event_time),
        ("b", 1, 0, 0, 0, 1, 1, event_time, event_time),
        ("c", 1, 0, 0, 0, 0, 0, None, None),
    ]
    check(
        "csv_file_audit",
        expected,
        log_file_lines=lines + make_file_lines("b", valid_line) + make_file_lines("c"),
    )


def test_top_idle_users_include_ties_at_rank_ten(check):
    run_lengths = {f"user{n}": 20 - n for n in range(1, 11)} | {
        "tied": 10,
        "twelfth": 9,
    }
    log = [
        row
        for user, n in run_lengths.items()
        for row in make_samples(user, jan(1, "09:00"), "0" * n)
    ]
    expected = [(jan(1), f"user{n}", 20 - n, n) for n in range(1, 11)] + [
        (jan(1), "tied", 10, 10)
    ]
    check(
        "daily_top_idle_users",
        expected,
        log=log + make_samples("five", jan(2, "09:00"), "00000"),
    )


def test_tied_peers_share_rank_and_median_is_interpolated(check):
    hours = {"a": 0.5, "b": 1, "c": 4, "d": 4, "e": 2}
    check(
        "department_peer_ranking",
        [
            (1, "sales", 1800, 4, 0.0, 9000.0),
            (2, "sales", 3600, 3, 0.25, 9000.0),
            (3, "sales", 14400, 1, 0.5, 9000.0),
            (4, "sales", 14400, 1, 0.5, 9000.0),
            (6, None, 7200, 1, 0.0, 7200.0),
        ],
        log=[
            row
            for user in hours
            for row in make_workday_samples(user, jan(1), hours[user])
        ],
        employees=make_employees(*"abcd", "absent")
        + make_employees("e", department=None, first=6),
    )


def test_event_reports_accept_column_mapping_and_rule_parameters(check):
    event_types = {
        "09:00": "signup",
        "10:00": "view",
        "11:00": "Click",
        "12:00": "click",
    }
    events = [
        (jan(1, time), 7, event_type, 1.0) for time, event_type in event_types.items()
    ]
    check("event_log_reports", [("7", 0.17, 3.0, 0.09)], events=events)
    custom_params = "ts", "-user_id", "int(event_type = 'view')", "0", 1, 1
    check("event_log_reports", [("-7", 0.25, 3.0, 2.75)], *custom_params, events=events)
    with pytest.raises(ValueError, match="moment"):
        check("event_log_reports", [], "moment", events=events)


def test_grace_period_cutoff_uses_microsecond_precision(check):
    times = ["09:00", "09:05", "09:05:00.000001", "10:00"]
    log = [
        sample("ann" if n < 3 else None, jan(n + 1, time))
        for n, time in enumerate(times)
    ]
    late_stats = {0: (3, 2, 0.75), 5: (2, 2, 0.5), 60: (0, 0, 0.0)}
    expected = [
        (grace, *late_stats.get(grace, (1, 1, 0.25)))
        for grace in (0, 5, 10, 15, 30, 60)
    ]
    check("grace_period_comparison", expected, log=log)


def test_idle_thresholds_are_inclusive(check):
    log = make_samples("ann", jan(1, "09:00"), "000100000000") + make_samples(
        "bo", jan(1, "09:00"), "0" * 9
    )
    expected = [
        *[(3, "ann", 0.92, 1), (3, "bo", 0.75, 2)],
        *[(6, "ann", 0.67, 2), (6, "bo", 0.75, 1)],
        *[(9, "ann", 0.0, 2), (9, "bo", 0.75, 1)],
        *[(12, "ann", 0.0, 1), (12, "bo", 0.0, 1)],
    ]
    check("idle_threshold_comparison", expected, log=log)


def test_late_streak_requires_three_late_days_and_skips_absences(check):
    times = {
        1: "09:00:00.5",
        2: "09:01",
        9: "09:02",
        10: "09:00",
        11: "10:00",
        12: "10:00",
    }
    log = [sample("ann", jan(*arrival)) for arrival in times.items()]
    log += [sample("bo", jan(day, "09:00:01")) for day in (1, 2, 3)]
    expected = [
        ("ann", jan(1), jan(9), 3, 180, False),
        ("bo", jan(1), jan(3), 3, 3, True),
    ]
    check("late_streaks", expected, log=log)


def test_table_and_csv_are_reconciled_by_value_on_csv_dates(check):
    event_time = jan(1, "09:00")
    log = [sample(user, event_time) for user in ("same", "differs", "table", "")]
    counters = {"same": "1.00", "differs": "err", "files": "1"}
    findings = {
        "differs": "counters_differ",
        "table": "only_in_table",
        "files": "only_in_files",
    }
    check(
        "log_forms_reconciliation",
        [(user, "ws", event_time, finding) for user, finding in findings.items()],
        log=[*log, sample("another day", jan(2, "09:00"))],
        log_file_lines=make_file_lines(
            "a",
            *(make_csv_line(str(event_time), *fields) for fields in counters.items()),
        ),
    )


def test_quality_profile_counts_row_under_every_failed_check(check):
    now = jan(2, "09:00")
    log = [
        *[sample("ann", jan(1, "09:00"), received=now)] * 3,
        sample("ann ", jan(1, "08:59:59.999999"), None, -1.0, received=now),
        sample("", jan(2, "09:00:00.000001"), received=now),
        sample(None, None, received=now),
    ]
    check("log_quality_profile", [(jan(2), 6, 1, 2, 1, 1, 1, 1, 1, 2)], log=log)


def test_machine_without_input_is_busy_at_25_percent_cpu(check):
    readings = [("0", "25"), ("err", "24.5"), ("3", "80"), ("0", "n/a")]
    lines = [
        make_csv_line("2024-01-01 09:00:00", "ann", keyboard, cpu=cpu)
        for keyboard, cpu in readings
    ]
    expected = [("ws", 3, 2, 1, 80.0, 24.75)]
    check(
        "machine_load_without_input",
        expected,
        log_file_lines=make_file_lines("a", *lines),
    )


def test_rollup_distinguishes_null_team_from_subtotal(check):
    totals = (1, 1, 0.5, 6)
    check(
        "organisation_rollup",
        [
            (3, "north", "sales", "red", 1, *totals),
            (3, "north", "sales", None, 1, 0, 0, 0.0, 0),
            (2, "north", "sales", None, 2, *totals),
            (1, "north", None, None, 2, *totals),
            (0, None, None, None, 2, *totals),
        ],
        log=[
            *make_samples("ann", jan(1, "09:30"), "1000000"),
            sample("guest", jan(1, "10:00")),
        ],
        employees=make_employees("ann") + make_employees("bo", team=None, first=2),
    )


def test_person_attendance_merges_linked_accounts_except_via_kiosk(check):
    kiosk = awkward_tables.KIOSK
    check(
        "person_attendance",
        [("a", 2, 3.0, 0, 1), ("d", 1, 0.0, 1, 1)],
        log=[
            sample("b", jan(1, "09:00")),
            sample("c", jan(1, "12:00")),
            sample("d", jan(2, "10")),
        ],
        account_links=[(1, "b", "a"), (2, "a", "c"), (3, "c", kiosk), (4, kiosk, "d")],
    )


def test_rolling_window_spans_seven_calendar_days(check):
    hours = {1: 2, 7: 3, 8: 1, 22: 5}
    expected = [
        ("ann", jan(1), 2.0, 1, 0.0, None),
        ("ann", jan(7), 5.0, 2, 0.0, None),
        ("ann", jan(8), 4.0, 2, 2.0, 2.0),
        ("ann", jan(22), 5.0, 1, 0.0, None),
    ]
    log = [
        row
        for day in hours
        for row in make_workday_samples("ann", jan(day), hours[day])
    ]
    check("rolling_weekly_hours", expected, log=log)


def test_short_rest_is_at_least_4_and_under_11_hours(check):
    times = [jan(1, "00:00:01"), jan(1, "04:00:00.9"), jan(1, "08:00"), jan(1, "19:00")]
    times += [jan(2, "05:59:59")]
    check(
        "short_rest_periods",
        [(1, times[1], times[2], 14400), (1, times[3], times[4], 39599)],
        log=[
            *(sample("ann", time) for time in times),
            sample("ann", jan(1, "06:00"), 0.0),
        ],
        employees=make_employees("ann"),
    )


def test_peak_occupancy_breaks_ties_by_earliest_slot(check):
    users_by_time = {"09:04:59": "aa", "09:05": "b", "09:10": "ab", "09:15": "bc"}
    check(
        "site_peak_occupancy",
        [(None, jan(1), 3, 2, jan(1, "09:10"))],
        log=[
            sample(user, jan(1, time))
            for time in users_by_time
            for user in [*users_by_time[time], "guest"]
        ],
        employees=make_employees(*"abc", site=None),
    )


def test_average_team_overlap_includes_absent_teammates(check):
    check(
        "team_time_together",
        [
            (1, "red", 2, 15, 10, 2.5),
            (2, "red", 2, 5, 0, 2.5),
            (3, "red", 2, 0, 0, 0.0),
            (4, "solo", 0, 0, 0, None),
        ],
        log=[
            *make_samples("a", jan(1, "09:00"), "101"),
            sample("b", jan(1, "09:09:59")),
        ],
        employees=make_employees(*"abc")
        + make_employees("d", team="solo", first=4)
        + make_employees("e", team=None, first=5),
    )


def test_samples_without_username_are_attributed_to_sole_workstation_user(check):
    users_by_ws = {
        "one": ["ann", "", None],
        "two": ["ann", "bo", None],
        "none": [None],
        "clean": ["ann"],
    }
    log = [
        sample(user, jan(1, "09:00"), workstation=ws)
        for ws in users_by_ws
        for user in users_by_ws[ws]
    ]
    expected = {"one": (2, 1, "ann"), "two": (1, 2, None), "none": (1, 0, None)}
    check(
        "unnamed_sample_attribution",
        [(ws, jan(1), *expected[ws]) for ws in expected],
        log=log,
    )


def test_night_hours_run_from_10pm_to_6am_on_working_days_only(check):
    times = [jan(1, time) for time in ("05:59:59", "06:00", "21:59:59", "22:00")]
    times += [jan(6, "23:00")]
    check(
        "unsocial_hours",
        [(1, jan(1), 25, 10, 5)],
        log=[
            *(sample("ann", time) for time in times),
            sample("ann", jan(1, "03:00"), 0.0),
        ],
        employees=make_employees("ann"),
        work_calendar=make_calendar(7),
    )


def test_missed_break_requires_over_six_hours_with_no_gap_over_30_minutes(check):
    def make_half_hourly_samples(user, offsets):
        return [
            sample(user, datetime(2024, 1, 1, 8) + n * timedelta(minutes=30))
            for n in offsets
        ]

    log = make_half_hourly_samples("long", range(14)) + make_half_hourly_samples(
        "exact", range(13)
    )
    log += make_half_hourly_samples("rested", [*range(7), *range(8, 16)])
    expected = [(1, jan(1, "08:00"), jan(1, "14:30"), 23400)]
    check(
        "missed_breaks",
        expected,
        log=log,
        employees=make_employees("long", "exact", "rested"),
    )


def test_arrival_outlier_exceeds_30_minutes_and_five_median_absolute_deviations(check):
    times = {
        "steady": ["09:00", "09:00", "09:00", "09:30", "08:29:59"],
        "loose": ["08:50", "09:00", "09:10", "09:50", "08:50"],
        "new": ["09:00", "09:00", "09:00", "15:00"],
    }
    log = [
        sample(user, jan(*arrival))
        for user in times
        for arrival in enumerate(times[user], 1)
    ]
    check("unusual_arrivals", [("steady", jan(5), 30599, 32400.0, 0.0)], log=log)


def test_primary_username_variant_is_chosen_by_frequency_then_sort_order(check):
    composed, decomposed = "ré", "ré"
    names = ["ann", "ann", " ANN", composed, decomposed, "single", "", " ", None]
    expected = [("ann", "ann", 2, True), (" ANN", "ann", 1, False)]
    expected += [(decomposed, composed, 1, True), (composed, composed, 1, False)]
    check("username_variants", expected, log=[sample(name, None) for name in names])


def test_users_with_only_null_timestamps_are_absent_every_day(check):
    log = [sample("ann", jan(6, "09:00")), sample(None, jan(6, "09:00:00.5"))]
    log += [sample("ann", "2001-01-01"), sample("undated", None)]
    expected = [(jan(6), 2, 1, 1, 2), (date(2001, 1, 1), 1, 0, 2, 2)]
    check("working_days_headcount", expected, log=log)


def test_clock_faults_require_skew_over_one_minute_ahead_or_one_year_behind(check):
    now = jan(1, "09:00")
    event_times = {
        "sound": [jan(1, "09:01"), "2023-01-01 09:00"],
        "fast": [jan(1, "09:01:01"), now],
        "reset": ["2023-01-01 08:59:59"],
    }
    log = [
        sample("ann", time, workstation=ws, received=now)
        for ws in event_times
        for time in event_times[ws]
    ]
    expected = [("fast", jan(1), 2, 1, 61, 0), ("reset", jan(1), 1, 0, None, 1)]
    check("workstation_clock_faults", expected, log=log)
