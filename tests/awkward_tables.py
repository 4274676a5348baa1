"""Small versions of the standard tables in which nearly every row is an edge case.

All names, timestamps and malformed lines are synthetic test data.
"""

import random
from datetime import date, datetime, time, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import CSV_HEADER, make_csv_line

KIOSK = "frontdesk@corp.example"
# The fullwidth letter sorts before the fox emoji by code point, but after it in UTF-16.
EDGE_CASE_NAMES = [
    "",
    " ",
    " ann",
    "ANN",
    "ann",
    "007",
    "r&d<x>",
    'a, "b"',
    "ré",
    "ré",
    "ｋ",
    "🦊",
]
USERS = [*EDGE_CASE_NAMES, *(f"user{n:02}" for n in range(12))]
DAYS = [date(2024, 2, 19) + timedelta(days=n) for n in range(28)]
SITES = ["north", "north", "north", "south", "unlisted", None]
WORKSTATIONS = [*(f"ws{n}" for n in range(26)), "", None]
APPLICATIONS = ["editor", "editor", " Editor ", "MAIL", "Écran", "", None]

MICROSECOND = 1e-6
START_TIMES = [
    time(9),
    time(9, 0, 0, 500000),
    time(8, 59, 59, 999999),
    time(9, 5),
    time(10),
]
EDGE_CASE_START_TIMES = [
    time(0),
    time(2, 10),
    time(5),
    time(13, 47, 11, 250000),
    time(23, 20),
]
SAMPLE_INTERVALS = [
    0,
    MICROSECOND,
    1,
    449.5,
    450,
    1800,
    1800 + MICROSECOND,
    4 * 3600 - 1,
    4 * 3600,
    11 * 3600,
]
DELAYS = [-1799, 3600, 3600 + MICROSECOND, 86400, 86400 + MICROSECOND, 9 * 86400]
INACTIVE_COUNTERS = [(0.0, 0.0), (0.0, 0.0), (None, None), (-1.0, 0.0), (None, -0.0)]

TIMESTAMP = pa.timestamp("us")
TEXT = pa.string()
NUMBER = pa.float64()
ID = pa.int64()
SCHEMAS = {
    "activity_samples": dict(
        datetime=TIMESTAMP,
        username=TEXT,
        keyboard=NUMBER,
        mouse=NUMBER,
        workstation=TEXT,
        application=TEXT,
        received_at=TIMESTAMP,
    ),
    "log_file_lines": dict(file_name=TEXT, line_no=ID, line_text=TEXT),
    "sample_corrections": dict(
        correction_id=ID,
        issued_at=TIMESTAMP,
        username=TEXT,
        workstation=TEXT,
        datetime=TIMESTAMP,
        is_delete=pa.bool_(),
        keyboard=NUMBER,
        mouse=NUMBER,
    ),
    "employees": dict(
        employee_id=ID,
        username=TEXT,
        site=TEXT,
        department=TEXT,
        team=TEXT,
        manager_id=ID,
        hired_on=pa.date32(),
        left_on=pa.date32(),
    ),
    "shift_assignments": dict(
        assignment_id=ID,
        username=TEXT,
        valid_from=pa.date32(),
        start_minute=pa.int32(),
        length_minutes=pa.int32(),
    ),
    "leave_requests": dict(
        request_id=ID,
        username=TEXT,
        first_day=pa.date32(),
        last_day=pa.date32(),
        status=TEXT,
    ),
    "work_calendar": dict(site=TEXT, calendar_day=pa.date32(), is_working=pa.bool_()),
    "account_links": dict(link_id=ID, username=TEXT, other_username=TEXT),
    "day_audits": dict(
        audit_id=ID, username=TEXT, audit_day=pa.date32(), simulated_input=pa.bool_()
    ),
    "events": dict(ts=TIMESTAMP, user_id=ID, event_type=TEXT, value=NUMBER),
}


def _maybe_edge_case(rng, default, edge_cases, probability=0.08):
    return rng.choice(edge_cases) if rng.random() < probability else default


def _generate_session(rng, user, workstation, start, n_samples):
    rows = []
    timestamp = start
    is_active = True
    application = "editor"
    for _ in range(n_samples):
        is_active = _maybe_edge_case(rng, is_active, [not is_active], 0.15)
        application = _maybe_edge_case(rng, application, APPLICATIONS, 0.12)
        active_counters = (
            float(rng.randrange(40)),
            _maybe_edge_case(rng, float(rng.randrange(1, 40)), [None]),
        )
        keyboard, mouse = (
            active_counters if is_active else rng.choice(INACTIVE_COUNTERS)
        )
        received_at = timestamp + timedelta(seconds=_maybe_edge_case(rng, 0, DELAYS))
        event_time = _maybe_edge_case(rng, timestamp, [None], 0.01)
        reported_workstation = _maybe_edge_case(rng, workstation, [None], 0.02)
        rows.append(
            (
                event_time,
                user,
                keyboard,
                mouse,
                reported_workstation,
                application,
                received_at,
            )
        )
        timestamp += timedelta(seconds=_maybe_edge_case(rng, 300, SAMPLE_INTERVALS))
    return rows


def _samples(rng):
    rows = []
    for index, user in enumerate([*USERS, None]):
        for day in rng.sample(DAYS, rng.choice([1, 4, 5, 14, 24])):
            start = datetime.combine(
                day,
                _maybe_edge_case(
                    rng, rng.choice(START_TIMES), EDGE_CASE_START_TIMES, 0.2
                ),
            )
            workstation = WORKSTATIONS[index + _maybe_edge_case(rng, 0, [1, 2], 0.2)]
            rows += _generate_session(
                rng, user, workstation, start, rng.choice([1, 8, 30, 45])
            )
    for day in (DAYS[13], DAYS[20]):
        for index in range(40):
            start = datetime.combine(day, time(1, rng.randrange(3) * 5))
            rows += _generate_session(rng, KIOSK, f"kiosk{index}", start, 40)

    received_at = datetime(2024, 2, 20, 12)
    before_epoch = datetime(1969, 12, 31, 23, 30, 0, 500000)
    for reset_time in (before_epoch, datetime(2001, 1, 1), datetime(2031, 5, 5)):
        rows += [
            (*row[:-1], received_at)
            for row in _generate_session(rng, "user01", "ws13", reset_time, 14)
        ]
    for extreme_time in (
        datetime(1, 1, 1),
        datetime(1582, 10, 20, 9, 30),
        datetime(9999, 6, 1),
    ):
        rows.append(
            (extreme_time, "user03", 1.0, 0.0, "ws15", "editor", datetime(2024, 3, 15))
        )
    overnight_times = [
        datetime(2024, 2, 24, 18) + timedelta(minutes=30 * n) for n in range(14)
    ]
    rows += [
        (event_time, "user04", 1.0, 0.0, "ws16", "editor", event_time)
        for event_time in overnight_times
    ]
    rows += [(None, "never dated", 0.0, 0.0, "ws0", None, received_at)] * 7
    rows += [(received_at, "user02", 0.0, 0.0, "ws14", "editor", received_at)] * 500

    original = _generate_session(rng, "original", "lab", datetime(2024, 3, 5, 7), 260)
    for name, n_copied in [
        ("copy a", 260),
        ("copy b", 260),
        ("near", 235),
        ("far", 170),
        ("few", 40),
    ]:
        rows += [(row[0], name, *row[2:]) for row in original[:n_copied]]
    rows += original
    for row in rng.sample(rows, 300):
        resent_at = row[6] + timedelta(hours=rng.choice([0, 1, 20, 200]))
        rows.append(
            (
                row[0],
                row[1],
                _maybe_edge_case(rng, row[2], [None, 3.0], 0.4),
                *row[3:6],
                resent_at,
            )
        )
    rng.shuffle(rows)
    return rows


def _generate_file_lines(rng, samples):
    def format_field(value):
        return "" if value is None else str(value)

    timestamp = "2024-02-20 09:30:00"
    malformed_lines = [
        "",
        CSV_HEADER,
        "Datetime",
        "agent restarted",
        f"{timestamp},ws1",
        make_csv_line(timestamp, "too long") + ",0",
        make_csv_line(timestamp, "ann", keyboard="err"),
        make_csv_line(timestamp, "ann", mouse="1e3", cpu="n/a"),
        make_csv_line(timestamp, "ann", keyboard="-2.5", app='say "hi", twice' * 900),
        make_csv_line(timestamp, "stray", app="x").removesuffix("x") + 'a"b',
        make_csv_line(timestamp, "NAME").replace("NAME", '""'),
        *(
            make_csv_line(invalid_time, "no real time")
            for invalid_time in (
                "2024-02-30 10:00:00",
                "2024-02-20 24:00:00",
                "0000-01-01 00:00:00",
            )
        ),
        *(
            make_csv_line(malformed_time, "ann")
            for malformed_time in (
                timestamp + ".",
                timestamp + ".1234567",
                " " + timestamp,
            )
        ),
    ]
    files = {"south/c1/empty.csv": []}
    for event_time, user, keyboard, mouse, workstation, application, _ in samples:
        if event_time and event_time.date() in DAYS[:6] and rng.random() < 0.95:
            line = make_csv_line(
                format_field(
                    _maybe_edge_case(
                        rng, event_time, [event_time + timedelta(seconds=7)]
                    )
                ),
                *map(
                    format_field,
                    (
                        user,
                        _maybe_edge_case(rng, keyboard, [5]),
                        mouse,
                        workstation,
                        application,
                    ),
                ),
                cpu=rng.choice(["3", "24.9", "25", "-1", ""]),
            )
            lines = files.setdefault(
                f"north/c {rng.randrange(2)}+%/{event_time.date()}.csv", []
            )
            lines += _maybe_edge_case(rng, [line], [[line, line]])
    for line in malformed_lines * 2:
        files[rng.choice(sorted(files)[:-1])].append(line)
    retried_lines = [*files[min(files)][:30], make_csv_line(timestamp, "late")]
    files["ｋ/retry.csv"] = files["🦊/retry.csv"] = retried_lines
    return [
        (name, line_no, line)
        for name, lines in files.items()
        for line_no, line in enumerate([CSV_HEADER, *lines], start=1)
    ]


def _generate_corrections(rng, samples):
    keyed_samples = [row for row in samples if None not in (row[0], row[1], row[4])]
    targets = rng.sample(keyed_samples, 80)
    targets += targets[:25] + [row for row in keyed_samples if row[0].year == 2001]
    rows = []
    for correction_id, (
        event_time,
        user,
        _,
        _,
        workstation,
        _,
        received_at,
    ) in enumerate(targets):
        issued_at = received_at + timedelta(
            hours=rng.choice([-73, -72, 1, 1, 72, 72 + MICROSECOND / 3600])
        )
        is_delete = event_time.year == 2001 or rng.random() < 0.4
        if event_time.year != 2001:
            shifted_times = [
                event_time - timedelta(hours=3),
                event_time + timedelta(days=90),
            ]
            event_time = _maybe_edge_case(rng, event_time, shifted_times, 0.2)
        counters = rng.choice([(0.0, 0.0), (4.0, None), (None, None)])
        rows.append(
            (
                correction_id,
                issued_at,
                user,
                workstation,
                event_time,
                is_delete,
                *counters,
            )
        )
    return rows + rows[:10]


def _generate_employees(rng):
    names = [*USERS[1:], *(f"absent{n}" for n in range(20)), "never dated"]
    # Covers a long chain, a three-node cycle with reports, a self-reference and an unknown manager.
    managers = {0: None, 25: 26, 26: 27, 27: 25, 28: 26, 33: 33, 36: 999}
    return [
        (
            employee_id,
            name,
            rng.choice(SITES),
            rng.choice(["sales", "sales", "Sales", None]),
            rng.choice(["red", "red", "blue", f"solo{employee_id}", None]),
            managers.get(employee_id, employee_id - 1),
            _maybe_edge_case(rng, None, DAYS, 0.3),
            DAYS[3] if name in ("ann", "user05", "user09") else None,
        )
        for employee_id, name in enumerate(rng.sample(names, len(names)))
    ]


def _generate_links():
    chain = [f"link{n * 17 % 41:02}" for n in range(41)]
    pairs = [*zip(chain, chain[1:]), ("user03", chain[0]), (chain[-1], "user04")]
    pairs += [("ｋ", "🦊"), ("🦊", "ｋ")]
    pairs += [("ann", "ANN"), ("ANN", " ann"), (" ann", "ann"), ("007", "007")]
    pairs += [("user06", KIOSK), (KIOSK, "user07"), ("lonely", None), ("", "user08")]
    return [(link_id, *pair) for link_id, pair in enumerate(pairs)]


def build_tables(seed=7):
    """Generate the rows of each table, keyed by table name."""
    rng = random.Random(seed)
    samples = _samples(rng)

    def pick_user_and_day():
        return rng.choice(USERS), rng.choice(DAYS)

    def make_leave_request(request_id):
        user, first_day = pick_user_and_day()
        last_day = _maybe_edge_case(
            rng, first_day + timedelta(days=rng.randrange(-2, 6)), [None], 0.05
        )
        return (
            request_id,
            user,
            first_day,
            last_day,
            rng.choice(["approved", "approved", "pending", None]),
        )

    event_types = ["signup", "click", "Click", "view", None]
    values = [1.5, 0.0, -1.0, None, float("nan")]
    return {
        "activity_samples": samples,
        "log_file_lines": _generate_file_lines(rng, samples),
        "sample_corrections": _generate_corrections(rng, samples),
        "employees": _generate_employees(rng),
        "shift_assignments": [
            (
                n,
                *pick_user_and_day(),
                rng.choice([0, 130, 540, 545, 1290, 1439]),
                rng.choice([1, 480, 1440]),
            )
            for n in range(70)
        ],
        "leave_requests": [make_leave_request(request_id) for request_id in range(50)],
        "work_calendar": [
            (site, day, day.weekday() < working_days)
            for site, working_days in (("north", 6), ("south", 5), ("unstaffed", 5))
            for day in DAYS
        ],
        "account_links": _generate_links(),
        "day_audits": [
            (n, *pick_user_and_day(), rng.choice([True, False, None]))
            for n in range(400)
        ],
        "events": [
            (
                row[0],
                rng.choice([1, 2, 3, None]),
                rng.choice(event_types),
                rng.choice(values),
            )
            for row in samples[:1500]
        ],
    }


def write(folder, rows_by_table=None):
    """Write all tables; those missing from ``rows_by_table`` are empty."""
    rows_by_table = build_tables() if rows_by_table is None else rows_by_table
    for name, column_types in SCHEMAS.items():
        records = [dict(zip(column_types, row)) for row in rows_by_table.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(records, pa.schema(column_types)),
            folder / f"{name}.parquet",
        )
