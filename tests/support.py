"""Helpers for building small test inputs and comparing results."""

import csv
import io
import math
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from deskhours.sources.tables import CORRECTION_SCHEMA, SAMPLE_SCHEMA

CSV_HEADER = ",".join(
    ["Datetime", "workstation", *(f"fact_{n}" for n in range(3, 18)), "cpu_pct"]
    + [
        *(f"reading_{n}" for n in range(19, 41)),
        "user_name",
        "keyboard",
        "mouse",
        "application",
    ]
)


def at(timestamp):
    return (
        datetime.fromisoformat(timestamp) if isinstance(timestamp, str) else timestamp
    )


def sample(
    user,
    sampled_at,
    keyboard=1.0,
    mouse=0.0,
    workstation="ws",
    app="editor",
    received=None,
):
    """Build an activity log row. ``received`` defaults to the sample timestamp."""
    received = at(received) or at(sampled_at) or datetime(2024, 1, 1)
    return (at(sampled_at), user, keyboard, mouse, workstation, app, received)


def make_samples(user, start, flags, **kwargs):
    """Build one sample per flag at five-minute intervals: 1 = active, 0 = inactive, n = null counters."""
    counters_by_flag = {"1": (1.0, 0.0), "0": (0.0, 0.0), "n": (None, None)}
    return [
        sample(
            user,
            at(start) + timedelta(minutes=5 * n),
            *counters_by_flag[flag],
            **kwargs,
        )
        for n, flag in enumerate(flags)
    ]


def make_correction(
    correction_id, issued_at, user, sampled_at, keyboard=None, delete=False
):
    return (
        correction_id,
        at(issued_at),
        user,
        "ws",
        at(sampled_at),
        delete,
        keyboard,
        None,
    )


def make_df(spark, rows, schema):
    """Create a DataFrame from rows, using Arrow to avoid starting a Python worker."""
    schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def make_log_df(spark, rows):
    return make_df(spark, rows, SAMPLE_SCHEMA)


def make_corrections_df(spark, rows):
    return make_df(spark, rows, CORRECTION_SCHEMA)


def make_csv_line(
    sampled_at, user, keyboard="1", mouse="0", workstation="ws", app="editor", cpu="10"
):
    fields = [
        sampled_at,
        workstation,
        *["0"] * 15,
        cpu,
        *["0"] * 22,
        user,
        keyboard,
        mouse,
        app,
    ]
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(fields)
    return buffer.getvalue()


def write_csv(path, *lines, header=CSV_HEADER):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("\n".join([header, *lines]) + "\n", encoding="utf-8")


def sort_rows(rows):
    """Return rows as sorted tuples, ordering nulls first and ignoring floating-point noise."""

    def sort_key(row):
        return [
            (v is not None, round(v, 5) if isinstance(v, float) else v) for v in row
        ]

    return sorted(map(tuple, rows), key=sort_key)


def collect_sorted(df):
    return sort_rows(df.collect())


def collect_as_dict(df):
    """Collect a two-column DataFrame into a dict keyed by the first column."""
    return dict(map(tuple, df.collect()))


def assert_same_rows(found, expected):
    found = sort_rows(found)
    expected = sort_rows(expected)
    for row, expected_row in zip(found, expected):
        assert all(
            map(_values_match, row, expected_row)
        ), f"{row} differs from {expected_row}"
    assert len(found) == len(expected)


def _values_match(found, expected):
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(found, expected, rel_tol=1e-10, abs_tol=1e-9)
    return found == expected


def connect_duckdb(data_dir):
    """Open a DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def data_file_mtimes(directory):
    """Map each data file under ``directory`` to its modification time, excluding staged files."""
    files = (
        path for path in Path(directory).rglob("part-*") if "_staged" not in path.parts
    )
    return {path: path.stat().st_mtime_ns for path in files}


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


def inject_crash(monkeypatch, target, method_name, call_number, *, afterwards=False):
    """Patch a method to raise ``SimulatedCrash`` before its nth call runs, or after if ``afterwards``."""
    original, calls = getattr(target, method_name), []

    def wrapper(*args, **kwargs):
        calls.append(None)
        if len(calls) != call_number:
            return original(*args, **kwargs)
        if afterwards:
            original(*args, **kwargs)
        raise SimulatedCrash

    monkeypatch.setattr(target, method_name, wrapper)
