"""Readers for the standard tables in a data folder, each stored as ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SAMPLE_SCHEMA = (
    "datetime timestamp_ntz, username string, keyboard double, mouse double, "
    "workstation string, application string, received_at timestamp_ntz"
)
CORRECTION_SCHEMA = (
    "correction_id bigint, issued_at timestamp_ntz, username string, workstation string, "
    "datetime timestamp_ntz, is_delete boolean, keyboard double, mouse double"
)


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the activity log as stored in the database: one row per sample received."""
    return spark.read.parquet(table_path(data_dir, "activity_samples"))


def read_file_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw lines of the collectors' CSV logs: ``file_name, line_no, line_text``."""
    return spark.read.parquet(table_path(data_dir, "log_file_lines"))


def corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the log's change feed: one row per delivered insert, update or delete."""
    return spark.read.parquet(table_path(data_dir, "sample_corrections"))


def employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the employee roster, in which ``employee_id`` and ``username`` are each unique."""
    return spark.read.parquet(table_path(data_dir, "employees"))


def shift_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the shift assignments per username, each effective until the next."""
    return spark.read.parquet(table_path(data_dir, "shift_assignments"))


def leave_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all leave requests, regardless of status."""
    return spark.read.parquet(table_path(data_dir, "leave_requests"))


def calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the work calendar, which records whether each site is open on each day."""
    return spark.read.parquet(table_path(data_dir, "work_calendar"))


def account_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the pairs of usernames that belong to the same person."""
    return spark.read.parquet(table_path(data_dir, "account_links"))


def day_audits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the manual audit labels for whether a device faked a user's input on a given day."""
    return spark.read.parquet(table_path(data_dir, "day_audits"))


def events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read an external system's event table: ``ts, user_id, event_type, value``."""
    return spark.read.parquet(table_path(data_dir, "events"))
