"""Schema normalization, filters and per-sample derived columns for the activity log."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskhours.functions import clock, measures
from deskhours.functions.arithmetic import as_column

LOG_TYPES = {
    "datetime": "timestamp_ntz",
    "username": "string",
    "keyboard": "double",
    "mouse": "double",
}


def require_columns(
    available: Iterable[str], required: Iterable[str], dataset_name: str
) -> None:
    """Raise ``ValueError`` listing any missing columns. Names are case-insensitive, as in Spark."""
    available_lower = {name.lower() for name in available}
    missing = [name for name in required if name.lower() not in available_lower]
    if missing:
        raise ValueError(f"{dataset_name} lacks the columns: {', '.join(missing)}")


def to_activity_log(
    source: DataFrame,
    mapping: Mapping[str, Column | str] | None = None,
    *,
    lenient: bool = False,
    keep: Iterable[str] = (),
) -> DataFrame:
    """Bring any table into the shape ``datetime, username, keyboard, mouse``.

    Args:
        mapping: the source column or expression for each log column that is named differently.
        lenient: turn values that cannot be cast into nulls instead of failing.
        keep: further source columns to carry along.
    """
    mapping = dict(mapping or {})
    if unknown := sorted(mapping.keys() - LOG_TYPES.keys()):
        raise ValueError(f"not columns of the activity log: {', '.join(unknown)}")
    source_exprs = {name: mapping.get(name, name) for name in LOG_TYPES}
    required_cols = [expr for expr in source_exprs.values() if isinstance(expr, str)]
    require_columns(source.columns, required_cols, "the log")

    def cast_column(name: str) -> Column:
        column = as_column(source_exprs[name])
        data_type = LOG_TYPES[name]
        return (
            column.try_cast(data_type) if lenient else column.cast(data_type)
        ).alias(name)

    try:
        return source.select(*map(cast_column, LOG_TYPES), *keep)
    except AnalysisException as error:
        raise ValueError(
            f"the mapping does not fit the log: {error.getMessage()}"
        ) from error


def filter_timestamped(log: DataFrame) -> DataFrame:
    """Return the samples with a non-null timestamp."""
    return log.filter(F.col("datetime").isNotNull())


def filter_attributed(log: DataFrame) -> DataFrame:
    """Return the samples with a non-null timestamp and username."""
    return filter_timestamped(log).filter(F.col("username").isNotNull())


def with_day(log: DataFrame) -> DataFrame:
    """Add ``day``, the calendar date of each sample."""
    return log.withColumn("day", clock.day_of())


def with_partition_day(log: DataFrame) -> DataFrame:
    """Like :func:`with_day`, but reuse an existing ``day`` column to allow partition pruning."""
    return log if "day" in log.columns else with_day(log)


def filter_date_range(
    log: DataFrame, first_day: date | None, last_day: date | None
) -> DataFrame:
    """Return the samples within an inclusive date range; None means unbounded.

    Each bound is applied to both ``day`` and ``datetime``, since sources may prune data by either.
    """
    log = with_partition_day(log)
    day = F.col("day")
    timestamp = F.col("datetime")
    if first_day:
        log = log.filter(
            (day >= first_day) & (timestamp >= clock.timestamp_ntz_lit(first_day))
        )
    if last_day:
        end = clock.add_seconds(clock.timestamp_ntz_lit(last_day), clock.DAY)
        log = log.filter((day <= last_day) & (timestamp < end))
    return log


def with_activity_flag(log: DataFrame) -> DataFrame:
    """Add ``active``: 1 if the sample has keyboard or mouse input, else 0."""
    return log.withColumn("active", measures.is_active().cast("int"))
