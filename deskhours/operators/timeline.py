"""Gaps-and-islands operators for time series with skewed keys.

The standard approach uses one window over all rows of a key, which sends a hot key such as a
shared kiosk login to a single task. These operators bucket rows into time slots first. A window
over a whole key then sees only one or two rows per slot, so its size depends on the time range
rather than the number of samples.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from deskhours.functions import clock
from deskhours.functions.arithmetic import floor_div

_SLOTS_PER_BLOCK = 8


def running_count(condition: Column, window: WindowSpec) -> Column:
    """Count the rows matching ``condition`` in an ordered window, through the current row."""
    return F.count_if(condition).over(window.rowsBetween(Window.unboundedPreceding, 0))


def occupied_slots(
    df: DataFrame, keys: Sequence[str], slot_seconds: int, *extra_aggs: Column
) -> DataFrame:
    """Return ``keys, slot, first_seen, last_seen`` for each time slot in which a key has samples.

    ``extra_aggs`` are computed over each slot's samples in the same pass.
    """
    return df.groupBy(*keys, clock.slot_of("datetime", slot_seconds).alias("slot")).agg(
        F.min("datetime").alias("first_seen"),
        F.max("datetime").alias("last_seen"),
        *extra_aggs,
    )


def find_gaps(
    df: DataFrame, keys: Sequence[str], min_seconds: int, time_col: str = "datetime"
) -> DataFrame:
    """Find gaps of at least ``min_seconds`` whole seconds between a key's consecutive timestamps.

    Returns ``keys, pause_start, pause_end, pause_seconds``. The gap after a key's last row is
    included, with a null end and duration. A qualifying gap cannot fit inside a slot of
    ``min_seconds``, so only the first and last timestamp of each slot are shuffled, packed into
    one row per block of slots.
    """

    def aggregate_per_slot(agg_func: Callable[[Column], Column]) -> Column:
        times = (
            F.when(F.col("place") == i, F.col(time_col))
            for i in range(_SLOTS_PER_BLOCK)
        )
        return F.array_compact(F.array(*map(agg_func, times)))

    blocks = (
        df.withColumn("slot", clock.slot_of(time_col, min_seconds))
        .withColumn("place", F.pmod("slot", F.lit(_SLOTS_PER_BLOCK)))
        .groupBy(*keys, floor_div(F.col("slot"), _SLOTS_PER_BLOCK).alias("block"))
        .agg(
            aggregate_per_slot(F.min).alias("firsts"),
            aggregate_per_slot(F.max).alias("lasts"),
        )
    )
    next_first = F.lead(F.get("firsts", 0)).over(
        Window.partitionBy(*keys).orderBy("block")
    )
    gap_ends = F.slice(
        F.array_append("firsts", F.col("next_first")), 2, _SLOTS_PER_BLOCK
    )
    return (
        blocks.withColumn("next_first", next_first)
        .select(
            *keys,
            F.inline(F.arrays_zip("lasts", gap_ends)).alias("pause_start", "pause_end"),
        )
        .withColumn("pause_seconds", clock.seconds_between("pause_start", "pause_end"))
        .filter(F.col("pause_end").isNull() | (F.col("pause_seconds") >= min_seconds))
    )


def find_value_runs(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    *,
    break_seconds: int | None = None,
) -> DataFrame:
    """Find each key's maximal runs of consecutive rows with the same value.

    Args:
        df: one row per ``keys, datetime, value_col``, with a non-null timestamp and value, and
            a ``samples`` count. Rows with the same timestamp are ordered by value.
        break_seconds: a gap at least this long, measured at full precision, also ends a run.

    Returns:
        ``keys, value_col, first_seen, last_seen, samples`` and ``next_seen``, the start of the
        next run.
    """

    def continues_run(window: WindowSpec) -> Column:
        is_same_run = F.lag(value_col).over(window) == F.col(value_col)
        if break_seconds is not None:
            gap_cutoff = clock.add_seconds(
                F.lag("last_seen").over(window), break_seconds
            )
            is_same_run &= F.col("first_seen") < gap_cutoff
        return F.coalesce(is_same_run, F.lit(False))

    def merge_segments(segments: DataFrame, *group_cols: str) -> DataFrame:
        return segments.groupBy(*keys, *group_cols, value_col).agg(
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            F.sum("samples").alias("samples"),
            F.max_by("next_seen", "last_seen").alias("next_seen"),
        )

    by_hour = Window.partitionBy(*keys, "hour").orderBy("first_seen", value_col)
    with_segment_ids = (
        df.select(
            *keys,
            value_col,
            "samples",
            F.col("datetime").alias("first_seen"),
            F.col("datetime").alias("last_seen"),
            clock.slot_of("datetime", clock.HOUR).alias("hour"),
        )
        .withColumns(
            {
                "continues": continues_run(by_hour),
                "next_seen": F.lead("first_seen").over(by_hour),
            }
        )
        .withColumn("piece", running_count(~F.col("continues"), by_hour))
    )

    # Only the first and last segment of an hour can belong to a run that spans hours. They share
    # one window partition per key (a null lane); interior segments are already complete runs and
    # stay partitioned by hour.
    is_boundary = (F.col("piece") == 1) | F.col("next_seen").isNull()
    by_lane = Window.partitionBy(*keys, "lane").orderBy("hour", "piece")
    with_run_ids = (
        merge_segments(with_segment_ids, "hour", "piece")
        .withColumn("lane", F.when(~is_boundary, F.col("hour")))
        .withColumns(
            {
                "continues": (F.col("piece") == 1) & continues_run(by_lane),
                "next_seen": F.coalesce(
                    "next_seen", F.lead("first_seen").over(by_lane)
                ),
            }
        )
        .withColumn("stretch", running_count(~F.col("continues"), by_lane))
    )
    return merge_segments(with_run_ids, "lane", "stretch").drop("lane", "stretch")
