"""Split a table into time ranges with roughly equal row counts.

Equal-width ranges are prone to skew: a single clock reset to 2001 puts all valid log rows in the
last range. Split points are therefore based on daily row counts.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskhours.functions import clock


def compute_split_points(
    daily_stats: Sequence[tuple[datetime, datetime, int]], num_ranges: int
) -> list[datetime]:
    """Return timestamps that split the data into ranges with roughly equal row counts.

    ``daily_stats`` holds one ``(min_ts, max_ts, row_count)`` tuple per day, in chronological order.
    """
    rows_per_range = sum(int(row_count) for _, _, row_count in daily_stats) / num_ranges
    splits, rows_seen = [], 0
    for min_ts, max_ts, row_count in daily_stats:
        while (
            len(splits) < num_ranges - 1
            and (offset := rows_per_range * (len(splits) + 1) - rows_seen) <= row_count
        ):
            splits.append(
                (min_ts + (max_ts - min_ts) * (offset / int(row_count))).replace(
                    microsecond=0
                )
            )
        rows_seen += int(row_count)
    return sorted(set(splits))


def compute_load_cutoffs(
    log_df: DataFrame, num_loads: int, max_rows_per_load: float = math.inf
) -> list[datetime]:
    """Return ``received_at`` cutoffs for ``num_loads`` loads of roughly equal size.

    The last load includes all remaining rows. The number of loads is increased if their average
    size would otherwise exceed ``max_rows_per_load``.
    """
    if num_loads < 1:
        raise ValueError(f"loads must be at least 1, not {num_loads}")
    daily_stats_df = log_df.groupBy(clock.day_of("received_at").alias("day")).agg(
        F.min("received_at"), F.max("received_at"), F.count("*")
    )
    daily_stats = sorted(map(tuple, daily_stats_df.drop("day").collect()))
    if not daily_stats:
        return [datetime.min]
    _, max_received_at, _ = daily_stats[-1]
    num_loads = max(
        num_loads,
        math.ceil(
            sum(row_count for _, _, row_count in daily_stats) / max_rows_per_load
        ),
    )
    return [*compute_split_points(daily_stats, num_loads), max_received_at]
