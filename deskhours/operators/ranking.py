"""Ranks and medians within groups that may be too large for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskhours.functions.arithmetic import floor_div
from deskhours.operators.joins import join_null_safe


def with_rank_stats(
    df: DataFrame, group_cols: Sequence[str], value_col: str, bucket_width: float
) -> DataFrame:
    """Add rank statistics within each group: ``peers``, ``below``, ``place`` and ``median``.

    ``place`` is 1 plus the number of rows with a higher value, so ties share a rank. ``value_col``
    must be non-null. Its distinct values are ranked within buckets of ``bucket_width``, then offset
    by the sizes of the lower buckets. A window partition therefore holds one bucket's values or one
    row per bucket, never a whole group. ``df`` is read several times; materialize it first if it is
    expensive to compute.
    """
    lower_count = F.col("below")
    tie_count = F.col("tied")
    group_size = F.col("peers")
    histogram = (
        df.groupBy(*group_cols, value_col)
        .agg(F.count("*").alias("tied"))
        .withColumn("value_band", F.floor(F.col(value_col) / bucket_width))
    )
    group_window = Window.partitionBy(*group_cols)
    buckets = (
        histogram.groupBy(*group_cols, "value_band")
        .agg(F.sum(tie_count).alias("size"))
        .withColumn(
            "lower",
            F.sum("size").over(group_window.orderBy("value_band")) - F.col("size"),
        )
        .withColumn("peers", F.sum("size").over(group_window))
    )
    rank_in_bucket = (
        F.sum(tie_count).over(
            Window.partitionBy(*group_cols, "value_band").orderBy(value_col)
        )
        - tie_count
    )
    ranked = join_null_safe(histogram, buckets, [*group_cols, "value_band"]).select(
        *group_cols,
        value_col,
        tie_count,
        group_size,
        (F.col("lower") + rank_in_bucket).alias("below"),
    )

    def value_at(position: Column) -> Column:
        return F.max(F.when(lower_count <= position, F.col(value_col)))

    median = (
        value_at(floor_div(group_size - 1, 2)) + value_at(floor_div(group_size, 2))
    ) / 2
    ranked = join_null_safe(
        ranked, ranked.groupBy(*group_cols).agg(median.alias("median")), group_cols
    )
    ranked = ranked.withColumn("place", group_size - lower_count - tie_count + 1).drop(
        "tied"
    )
    return join_null_safe(df, ranked, [*group_cols, value_col])
