"""Reusable null-safe, skew-tolerant and as-of joins.

Only the fixed-size Bloom filter has a broadcast hint. Adaptive query execution broadcasts any other
side that turns out to be small, and otherwise splits skewed partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_FILTER_WORDS = 1 << 19


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on same-named keys with null-safe equality. Each key column appears once."""
    right_keys = {key: f"right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_keys.items()
    ]
    joined = left.join(right.withColumnsRenamed(right_keys), conditions, how)
    if how == "full":
        joined = joined.withColumns(
            {key: F.coalesce(key, alias) for key, alias in right_keys.items()}
        )
    return joined.drop(*right_keys.values())


def join_skewed(
    df: DataFrame, aggregated: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a potentially skewed DataFrame to an aggregate on the same non-null keys.

    Spark splits a hot key across tasks only if the join has its own shuffles. A plain join would
    share them with the preceding or following aggregation and leave the key in one task. A
    null-safe join is partitioned differently, so it never shares them.
    """
    return join_null_safe(df, aggregated, keys, how)


def split_join_candidates(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose keys may match ``lookup`` and rows that definitely do not.

    The non-matching rows can skip the shuffle and sort of an exact join. Each key sets three bits
    in one 64-bit word of a fixed-size Bloom filter. The false positive rate climbs beyond a few
    million keys, but there are no false negatives.
    """
    key_schema = df.select(*keys).schema
    lookup_schema = lookup.select(*keys).schema
    # Equal values of different types have different hashes.
    hash_keys = [
        key
        for key, a, b in zip(keys, key_schema, lookup_schema)
        if a.dataType == b.dataType
    ]
    key_hash = F.xxhash64(F.lit(0), *hash_keys)
    word_index = F.shiftright(key_hash, 32).bitwiseAND(_FILTER_WORDS - 1)

    def bit_mask(shift: int) -> Column:
        bit_index = F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        return F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)

    mask = bit_mask(0).bitwiseOR(bit_mask(6)).bitwiseOR(bit_mask(12))
    bloom_filter = lookup.groupBy(word_index.alias("filter_word")).agg(
        F.bit_or(mask).alias("filter_bits")
    )
    may_match = (word_index == F.col("filter_word")) & (
        F.col("filter_bits").bitwiseAND(mask) == mask
    )
    bloom_filter = F.broadcast(bloom_filter)
    return df.join(bloom_filter, may_match, "semi"), df.join(
        bloom_filter, may_match, "anti"
    )


def join_as_of(days: DataFrame, changes: DataFrame) -> DataFrame:
    """Join each ``username, day`` to the change with the latest ``valid_from`` on or before it.

    ``changes`` must be unique on ``username, valid_from``, which limits each user to one change per
    calendar date. Days before a user's first change get nulls.
    """
    user_window = Window.partitionBy("username").orderBy("valid_from")
    periods = changes.withColumn("valid_to", F.lead("valid_from").over(user_window))
    condition = (
        (F.col("username") == F.col("changed_username"))
        & (F.col("day") >= F.col("valid_from"))
        & (F.col("valid_to").isNull() | (F.col("day") < F.col("valid_to")))
    )
    return days.join(
        periods.withColumnRenamed("username", "changed_username"), condition, "left"
    ).drop("changed_username", "valid_from", "valid_to")
