"""Detect accounts that replay another account's input.

An account's trace is the set of its active ``datetime, keyboard, mouse`` readings. MinHash
(Broder 1997) with LSH banding generates a small set of candidate pairs, and only those are compared
exactly. A self-join on readings would be quadratic, because common readings, such as a single
click on the hour, are shared by a constant fraction of all accounts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskhours.functions import measures
from deskhours.operators.activity import filter_attributed
from deskhours.operators.joins import join_null_safe, join_skewed
from deskhours.workspace import materialize

_READING_COLUMNS = ["datetime", "keyboard", "mouse"]
_PAIR_KEYS = ["username", "other_username"]
_LOGINS_PER_TILE = 64


def _reading_hash(seed: int = 0) -> Column:
    # xxhash64 skips nulls, so add a flag to distinguish a null keyboard from a null mouse.
    return F.xxhash64(F.lit(seed), *_READING_COLUMNS, F.col("keyboard").isNull())


def _assign_lsh_buckets(
    readings: DataFrame, min_trace_size: int, num_bands: int, band_size: int
) -> DataFrame:
    """Return ``username, bucket`` for each LSH band.

    Duplicates do not affect MinHash, so the readings are not deduplicated first.
    """
    band_exprs = (
        ", ".join(
            f"min(xxhash64(token ^ {band * band_size + i}))" for i in range(band_size)
        )
        for band in range(num_bands)
    )
    buckets = F.array(*(F.expr(f"xxhash64({band_expr})") for band_expr in band_exprs))
    return (
        readings.withColumn("token", _reading_hash())
        .groupBy("username")
        .agg(F.count("*").alias("readings"), buckets.alias("buckets"))
        .filter(F.col("readings") >= min_trace_size)
        .select("username", F.explode("buckets").alias("bucket"))
    )


def _join_group_members(df: DataFrame, members: DataFrame, group_col: str) -> DataFrame:
    """Join each row to every member of its group, adding the member as ``other_username``.

    The join is salted by username to spread a large group's matches across tasks.
    """
    salt_counts = members.groupBy(group_col).agg(
        F.ceil(F.count("*") / _LOGINS_PER_TILE).alias("tiles")
    )
    replicated_members = join_skewed(members, salt_counts, [group_col]).select(
        group_col,
        F.col("username").alias("other_username"),
        F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("tile"),
    )
    salt = F.pmod(F.xxhash64("username"), "tiles")
    salted = join_skewed(df, salt_counts, [group_col]).withColumn("tile", salt)
    return salted.join(replicated_members, [group_col, "tile"]).drop("tile", "tiles")


def _group_identical_traces(traces: DataFrame, min_trace_size: int) -> DataFrame:
    """Group accounts with identical traces and return ``username, size, original``.

    ``original`` is the group's representative, its minimum username.
    """
    trace_size = F.count("*")
    fingerprint = F.struct(
        trace_size, F.bit_xor(_reading_hash(1)), F.bit_xor(_reading_hash(2))
    )
    fingerprints = (
        traces.groupBy("username")
        .agg(trace_size.alias("size"), fingerprint.alias("fingerprint"))
        .filter(F.col("size") >= min_trace_size)
    )
    representatives = fingerprints.groupBy("fingerprint").agg(
        F.min("username").alias("original")
    )
    return join_skewed(fingerprints, representatives, ["fingerprint"]).drop(
        "fingerprint"
    )


def _compare_candidates(
    representatives: DataFrame,
    buckets: DataFrame,
    traces: DataFrame,
    min_similarity: float,
) -> DataFrame:
    """Compute the Jaccard similarity of representatives that share an LSH bucket.

    Returns ``original, other_original, shared_samples, similarity``. The ratio of the two trace
    sizes is an upper bound on similarity, so pairs are pruned by that ratio first.
    """
    bucketed = buckets.join(representatives, "username")
    size_cols = ["size", "other_size"]
    candidates = (
        _join_group_members(bucketed, bucketed, "bucket")
        .filter(F.col("username") < F.col("other_username"))
        .select(*_PAIR_KEYS, "size")
        .distinct()
        .join(representatives.toDF("other_username", "other_size"), "other_username")
        .filter(F.least(*size_cols) / F.greatest(*size_cols) >= min_similarity)
    )
    other_traces = traces.withColumnRenamed("username", "other_username")
    overlap = F.col("shared_samples")
    return (
        join_null_safe(
            candidates.join(traces, "username"),
            other_traces,
            ["other_username", *_READING_COLUMNS],
        )
        .groupBy(*_PAIR_KEYS, *size_cols)
        .agg(F.count("*").alias("shared_samples"))
        .select(
            F.col("username").alias("original"),
            F.col("other_username").alias("other_original"),
            overlap,
            (overlap / (F.col("size") + F.col("other_size") - overlap)).alias(
                "similarity"
            ),
        )
    )


def _expand_duplicate_pairs(
    similar_pairs: DataFrame, trace_groups: DataFrame
) -> DataFrame:
    """Expand pairs of representatives into pairs of the accounts in their groups."""
    left = similar_pairs.join(trace_groups.drop("size"), "original")
    right = trace_groups.withColumnRenamed("original", "other_original")
    is_cross_group = F.col("original") != F.col("other_original")
    return (
        _join_group_members(left, right, "other_original")
        .filter(is_cross_group | (F.col("username") < F.col("other_username")))
        .select(
            F.least(*_PAIR_KEYS).alias("username"),
            F.greatest(*_PAIR_KEYS).alias("other_username"),
            "shared_samples",
            "similarity",
        )
    )


def find_mirrored_pairs(
    log: DataFrame,
    min_similarity: float = 0.8,
    min_trace_size: int = 50,
    num_bands: int = 24,
    band_size: int = 4,
) -> DataFrame:
    """Return ``username, other_username, shared_samples, similarity`` for near-duplicate traces.

    The similarity is the exact Jaccard index. The false negative probability for a pair with
    similarity s is ``(1 - s ** band_size) ** num_bands``, or 3 in a million at 0.8 with the
    defaults. Identical traces are deduplicated before comparison.
    """
    readings = (
        filter_attributed(log)
        .filter(measures.is_active())
        .select("username", *_READING_COLUMNS)
    )
    buckets = materialize(
        _assign_lsh_buckets(readings, min_trace_size, num_bands, band_size), "buckets"
    )
    shared_buckets = buckets.groupBy("bucket").count().filter(F.col("count") > 1)
    candidates = join_skewed(buckets, shared_buckets, ["bucket"], "semi").select(
        "username"
    )
    candidates = materialize(candidates.distinct(), "suspects")
    traces = materialize(
        join_skewed(readings, candidates, ["username"], "semi").distinct(), "traces"
    )

    trace_groups = materialize(
        _group_identical_traces(traces, min_trace_size), "copies"
    )
    representatives = trace_groups.filter(
        F.col("username") == F.col("original")
    ).select("username", "size")
    scored_pairs = _compare_candidates(representatives, buckets, traces, min_similarity)
    self_pairs = representatives.select("username", "username", "size", F.lit(1.0))
    similar_pairs = scored_pairs.filter(F.col("similarity") >= min_similarity).union(
        self_pairs
    )
    return _expand_duplicate_pairs(similar_pairs, trace_groups)
