"""Daily user presence, encoded as a bitmap of five-minute slots.

A day's 288 slots fit into six integers. Bitwise OR deduplicates samples, including those from other
machines, and pre-aggregates before the shuffle. A distinct would shuffle almost every sample.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskhours.functions import clock
from deskhours.functions.arithmetic import floor_div
from deskhours.operators.activity import filter_attributed
from deskhours.operators.joins import join_skewed

SLOT_MINUTES = 5
SLOT_SECONDS = SLOT_MINUTES * clock.MINUTE

_WORDS = 6
_BITS = clock.DAY // SLOT_SECONDS // _WORDS


def daily_presence(log: DataFrame, *extra_keys: str) -> DataFrame:
    """Return ``username, day, extra_keys, presence`` from samples with a username and timestamp."""
    word_index = floor_div(F.col("slot"), _BITS)
    mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), (F.col("slot") % _BITS).cast("int")
    )
    words = (
        F.bit_or(F.when(F.col("word") == n, F.col("bit")).otherwise(0))
        for n in range(_WORDS)
    )
    return (
        filter_attributed(log)
        .withColumn("slot", floor_div(clock.second_of_day("datetime"), SLOT_SECONDS))
        .withColumns({"word": word_index, "bit": mask})
        .groupBy("username", clock.day_of().alias("day"), *extra_keys)
        .agg(F.array(*words).alias("presence"))
    )


def slot_count(from_hour: int = 0, to_hour: int = 24) -> Column:
    """Count the slots set in ``presence`` between two hours of the day."""
    start_slot, end_slot = (
        hour * clock.HOUR // SLOT_SECONDS for hour in (from_hour, to_hour)
    )
    range_mask = (1 << end_slot) - (1 << start_slot)
    masks = ((range_mask >> (n * _BITS)) % (1 << _BITS) for n in range(_WORDS))
    return sum(
        F.bit_count(F.col("presence")[n].bitwiseAND(mask))
        for n, mask in enumerate(masks)
    )


def _nonzero_bitmap_words(days: DataFrame) -> DataFrame:
    words = days.select("*", F.posexplode("presence").alias("word", "bits"))
    return words.filter(F.col("bits") != 0)


def with_headcounts(days: DataFrame, group_col: str) -> DataFrame:
    """Expand each user-day to one row per nonzero bitmap word, with a ``headcounts`` array.

    The array has an entry for each slot in which the user was present: the number of users with
    the same non-null ``group_col`` who were present in that slot.
    """
    words = _nonzero_bitmap_words(days).drop("presence")
    keys = [group_col, "day", "word"]
    slot_totals = F.array(*(F.expr(f"sum(getbit(bits, {n}))") for n in range(_BITS)))
    totals = words.groupBy(*keys).agg(slot_totals.alias("present"))
    headcounts = F.filter("present", lambda _, n: F.getbit("bits", n) == 1)
    joined = join_skewed(words, totals, keys).withColumn("headcounts", headcounts)
    return joined.drop("word", "bits", "present")


def explode_present_slots(days: DataFrame) -> DataFrame:
    """Return one row per slot set in ``presence``.

    ``slot`` is indexed from midnight, and ``is_first`` flags exactly one slot per input row.
    """
    first_word = F.coalesce(
        *(F.when(F.col("presence")[n] != 0, n) for n in range(_WORDS))
    )
    lower_bits = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("bit")) - 1
    is_first = (F.col("word") == first_word) & (
        F.col("bits").bitwiseAND(lower_bits) == 0
    )
    return (
        _nonzero_bitmap_words(days)
        .withColumn("bit", F.explode(F.sequence(F.lit(0), F.lit(_BITS - 1))))
        .filter(F.getbit("bits", "bit") == 1)
        .withColumns(
            {"slot": F.col("word") * _BITS + F.col("bit"), "is_first": is_first}
        )
        .drop("presence", "word", "bits", "bit")
    )
