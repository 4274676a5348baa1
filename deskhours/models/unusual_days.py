"""Anomaly scoring of user-days against the user's own baseline and their department's."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskhours.functions import clock, measures
from deskhours.functions.arithmetic import clamp
from deskhours.operators.activity import filter_attributed, with_day
from deskhours.operators.joins import join_null_safe
from deskhours.workspace import materialize

# Minimum scale for each daily feature, so that small deviations do not produce large z-scores
# for users with very low variance.
FEATURE_MIN_SCALES = {
    "arrival_hour": 0.25,
    "departure_hour": 0.5,
    "active_share": 0.05,
    "typing_level": 0.2,
    "mouse_level": 0.2,
    "workstations": 0.25,
    "workstation_novelty": 0.2,
    "application_novelty": 0.2,
}

_STANDARD_NORMAL_IQR = 1.349
_MAX_Z_SCORE = 10.0
_MAX_COUNTER_VALUE = 1000.0


def build_daily_features(log: DataFrame) -> DataFrame:
    """Return ``username, day`` and the features listed in ``FEATURE_MIN_SCALES``.

    Novelty is the mean surprisal of the day's samples. A workstation or application that appears
    on one in n of the user's days has a surprisal of ln n.
    """

    def sum_log_counts(counter: str) -> Column:
        input_count = F.when(measures.has_input(counter), F.col(counter)).otherwise(0)
        return F.sum(F.log1p(clamp(input_count, 0.0, _MAX_COUNTER_VALUE))).alias(
            counter
        )

    sum_cols = ["samples", "active", "keyboard", "mouse"]
    item_map = F.create_map(
        F.lit("workstation"), "workstation", F.lit("application"), "application"
    )
    item_usage = (
        with_day(filter_attributed(log))
        .groupBy("username", "day", "workstation", "application")
        .agg(
            F.min("datetime").alias("login"),
            F.max("datetime").alias("logout"),
            F.count("*").alias("samples"),
            F.count_if(measures.is_active()).alias("active"),
            sum_log_counts("keyboard"),
            sum_log_counts("mouse"),
        )
        .select("*", F.explode(item_map).alias("kind", "item"))
        .groupBy("username", "day", "kind", "item")
        .agg(
            F.min("login").alias("login"),
            F.max("logout").alias("logout"),
            *(F.sum(name).alias(name) for name in sum_cols),
        )
        .withColumn(
            "days_used",
            F.count("*").over(Window.partitionBy("username", "kind", "item")),
        )
    )

    def mean_per_sample(total: Column, kind: str = "workstation") -> Column:
        matches_kind = F.col("kind") == kind
        return F.sum(F.when(matches_kind, total)) / F.sum(
            F.when(matches_kind, F.col("samples"))
        )

    weighted_log_frequency = F.col("samples") * F.log("days_used")
    is_workstation = (F.col("kind") == "workstation") & F.col("item").isNotNull()
    days = item_usage.groupBy("username", "day").agg(
        (clock.second_of_day(F.min("login")) / clock.HOUR).alias("arrival_hour"),
        (clock.second_of_day(F.max("logout")) / clock.HOUR).alias("departure_hour"),
        mean_per_sample(F.col("active")).alias("active_share"),
        mean_per_sample(F.col("keyboard")).alias("typing_level"),
        mean_per_sample(F.col("mouse")).alias("mouse_level"),
        F.count_if(is_workstation).cast("double").alias("workstations"),
        mean_per_sample(weighted_log_frequency, "workstation").alias(
            "workstation_novelty"
        ),
        mean_per_sample(weighted_log_frequency, "application").alias(
            "application_novelty"
        ),
    )
    log_day_count = F.log(F.count("*").over(Window.partitionBy("username")))
    novelty_cols = ("workstation_novelty", "application_novelty")
    return days.withColumns(
        {name: log_day_count - F.col(name) for name in novelty_cols}
    )


def _compute_quartiles(days: DataFrame, group_col: str, output_col: str) -> DataFrame:
    quartiles = (
        F.percentile_approx(c, [0.25, 0.5, 0.75], 1000).alias(c)
        for c in FEATURE_MIN_SCALES
    )
    return days.groupBy(group_col).agg(F.struct(*quartiles).alias(output_col))


def _robust_z_score(feature: str, baseline: str) -> Column:
    """Return a feature's capped absolute z-score, using the baseline's median and IQR."""
    q1, median, q3 = (F.col(baseline)[feature][n] for n in range(3))
    scale = F.greatest(
        (q3 - q1) / _STANDARD_NORMAL_IQR, F.lit(FEATURE_MIN_SCALES[feature])
    )
    return F.least(F.abs(F.col(feature) - median) / scale, F.lit(_MAX_Z_SCORE))


def score_days(log: DataFrame, employees: DataFrame) -> DataFrame:
    """Return ``username, day, department, own_score, peer_score, score, main_reason``.

    ``own_score`` and ``peer_score`` are the root mean square of the feature z-scores against the
    user and department baselines. Users missing from ``employees`` form one peer group. ``score``
    is the geometric mean of the two, so neither a regular night worker nor a day that is typical
    of the peers ranks high. Users with a single day get the peer score alone. A score of about 1
    is typical. ``main_reason`` is the feature with the largest deviation.
    """
    departments = employees.select("username", "department")
    days = materialize(
        build_daily_features(log).join(departments, "username", "left"), "day-traits"
    )
    z_scores = join_null_safe(
        days.join(_compute_quartiles(days, "username", "own"), "username"),
        _compute_quartiles(days, "department", "peer"),
        ["department"],
    ).select(
        "username",
        "day",
        "department",
        *(
            _robust_z_score(c, baseline).alias(f"{baseline}_{c}")
            for baseline in ("own", "peer")
            for c in FEATURE_MIN_SCALES
        ),
    )

    def rms_z_score(baseline: str) -> Column:
        return F.sqrt(
            reduce(add, (F.col(f"{baseline}_{c}") ** 2 for c in FEATURE_MIN_SCALES))
            / len(FEATURE_MIN_SCALES)
        )

    has_history = F.count("*").over(Window.partitionBy("username")) > 1
    own_score = rms_z_score("own")
    peer_score = rms_z_score("peer")
    deviations = (
        F.struct(
            (F.col(f"own_{c}") + F.col(f"peer_{c}")).alias("size"),
            F.lit(c).alias("trait"),
        )
        for c in FEATURE_MIN_SCALES
    )
    return z_scores.select(
        "username",
        "day",
        "department",
        own_score.alias("own_score"),
        peer_score.alias("peer_score"),
        F.when(has_history, F.sqrt(own_score * peer_score))
        .otherwise(peer_score)
        .alias("score"),
        F.greatest(*deviations)["trait"].alias("main_reason"),
    )
