"""Predict from a user's arrival history whether they will be late on a day they attend."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from deskhours.functions import clock, measures
from deskhours.functions.arithmetic import clamp, zero_if_null
from deskhours.models import classifier
from deskhours.rules import DEFAULT_RULES, Rules
from deskhours.workspace import materialize

FEATURES = (
    "habit",
    "recent_habit",
    "weekday_habit",
    "last_time",
    "margin",
    "recent_margin",
)

_RECENT_DAYS = 4
_MARGIN_SCALE_SECONDS = 20 * clock.MINUTE


def build_daily_features(logins: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return ``username, day, is_late`` and the ``FEATURES``, which use only preceding days.

    Each feature ranges from -1 (early) to 1 (late) and is shrunk toward 0 when history is short.
    Habit features average the late/on-time outcomes, and margin features average the scaled offset
    from the expected arrival time.
    """
    expected_arrival = measures.expected_arrival(rules)
    is_late = measures.is_late(expected_arrival)
    offset = clock.seconds_between(expected_arrival, "login") / _MARGIN_SCALE_SECONDS
    user_window = Window.partitionBy("username").orderBy("day")
    weekday_window = Window.partitionBy("username", F.weekday("day")).orderBy("day")

    def smoothed_mean(
        column: str, window: WindowSpec, frame_start: int = Window.unboundedPreceding
    ) -> Column:
        preceding_window = window.rowsBetween(frame_start, -1)
        return zero_if_null(F.sum(column).over(preceding_window)) / (
            F.count("*").over(preceding_window) + 1
        )

    return logins.withColumns(
        {"side": F.when(is_late, 1).otherwise(-1), "offset": clamp(offset, -1.0, 1.0)}
    ).select(
        "username",
        "day",
        is_late.alias("is_late"),
        smoothed_mean("side", user_window).alias("habit"),
        smoothed_mean("side", user_window, -_RECENT_DAYS).alias("recent_habit"),
        smoothed_mean("side", weekday_window).alias("weekday_habit"),
        smoothed_mean("side", user_window, -1).alias("last_time"),
        smoothed_mean("offset", user_window).alias("margin"),
        smoothed_mean("offset", user_window, -_RECENT_DAYS).alias("recent_margin"),
    )


def predict(
    logins: DataFrame,
    start_date: date,
    model_dir: str,
    rules: Rules = DEFAULT_RULES,
    *,
    retrain: bool = True,
) -> DataFrame:
    """Predict ``late_probability`` for each user-day from ``start_date``, training on earlier days.

    The model and its evaluation metrics for the predicted days are saved in ``model_dir``. If
    ``retrain`` is false, the previously saved model is used.
    """
    daily_features = materialize(
        build_daily_features(logins, rules), "arrival-features"
    )
    if retrain:
        classifier.train(
            daily_features.filter(F.col("day") < start_date),
            FEATURES,
            "is_late",
            model_dir,
        )
    scored = classifier.with_score(
        daily_features.filter(F.col("day") >= start_date), model_dir
    )
    classifier.write_evaluation_metrics(scored, "is_late", model_dir)
    return scored.select(
        "username", "day", "is_late", F.col("score").alias("late_probability")
    )
