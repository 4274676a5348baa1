"""Detect mouse jigglers, devices that simulate mouse input to hide idle time.

A jiggler produces no keyboard input and reports nearly the same movement in every sample, whereas
mouse movement varies widely for a person who is only reading.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskhours.functions import measures
from deskhours.models import classifier
from deskhours.operators.activity import filter_attributed, with_day
from deskhours.workspace import materialize

FEATURES = (
    "inactive_share",
    "mouse_only_share",
    "top_reading_share",
    "repeat_rate",
    "log_repeats",
)


def build_daily_features(log: DataFrame) -> DataFrame:
    """Return ``username, day`` and the ``FEATURES``, based on mouse-only reading frequencies."""
    is_mouse_only = measures.has_input("mouse") & ~measures.has_input("keyboard")
    reading_counts = (
        with_day(filter_attributed(log))
        .groupBy(
            "username", "day", F.when(is_mouse_only, F.col("mouse")).alias("reading")
        )
        .agg(
            F.count("*").alias("samples"),
            F.count_if(~measures.is_active()).alias("inactive"),
        )
    )
    frequency = (
        F.when(F.col("reading").isNotNull(), F.col("samples"))
        .otherwise(0)
        .cast("double")
    )
    num_samples = F.sum("samples")
    num_mouse_only = F.sum(frequency)
    # Probability that two mouse-only samples are equal, shrunk toward 0 on days with few of them.
    repeat_rate = F.sum(frequency * (frequency - 1)) / (
        num_mouse_only * (num_mouse_only - 1) + 20
    )
    return reading_counts.groupBy("username", "day").agg(
        (F.sum("inactive") / num_samples).alias("inactive_share"),
        (num_mouse_only / num_samples).alias("mouse_only_share"),
        (F.max(frequency) / num_samples).alias("top_reading_share"),
        F.sqrt(repeat_rate).alias("repeat_rate"),
        F.log1p(F.least(F.max(frequency), F.lit(50))).alias("log_repeats"),
    )


def get_consensus_labels(audits: DataFrame) -> DataFrame:
    """Return ``username, day, label``, with a null label if audits are inconclusive or disagree."""
    verdict_col = "simulated_input"
    return audits.groupBy("username", F.col("audit_day").alias("day")).agg(
        F.when(F.min(verdict_col) == F.max(verdict_col), F.min(verdict_col)).alias(
            "label"
        )
    )


def detect(
    log: DataFrame,
    audits: DataFrame,
    holdout_start: date,
    model_dir: str,
    *,
    retrain: bool = True,
) -> DataFrame:
    """Score every user-day with a model trained on the audited days before ``holdout_start``.

    The model and its evaluation metrics for the held-out audited days are saved in ``model_dir``.
    If ``retrain`` is false, the previously saved model is used.
    """
    daily_features = materialize(
        build_daily_features(log)
        .join(get_consensus_labels(audits), ["username", "day"], "left")
        .withColumn("held_out", F.col("day") >= holdout_start),
        "input-features",
    )
    is_labelled = F.col("label").isNotNull()
    if retrain:
        classifier.train(
            daily_features.filter(is_labelled & ~F.col("held_out")),
            FEATURES,
            "label",
            model_dir,
        )
    scored = classifier.with_score(daily_features, model_dir)
    classifier.write_evaluation_metrics(
        scored.filter(is_labelled & F.col("held_out")), "label", model_dir
    )
    return scored.select("username", "day", "label", "held_out", "score")
