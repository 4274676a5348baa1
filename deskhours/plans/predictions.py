"""Entry points for model training and inference on a data directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from deskhours.models import (
    activity_states,
    headcount,
    late_arrivals,
    shift_starts,
    simulated_input,
    unusual_days,
    work_patterns,
)
from deskhours.operators.activity import filter_attributed
from deskhours.operators.lateness import daily_first_login
from deskhours.sources import tables
from deskhours.workspace import new_folder_path

FIRST_UNSEEN_DAY = date(2024, 3, 11)
CURRENT_SHIFTS_SINCE = date(2024, 3, 4)


def simulated_input_detection(
    spark: SparkSession, data_dir: str, held_out_from: date = FIRST_UNSEEN_DAY
) -> DataFrame:
    """Train a classifier on audited days to detect simulated input, and score every user-day."""
    log = tables.log(spark, data_dir)
    audits = tables.day_audits(spark, data_dir)
    return simulated_input.detect(
        log, audits, held_out_from, new_folder_path(spark, "simulated-input")
    )


def late_arrival_prediction(
    spark: SparkSession, data_dir: str, first_day: date = FIRST_UNSEEN_DAY
) -> DataFrame:
    """Predict the probability of a late arrival on each attended day from the user's history."""
    logins = daily_first_login(filter_attributed(tables.log(spark, data_dir)))
    return late_arrivals.predict(
        logins, first_day, new_folder_path(spark, "late-arrivals")
    )


def work_pattern_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into five work patterns and write a profile of each cluster."""
    return work_patterns.find_patterns(
        tables.log(spark, data_dir), new_folder_path(spark, "patterns")
    )


def site_headcount_forecast(
    spark: SparkSession, data_dir: str, first_day: date = FIRST_UNSEEN_DAY
) -> DataFrame:
    """Forecast each site's daily headcount and write the forecasts with their errors."""
    forecasts = headcount.forecast(
        tables.log(spark, data_dir),
        tables.employees(spark, data_dir),
        tables.calendar(spark, data_dir),
        first_day,
    )
    return headcount.write_forecasts_and_errors(
        forecasts, new_folder_path(spark, "headcount")
    )


def shift_start_inference(
    spark: SparkSession, data_dir: str, since: date = CURRENT_SHIFTS_SINCE
) -> DataFrame:
    """Infer each regular user's shift start from the log and compare it to the assigned shift."""
    inferred_starts = shift_starts.infer_starts(tables.log(spark, data_dir), since)
    return shift_starts.compare_to_assigned_shifts(
        inferred_starts, tables.shift_assignments(spark, data_dir)
    )


def unusual_day_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score and the top contributing feature for each user-day.

    Scores are relative to both the user's own days and their peers' days.
    """
    return unusual_days.score_days(
        tables.log(spark, data_dir), tables.employees(spark, data_dir)
    )


def activity_state_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the activity state model and label each sample as typing, reading, break or away."""
    return activity_states.train_and_label(
        tables.log(spark, data_dir), new_folder_path(spark, "states")
    )
