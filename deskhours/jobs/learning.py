"""Machine learning jobs. Each saves its model, output and evaluation metrics in ``model.path``.

With ``model.retrain = false``, a job that has a saved model applies it to the current log.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from deskhours.jobs.inputs import configured_log, staff_table
from deskhours.models import (
    activity_states,
    headcount,
    late_arrivals,
    simulated_input,
    work_patterns,
)
from deskhours.operators.activity import filter_attributed
from deskhours.operators.lateness import daily_first_login
from deskhours.settings import Settings, flag
from deskhours.sources import tables
from deskhours.workspace import store


def _model_path(settings: Settings) -> str:
    return settings.require("model.path").rstrip("/")


def _holdout_start_day(settings: Settings) -> date:
    return settings.require("model.first_unseen_day", date.fromisoformat)


def _should_retrain(settings: Settings) -> bool:
    return settings.get("model.retrain", True, flag)


def detect_simulated_input(spark: SparkSession, settings: Settings) -> DataFrame:
    """Score every user-day for device-simulated input, using a model trained on audited days."""
    scores = simulated_input.detect(
        configured_log(spark, settings),
        staff_table(spark, settings, tables.day_audits),
        _holdout_start_day(settings),
        _model_path(settings),
        retrain=_should_retrain(settings),
    )
    return store(scores, f"{_model_path(settings)}/scores")


def predict_late_arrivals(spark: SparkSession, settings: Settings) -> DataFrame:
    """Predict the probability that each arrival is late from the user's previous days."""
    scores = late_arrivals.predict(
        daily_first_login(filter_attributed(configured_log(spark, settings))),
        _holdout_start_day(settings),
        _model_path(settings),
        settings.rules(),
        retrain=_should_retrain(settings),
    )
    return store(scores, f"{_model_path(settings)}/scores")


def label_activity_states(spark: SparkSession, settings: Settings) -> DataFrame:
    """Label every sample as typing, reading, break or away."""
    log = configured_log(spark, settings)
    model_path = _model_path(settings)
    labelled = activity_states.train_and_label(
        log, model_path, retrain=_should_retrain(settings)
    )
    return store(labelled, f"{model_path}/samples")


def find_work_patterns(spark: SparkSession, settings: Settings) -> DataFrame:
    """Cluster users by work pattern and summarise each cluster."""
    users = work_patterns.find_patterns(
        configured_log(spark, settings), _model_path(settings)
    )
    return store(users, f"{_model_path(settings)}/users")


def forecast_headcount(spark: SparkSession, settings: Settings) -> DataFrame:
    """Forecast each site's headcount for calendar days from the start of the holdout period."""
    forecasts = headcount.forecast(
        configured_log(spark, settings),
        staff_table(spark, settings, tables.employees),
        staff_table(spark, settings, tables.calendar),
        _holdout_start_day(settings),
    )
    return headcount.write_forecasts_and_errors(forecasts, _model_path(settings))
