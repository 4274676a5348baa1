"""Tests for model accuracy on holdout data and for data leakage."""

import itertools
import json
import random
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from deskhours.models import (
    activity_states,
    headcount,
    late_arrivals,
    shift_starts,
    simulated_input,
    unusual_days,
)
from deskhours.operators.activity import filter_attributed
from deskhours.operators.lateness import daily_first_login
from deskhours.plans import fragments as sql
from deskhours.plans import predictions
from deskhours.sources import tables
from deskhours.workspace import materialize
from tests.support import (
    assert_same_rows,
    collect_as_dict,
    make_df,
    make_log_df,
    sample,
    make_samples,
    connect_duckdb,
)

HOLDOUT_START = predictions.FIRST_UNSEEN_DAY
AUDIT_SCHEMA = "username string, audit_day date, simulated_input boolean"


def area_under_roc(labelled_scores):
    positives, negatives = (
        np.array([s for label, s in labelled_scores if label is target])
        for target in (True, False)
    )
    return (np.sign(positives[:, None] - negatives).mean() + 1) / 2


def test_detects_simulated_input_without_label_leakage(spark, data_root, tmp_path):
    data_dir = data_root / "sf0.1"
    log = tables.log(spark, data_dir)
    audits = tables.day_audits(spark, data_dir)
    flipped_audits = audits.withColumn(
        "simulated_input",
        F.col("simulated_input") != (F.col("audit_day") >= HOLDOUT_START),
    )

    scores = simulated_input.detect(
        log, audits, HOLDOUT_START, str(tmp_path / "a")
    ).collect()
    flipped_label_scores = simulated_input.detect(
        log, flipped_audits, HOLDOUT_START, str(tmp_path / "b")
    )

    auc = area_under_roc([(row.label, row.score) for row in scores if row.held_out])
    assert auc >= 0.9
    saved_metrics = json.loads((tmp_path / "a/quality.json").read_text())
    assert saved_metrics["area_under_roc"] == pytest.approx(auc, abs=0.005)
    assert_same_rows(
        flipped_label_scores.select("username", "day", "score").collect(),
        [(row.username, row.day, row.score) for row in scores],
    )


@pytest.mark.parametrize(
    ("verdicts", "label"),
    [([], None), ([True, None, True], True), ([True, False], None)],
)
def test_scores_days_with_single_class_or_no_labels(spark, tmp_path, verdicts, label):
    log = make_log_df(
        spark, [sample("ann", "2024-01-01", None, None), sample(None, "2024-01-01")]
    )
    audits = make_df(
        spark,
        [("ann", date(2024, 1, 1), verdict) for verdict in verdicts],
        AUDIT_SCHEMA,
    )

    (row,) = simulated_input.detect(log, audits, HOLDOUT_START, str(tmp_path)).collect()

    assert row.label is label
    assert 0 < row.score < 1


def test_late_arrival_model_outperforms_base_rate(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    base_rate_query = f"SELECT avg(is_late::INT) FROM {sql.ATTRIBUTED_SPANS} WHERE day < '{HOLDOUT_START}'"
    ((base_rate,),) = connect_duckdb(data_dir).sql(base_rate_query).fetchall()

    labelled_scores = [
        row[2:]
        for row in predictions.late_arrival_prediction(spark, data_dir).collect()
    ]

    assert area_under_roc(labelled_scores) >= 0.8
    squared_error = sum(
        (is_late - probability) ** 2 for is_late, probability in labelled_scores
    )
    assert squared_error <= 0.75 * sum(
        (is_late - base_rate) ** 2 for is_late, _ in labelled_scores
    )


def test_late_arrival_prediction_has_no_same_day_or_future_leakage(
    spark, awkward_dir, tmp_path
):
    logins = daily_first_login(filter_attributed(tables.log(spark, awkward_dir)))
    on_time_login = F.when(
        F.col("day") >= HOLDOUT_START, F.col("day").cast("timestamp_ntz")
    )

    def predict_first_holdout_day(history, run_name):
        predicted = late_arrivals.predict(
            history, HOLDOUT_START, str(tmp_path / run_name)
        )
        return predicted.filter(F.col("day") == HOLDOUT_START).drop("is_late").collect()

    expected = predict_first_holdout_day(logins, "a")

    assert expected
    modified_logins = logins.withColumn(
        "login", on_time_login.otherwise(F.col("login"))
    )
    assert_same_rows(predict_first_holdout_day(modified_logins, "b"), expected)


def test_work_patterns_have_low_within_cluster_variance(spark, data_root):
    users = predictions.work_pattern_clusters(
        spark, str(data_root / "sf0.01")
    ).collect()
    points = np.array([row[1:5] for row in users])
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    clusters = np.array([row.cluster_id for row in users])
    centroids = np.array(
        [points[clusters == cluster].mean(axis=0) for cluster in range(5)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)

    assert (distances.argmin(axis=1) == clusters).mean() >= 0.9
    assert distances[np.arange(len(users)), clusters].sum() <= 0.5 * (points**2).sum()


def test_work_pattern_features(spark, awkward_dir):
    reference_sql = f"""
        SELECT username, count(*), avg(arrival_seconds) / 3600, avg(span_seconds) / 3600,
               (SELECT avg(active::INT) FROM {sql.ATTRIBUTED_SAMPLES} s WHERE s.username = d.username)
        FROM {sql.ATTRIBUTED_SPANS} d GROUP BY username HAVING count(*) >= 3
    """
    users = predictions.work_pattern_clusters(spark, awkward_dir).collect()

    assert {row.cluster_id for row in users} <= set(range(5))
    assert_same_rows(
        [row[:5] for row in users],
        connect_duckdb(awkward_dir).sql(reference_sql).fetchall(),
    )


def test_headcount_forecast_is_accurate_and_ignores_holdout_samples(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    staff_tables = tables.employees(spark, data_dir), tables.calendar(spark, data_dir)
    train_log = tables.log(spark, data_dir).filter(
        F.col("datetime").cast("date") < HOLDOUT_START
    )

    forecasts = predictions.site_headcount_forecast(spark, data_dir).collect()

    absolute_error = sum(
        abs(row.forecast_headcount - row.actual_headcount) for row in forecasts
    )
    assert absolute_error <= 0.15 * sum(row.actual_headcount for row in forecasts)
    assert_same_rows(
        headcount.forecast(train_log, *staff_tables, HOLDOUT_START)
        .drop("actual_headcount")
        .collect(),
        [(row.site, row.day, row.forecast_headcount) for row in forecasts],
    )


def test_forecast_covers_every_site_and_day_in_calendar(spark, awkward_dir):
    reference_sql = f"""
        SELECT site, calendar_day,
               (SELECT count(*) FROM {sql.ATTRIBUTED_SPANS} JOIN employees e USING (username)
                WHERE e.site = c.site AND day = calendar_day)
        FROM work_calendar c WHERE calendar_day >= '{HOLDOUT_START}'
    """
    forecasts = predictions.site_headcount_forecast(spark, awkward_dir).collect()

    assert all(row.forecast_headcount >= 0 for row in forecasts)
    assert_same_rows(
        [row[:3] for row in forecasts],
        connect_duckdb(awkward_dir).sql(reference_sql).fetchall(),
    )


def test_inferred_shift_starts_match_assigned_shifts(spark, data_root):
    users = (
        predictions.shift_start_inference(spark, str(data_root / "sf0.1"))
        .dropna()
        .collect()
    )
    assigned, inferred = np.array([row[1:] for row in users]).T
    within_tolerance = abs((inferred - assigned + 720) % 1440 - 720) <= 30

    assert within_tolerance.mean() >= 0.9
    assert within_tolerance[assigned >= 1200].mean() >= 0.9


def test_infers_shift_starts_around_midnight_and_for_always_on_machines(spark):
    rows = []
    for day_offset in range(8):
        day = datetime(2024, 3, 4) + timedelta(days=day_offset)
        rows += make_samples("night", day + timedelta(hours=22), "1" * 90)
        rows += make_samples(
            "midnight", day + timedelta(minutes=(-1) ** day_offset * 6), "1" * 60
        )
        rows += make_samples("left on", day, "0" * 120 + "1" * 60 + "0" * 108)
        rows += make_samples("never active", day + timedelta(hours=7), "00")
        rows += make_samples("seldom", day.replace(day=4), "1")

    inferred = shift_starts.infer_starts(make_log_df(spark, rows), date(2024, 3, 4))

    assert collect_as_dict(inferred.drop("last_day")) == {
        "night": 22 * 60,
        "midnight": 0,
        "left on": 10 * 60,
        "never active": 7 * 60,
    }


@pytest.mark.parametrize(("half_life_days", "hour"), [(4, 14), (10_000, 8)])
def test_shift_start_inference_weights_all_days_by_recency(spark, half_life_days, hour):
    rows = [
        sample("ann", datetime(2024, 3, day, 8 if day < 20 else 14))
        for day in range(4, 28)
    ]

    inferred = shift_starts.infer_starts(
        make_log_df(spark, rows), date(2024, 3, 4), half_life_days=half_life_days
    )

    assert inferred.first().inferred_minute == hour * 60


def test_injected_anomalies_score_highest(spark):
    anomalies = {
        ("user0", 3): ("arrival_hour", "02:00", "1" * 130, {}),
        ("user1", 5): (
            "workstation_novelty",
            "09:00",
            "1101" * 12,
            {"workstation": "foreign"},
        ),
        ("user2", 7): (
            "application_novelty",
            "09:00",
            "1101" * 12,
            {"app": "exporter"},
        ),
    }
    rows = []
    for user, day in itertools.product(
        [f"user{n}" for n in range(6)] + ["night"], range(1, 13)
    ):
        baseline = (
            None,
            "19:00" if user == "night" else f"09:0{day % 7}",
            "1101" * 12,
            {},
        )
        _, start, flags, overrides = anomalies.get((user, day), baseline)
        rows += make_samples(user, f"2024-01-{day:02} {start}", flags, **overrides)
    empty_roster = make_df(spark, [], "username string, department string")

    scores = unusual_days.score_days(make_log_df(spark, rows), empty_roster)

    top_rows = scores.orderBy(F.desc("score")).take(3)
    assert {(row.username, row.day.day): row.main_reason for row in top_rows} == {
        key: anomaly[0] for key, anomaly in anomalies.items()
    }


def test_every_user_day_has_finite_anomaly_score(spark, awkward_dir):
    user_days = (
        connect_duckdb(awkward_dir)
        .sql(f"SELECT username, day FROM {sql.ATTRIBUTED_SPANS}")
        .fetchall()
    )

    scores = predictions.unusual_day_scores(spark, awkward_dir).collect()

    assert_same_rows([row[:2] for row in scores], user_days)
    assert all(0 <= row.score <= 10 for row in scores)


def test_hmm_smoothing_matches_brute_force_path_enumeration():
    model = activity_states.HiddenMarkovModel.from_counts(
        np.random.default_rng(1).random((4, 21))
    )
    observations = [[3], [], [0], [9, 2]]
    state_weights = np.zeros((4, 4))
    transition_weights = np.zeros((4, 4))
    for path in itertools.product(range(4), repeat=4):
        steps = list(itertools.pairwise(path))
        weight = model.start[path[0]] * np.prod(
            [model.transition[step] for step in steps]
        )
        weight *= np.prod(
            [
                model.emission[state, symbols].prod()
                for state, symbols in zip(path, observations)
            ]
        )
        state_weights[range(4), path] += weight
        for step in steps:
            transition_weights[step] += weight

    padded = np.array(
        [sum(1 << symbol for symbol in symbols) for symbols in [*observations, [], []]]
    )[:, None]
    actual_states, actual_transitions = model.smooth(padded, np.array([4]))

    assert actual_states[:4, 0] == pytest.approx(state_weights / state_weights[0].sum())
    assert actual_transitions == pytest.approx(
        transition_weights / state_weights[0].sum()
    )


def test_recovers_hidden_states_for_holdout_users(spark):
    rng = random.Random(4)
    length_ranges = {
        "typing": (4, 12),
        "reading": (3, 8),
        "break": (1, 2),
        "away": (10, 25),
    }
    rows, ground_truth = [], {}
    for user in map(str, range(40)):
        event_time = datetime(2024, 1, 1, 6)
        for _ in range(8):
            active_state = rng.choice(["typing", "reading"])
            idle_state = rng.choice(["break"] * 3 + ["away"])
            for state in (active_state, idle_state):
                for _ in range(rng.randint(*length_ranges[state])):
                    keyboard = rng.randint(5, 60) if state == "typing" else 0
                    mouse = rng.randint(1, 40) if state in ("typing", "reading") else 0
                    rows.append(sample(user, event_time, float(keyboard), float(mouse)))
                    ground_truth[user, event_time] = state
                    event_time += timedelta(minutes=5)
    log = make_log_df(spark, rows)
    train_log = log.filter("int(username) < 30")
    holdout_log = log.filter("int(username) >= 30")

    model = activity_states.train(activity_states.build_sequences(train_log))
    labelled = activity_states.label_samples(
        holdout_log, activity_states.build_sequences(holdout_log), model
    )

    state_pairs = [
        (ground_truth[row.username, row.datetime], row.state)
        for row in labelled.collect()
    ]
    for state in activity_states.STATES:
        assert (
            np.mean(
                [
                    predicted == expected
                    for expected, predicted in state_pairs
                    if expected == state
                ]
            )
            >= 0.9
        )


def test_hmm_training_converges_and_samples_with_input_are_never_idle(spark, data_root):
    log = tables.log(spark, str(data_root / "sf0.001"))
    sequences = materialize(activity_states.build_sequences(log), "sequences")

    model = activity_states.train(sequences, tolerance=0.002)

    assert activity_states.run_em_step(model, sequences).distance(model) < 0.002
    idle_samples = activity_states.label_samples(log, sequences, model).filter(
        "is_idle"
    )
    assert idle_samples.count() > 0
    assert idle_samples.filter("keyboard > 0 OR mouse > 0").count() == 0


def test_every_sample_is_assigned_a_state(spark, awkward_dir):
    labelled = predictions.activity_state_model(spark, awkward_dir)
    samples = tables.log(spark, awkward_dir).select(*labelled.columns[:5])
    rows = labelled.collect()

    assert_same_rows([row[:5] for row in rows], samples.collect())
    assert all(
        row.state in activity_states.STATES and 0.25 <= row.confidence <= 1
        for row in rows
    )
