"""Hidden Markov model of user activity: typing, reading, on a break or away.

Breaks and absences are indistinguishable in a single sample and differ only in duration, so the
model learns the threshold that the idle rule hard-codes. Training uses Baum-Welch (Rabiner 1989):
tasks compute expected counts for their sequences, and Spark aggregates them.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskhours.functions import clock, measures
from deskhours.functions.arithmetic import floor_div
from deskhours.operators.activity import filter_timestamped, with_day
from deskhours.operators.joins import join_null_safe
from deskhours.operators.presence import SLOT_SECONDS
from deskhours.sources import folders
from deskhours.workspace import materialize

# Serialize this module with task closures so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

STATES = ("typing", "reading", "break", "away")

# A counter's level is the number of these bounds it exceeds, or 0 if there is no input.
_LEVEL_BOUNDS = (0, 8, 25)
_NUM_LEVELS = len(_LEVEL_BOUNDS) + 1
_NUM_SYMBOLS = _NUM_LEVELS * _NUM_LEVELS
_SEQUENCE_BATCH_SIZE = 512
_SEQUENCE_KEYS = ["username", "workstation", "day"]
_DECODED_SCHEMA = (
    "username string, workstation string, day date, "
    "first_slot int, states array<tinyint>, beliefs array<double>"
)


@dataclass(frozen=True)
class HiddenMarkovModel:
    """Initial state, transition and emission probabilities of an HMM."""

    start: np.ndarray
    transition: np.ndarray
    emission: np.ndarray

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> HiddenMarkovModel:
        """Build a model from one row per state of start, transition and emission counts."""
        start, transition, emission = np.split(counts, [1, 1 + len(STATES)], axis=1)
        return cls(
            start.ravel() / start.sum(),
            transition / transition.sum(axis=1, keepdims=True),
            emission / emission.sum(axis=1, keepdims=True),
        )

    def distance(self, other: HiddenMarkovModel) -> float:
        """Return the maximum absolute difference between the two models' probabilities."""
        return max(
            np.abs(probs - getattr(other, name)).max()
            for name, probs in vars(self).items()
        )

    def smooth(
        self, symbol_masks: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run forward-backward on a ``time x sequence`` matrix of observed-symbol bitmasks.

        Returns the posterior state probabilities per position and the expected transition counts.
        """
        likelihood_by_mask = np.ones((1, len(STATES)))
        for symbol_probs in self.emission.T:
            likelihood_by_mask = np.vstack(
                [likelihood_by_mask, likelihood_by_mask * symbol_probs]
            )
        likelihood = likelihood_by_mask[symbol_masks]
        forward = np.empty_like(likelihood)
        state_prior = self.start
        for t in range(len(symbol_masks)):
            forward[t] = state_prior * likelihood[t]
            evidence = forward[t].sum(axis=1, keepdims=True)
            forward[t] /= evidence
            likelihood[t] /= evidence
            state_prior = forward[t] @ self.transition
        backward = np.ones_like(likelihood)
        transitions = np.zeros_like(self.transition)
        for t in range(len(symbol_masks) - 1, 0, -1):
            weighted_backward = likelihood[t] * backward[t]
            backward[t - 1] = weighted_backward @ self.transition.T
            transitions += forward[t - 1].T @ (
                weighted_backward * (t < lengths)[:, None]
            )
        return forward * backward, transitions * self.transition


def save_model(spark: SparkSession, model: HiddenMarkovModel, path: str) -> None:
    folders.write_note(
        spark, path, {name: probs.tolist() for name, probs in vars(model).items()}
    )


def load_model(spark: SparkSession, path: str) -> HiddenMarkovModel:
    params = folders.read_metadata(spark, path)
    if not params:
        raise FileNotFoundError(f"no state model at {path}")
    return HiddenMarkovModel(
        **{name: np.array(probs) for name, probs in params.items()}
    )


def _prior_counts() -> np.ndarray:
    """Return the pseudocounts that initialize training and keep states aligned with their labels.

    Zero probabilities stay zero during training, so any input rules out ``break`` and ``away``.
    """
    high_input = [0.05, 0.25, 0.35, 0.35]
    low_input = [0.85, 0.13, 0.01, 0.01]
    no_input = [1, 0, 0, 0]
    keyboard_and_mouse = [
        (high_input, high_input),
        (low_input, high_input),
        (no_input, no_input),
        (no_input, no_input),
    ]
    emission = [
        np.outer(keyboard, mouse).ravel() for keyboard, mouse in keyboard_and_mouse
    ]
    transition = [
        [0.75, 0.13, 0.10, 0.02],
        [0.25, 0.63, 0.10, 0.02],
        [0.40, 0.20, 0.39, 0.01],
        [0.05, 0.02, 0.01, 0.92],
    ]
    return np.hstack([np.full((len(STATES), 1), 0.25), transition, emission])


def _observation_symbol() -> Column:
    def bucketize(counter: str) -> Column:
        level = sum((F.col(counter) > bound).cast("int") for bound in _LEVEL_BOUNDS)
        return F.when(measures.has_input(counter), level).otherwise(0)

    return bucketize("keyboard") * _NUM_LEVELS + bucketize("mouse")


def _slot() -> Column:
    return floor_div(clock.second_of_day("datetime"), SLOT_SECONDS).cast("int")


def build_sequences(log: DataFrame) -> DataFrame:
    """Return one ``username, workstation, day, steps`` row per user, workstation and day.

    A step packs a five-minute slot and a symbol observed in it into one integer. There are only
    4,608 distinct steps, so sequence length is bounded regardless of how many rows a login sends.
    """
    steps = F.sort_array(F.collect_set("step")).alias("steps")
    observations = with_day(filter_timestamped(log)).withColumn(
        "step", _slot() * _NUM_SYMBOLS + _observation_symbol()
    )
    return observations.groupBy(*_SEQUENCE_KEYS).agg(steps)


def _to_observation_matrix(
    steps: pa.ListArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the ``time x sequence`` symbol bitmasks and each sequence's first slot and length."""
    slots, symbols = np.divmod(steps.flatten().to_numpy(), _NUM_SYMBOLS)
    sizes = steps.value_lengths().to_numpy()
    ends = np.cumsum(sizes)
    first_slots = slots[ends - sizes]
    lengths = slots[ends - 1] - first_slots + 1
    sequence_ids = np.repeat(np.arange(len(sizes)), sizes)
    matrix = np.zeros((lengths.max(), len(sizes)), symbols.dtype)
    np.bitwise_or.at(
        matrix, (slots - first_slots[sequence_ids], sequence_ids), 1 << symbols
    )
    return matrix, first_slots, lengths


def _batch_by_length(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield small batches of similar-length sequences to minimize padding."""
    for batch in batches:
        steps = batch["steps"].flatten().to_numpy()
        sizes = batch["steps"].value_lengths().to_numpy()
        ends = np.cumsum(sizes)
        sorted_batch = batch.take(np.argsort(steps[ends - 1] - steps[ends - sizes]))
        for offset in range(0, len(sorted_batch), _SEQUENCE_BATCH_SIZE):
            yield sorted_batch.slice(offset, _SEQUENCE_BATCH_SIZE)


def _expected_counts(model: HiddenMarkovModel, sequences: DataFrame) -> np.ndarray:
    def compute_partition_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros_like(_prior_counts())
        for batch in _batch_by_length(batches):
            symbol_masks, _, lengths = _to_observation_matrix(batch["steps"])
            posterior, transitions = model.smooth(symbol_masks, lengths)
            is_observed = symbol_masks > 0
            emissions = posterior[is_observed].T @ (
                symbol_masks[is_observed][:, None] >> np.arange(_NUM_SYMBOLS) & 1
            )
            counts += np.column_stack(
                [posterior[0].sum(axis=0), transitions, emissions]
            )
        yield pa.record_batch({"cell": np.arange(counts.size), "count": counts.ravel()})

    partial_counts = sequences.select("steps").mapInArrow(
        compute_partition_counts, "cell long, count double"
    )
    totals = np.zeros_like(_prior_counts())
    for cell, total in partial_counts.groupBy("cell").sum("count").collect():
        totals.flat[cell] = total
    return totals


def run_em_step(model: HiddenMarkovModel, sequences: DataFrame) -> HiddenMarkovModel:
    """Return the model after one EM iteration over materialized :func:`build_sequences` output."""
    return HiddenMarkovModel.from_counts(
        _prior_counts() + _expected_counts(model, sequences)
    )


def train(sequences: DataFrame, tolerance: float = 0.005) -> HiddenMarkovModel:
    """Run EM until every probability changes by less than ``tolerance``, with no iteration cap."""
    if tolerance <= 0:
        raise ValueError(f"tolerance must be above 0, not {tolerance}")
    model = HiddenMarkovModel.from_counts(_prior_counts())
    max_change = math.inf
    while max_change >= tolerance:
        updated_model = run_em_step(model, sequences)
        model, max_change = updated_model, updated_model.distance(model)
    return model


def label_samples(
    log: DataFrame, sequences: DataFrame, model: HiddenMarkovModel
) -> DataFrame:
    """Label each sample with its most likely ``state``, its ``confidence`` and ``is_idle``.

    Samples without a timestamp have no sequence context and are classified by their counters alone.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _batch_by_length(batches):
            symbol_masks, first_slots, lengths = _to_observation_matrix(batch["steps"])
            posterior, _ = model.smooth(symbol_masks, lengths)
            unpadded = posterior.swapaxes(0, 1)[
                np.arange(len(symbol_masks)) < lengths[:, None]
            ]
            offsets = np.append(0, np.cumsum(lengths)).astype("int32")
            states = unpadded.argmax(axis=1).astype("int8")
            yield pa.record_batch(
                {
                    **{name: batch[name] for name in _SEQUENCE_KEYS},
                    "first_slot": first_slots,
                    "states": pa.ListArray.from_arrays(offsets, states),
                    "beliefs": pa.ListArray.from_arrays(
                        offsets, unpadded.max(axis=1).clip(max=1)
                    ),
                }
            )

    decoded = materialize(sequences.mapInArrow(decode, _DECODED_SCHEMA), "decoded-days")
    samples = log.select("username", "workstation", "datetime", "keyboard", "mouse")
    position = _slot() - F.col("first_slot")
    timestamped = join_null_safe(
        with_day(filter_timestamped(samples)), decoded, _SEQUENCE_KEYS, "left"
    ).select(
        *samples.columns,
        F.get("states", position).alias("state"),
        F.get("beliefs", position).alias("confidence"),
    )

    posterior_by_symbol = model.emission * model.start[:, None]
    posterior_by_symbol /= posterior_by_symbol.sum(axis=0)
    untimestamped = samples.filter(F.col("datetime").isNull()).withColumns(
        {
            "state": F.get(
                F.lit(posterior_by_symbol.argmax(axis=0).tolist()),
                _observation_symbol(),
            ),
            "confidence": F.get(
                F.lit(posterior_by_symbol.max(axis=0).tolist()), _observation_symbol()
            ),
        }
    )
    return (
        timestamped.unionByName(untimestamped)
        .withColumn("state", F.get(F.lit(list(STATES)), F.col("state").cast("int")))
        .withColumn("is_idle", F.col("state") == "away")
    )


def train_and_label(
    log: DataFrame, model_dir: str, *, retrain: bool = True
) -> DataFrame:
    """Label ``log`` with the model in ``model_dir``, first fitting and saving it if ``retrain``."""
    spark = log.sparkSession
    model_path = f"{model_dir}/model.json"
    sequences = materialize(build_sequences(log), "sequences")
    if retrain:
        save_model(spark, train(sequences), model_path)
    return label_samples(log, sequences, load_model(spark, model_path))
