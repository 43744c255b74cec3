"""A small multilayer perceptron for customer classification, with ReLU activations and early stopping.

Training uses federated averaging (McMahan et al., 2017): in each epoch, every shard runs Adam locally from the shared
weights and the results are averaged. The same pass evaluates the epoch's starting weights on the validation set.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillwise import defaults
from tillwise.functions.arrays import to_matrix, to_vector
from tillwise.models.holdout import TrainTestData, to_prediction_log, predict_by_fold
from tillwise.operators.points import Shards
from tillwise.operators.splits import with_test_flag

HIDDEN_UNITS = (64, 32)
MAX_EPOCHS = 1000

# Stop training once validation accuracy has not improved by MIN_IMPROVEMENT for more than PATIENCE epochs.
VALIDATION_FRACTION = 0.1
PATIENCE = 10
MIN_IMPROVEMENT = 1e-4

# Three times Adam's default learning rate; averaging across shards offsets the larger steps.
LEARNING_RATE = 3e-3
BATCH_SIZE = 32

# Adam's default decay rates and a small L2 penalty on the weights.
_ADAM_BETAS = (0.9, 0.999)
_WEIGHT_DECAY = 5e-7

# The state of a dead ReLU decays towards subnormal floats, which make arithmetic very slow. To avoid this, values
# below the threshold are periodically flushed to 0.
_FLUSH_THRESHOLD = 1e-100
_STEPS_PER_FLUSH = 64


@dataclass(frozen=True)
class Network:
    """A trained MLP: the layer sizes, plus each fit's best weights (flattened) and validation accuracy per epoch."""

    sizes: tuple[int, ...]
    weights: np.ndarray
    history: tuple[list[float], ...]

    @classmethod
    def fit(
        cls,
        data: TrainTestData,
        hidden_units: Sequence[int] = HIDDEN_UNITS,
        max_passes: int = MAX_EPOCHS,
        seed: int = defaults.SEED,
        learning_rate: float = LEARNING_RATE,
        batch_size: int = BATCH_SIZE,
    ) -> "Network":
        """Train one network per fit. The result depends only on the data and arguments, not on the cluster size."""
        layer_sizes = (data.train.dimensions, *hidden_units, 1)
        fit_ids = data.fits
        split_df = with_test_flag(data.shards.rows, "id", VALIDATION_FRACTION, seed)
        shards = replace(
            data.shards, rows=split_df.withColumnRenamed("is_test", "is_held_back")
        )

        # Each fit's state holds its weights and Adam's first and second moment estimates.
        initial_weights = _initialize_weights(layer_sizes, np.random.default_rng(seed))
        states = np.tile(
            [initial_weights, 0 * initial_weights, 0 * initial_weights],
            (len(fit_ids), 1, 1),
        )
        best_weights = states[:, 0].copy()
        history = tuple([] for _ in fit_ids)
        stalled_epochs = np.zeros(len(fit_ids), int)
        for epoch in range(max_passes):
            active = np.flatnonzero(stalled_epochs <= PATIENCE)
            if not len(active):
                break
            results = _train_epoch(
                shards,
                layer_sizes,
                states[active],
                fit_ids[active],
                epoch,
                seed,
                learning_rate,
                batch_size,
            )
            for fit_idx, (accuracy, new_state) in zip(active, results):
                best_accuracy = max(history[fit_idx], default=-1.0)
                if accuracy > best_accuracy:
                    best_weights[fit_idx] = states[fit_idx, 0]
                stalled_epochs[fit_idx] = (
                    0
                    if accuracy >= best_accuracy + MIN_IMPROVEMENT
                    else stalled_epochs[fit_idx] + 1
                )
                history[fit_idx].append(accuracy)
                states[fit_idx] = new_state
        return cls(layer_sizes, best_weights, history)

    def predictions(self, df: DataFrame) -> DataFrame:
        """Return each row's ``score`` (class-1 probability) and ``prediction`` (1 if the score exceeds 0.5)."""

        def predict_proba(activations: np.ndarray, fit_idx: int) -> np.ndarray:
            # Unlike matmul, einsum computes every row the same way, so identical inputs get identical scores.
            for matrix, bias in _unpack_layers(self.sizes, self.weights[fit_idx]):
                output = np.einsum("ij,jk->ik", activations, matrix) + bias
                activations = np.maximum(output, 0)
            return _sigmoid(output[:, 0])

        scored_df = to_prediction_log(df, predict_by_fold(predict_proba).alias("score"))
        return scored_df.withColumn("prediction", (col("score") > 0.5).cast("double"))


def _train_epoch(
    shards: Shards,
    layer_sizes: tuple[int, ...],
    states: np.ndarray,
    fit_ids: np.ndarray,
    epoch: int,
    seed: int,
    learning_rate: float,
    batch_size: int,
) -> list[tuple[float, np.ndarray]]:
    """Train for one epoch and return each fit's pre-update validation accuracy and updated state."""

    def train_chunk(chunk: pa.Table) -> np.ndarray:
        points = to_matrix(chunk["point"])
        labels = to_vector(chunk["label"])
        is_validation = to_vector(chunk["is_held_back"])
        counts = []
        train_indices = []
        for state, fit_id in zip(states, fit_ids):
            in_train_folds = to_vector(chunk["fold"]) != fit_id
            log_odds = _forward_pass(
                _unpack_layers(layer_sizes, state[0]),
                points[in_train_folds & is_validation],
            )[-1][:, 0]
            is_correct = (log_odds > 0) == labels[in_train_folds & is_validation]
            train_indices.append(
                np.random.default_rng([seed, epoch]).permutation(
                    np.flatnonzero(in_train_folds & ~is_validation)
                )
            )
            counts.append([is_correct.sum(), len(is_correct), len(train_indices[-1])])
        new_states = _run_local_epoch(
            layer_sizes,
            states,
            points,
            labels,
            train_indices,
            learning_rate,
            batch_size,
            epoch,
        )
        return np.array(
            [
                np.concatenate([fit_counts, state.ravel() * fit_counts[2]])
                for fit_counts, state in zip(counts, new_states)
            ]
        )

    totals = shards.total(train_chunk)
    return [
        (
            num_correct / max(num_val, 1),
            weighted_sum.reshape(state.shape) / num_train if num_train else state,
        )
        for (num_correct, num_val, num_train), weighted_sum, state in zip(
            totals[:, :3], totals[:, 3:], states
        )
    ]


def _run_local_epoch(
    layer_sizes: tuple[int, ...],
    states: np.ndarray,
    points: np.ndarray,
    labels: np.ndarray,
    train_indices: Sequence[np.ndarray],
    learning_rate: float,
    batch_size: int,
    completed_epochs: int,
) -> np.ndarray:
    """Train each fit for one more epoch over its ``train_indices``, in order, and return the updated states.

    Call overhead dominates the cost of a step, so steps are vectorized across fits while all have a full batch left.
    """
    stacked_states = states.swapaxes(0, 1).copy()
    prior_steps = [
        completed_epochs * -(-len(indices) // batch_size) for indices in train_indices
    ]
    shared_steps = min(map(len, train_indices)) // batch_size
    _apply_adam_steps(
        layer_sizes,
        stacked_states,
        points,
        labels,
        np.array([indices[: shared_steps * batch_size] for indices in train_indices]),
        learning_rate,
        batch_size,
        prior_steps,
    )
    for fit_idx, indices in enumerate(train_indices):
        remaining = indices[None, shared_steps * batch_size :]
        _apply_adam_steps(
            layer_sizes,
            stacked_states[:, fit_idx : fit_idx + 1],
            points,
            labels,
            remaining,
            learning_rate,
            batch_size,
            [prior_steps[fit_idx] + shared_steps],
        )
    return stacked_states.swapaxes(0, 1)


def _apply_adam_steps(
    layer_sizes: tuple[int, ...],
    state: np.ndarray,
    points: np.ndarray,
    labels: np.ndarray,
    train_indices: np.ndarray,
    learning_rate: float,
    batch_size: int,
    prior_steps: Sequence[int],
) -> None:
    """Update several fits in place with Adam on the log loss. ``prior_steps`` holds each fit's step count so far."""
    weights, first_moment, second_moment = state
    gradient, scratch = np.empty((2, *weights.shape))
    layers = _unpack_layers(layer_sizes, weights)
    layer_grads = _unpack_layers(layer_sizes, gradient)
    for step, start in enumerate(range(0, train_indices.shape[1], batch_size), start=1):
        batch_indices = train_indices[:, start : start + batch_size]
        *inputs, output = _forward_pass(layers, points.take(batch_indices, axis=0))
        error = (
            _sigmoid(output) - labels.take(batch_indices)[..., None]
        ) / batch_indices.shape[1]
        for (matrix, _), (matrix_grad, bias_grad), activations in reversed(
            list(zip(layers, layer_grads, inputs))
        ):
            np.matmul(activations.mT, error, out=matrix_grad)
            matrix_grad += _WEIGHT_DECAY * matrix
            error.sum(axis=1, keepdims=True, out=bias_grad)
            if activations is not inputs[0]:
                error = error @ matrix.mT
                error *= activations > 0
        first_moment += np.multiply(
            np.subtract(gradient, first_moment, out=scratch),
            1 - _ADAM_BETAS[0],
            out=scratch,
        )
        np.square(gradient, out=scratch)
        second_moment += np.multiply(
            np.subtract(scratch, second_moment, out=scratch),
            1 - _ADAM_BETAS[1],
            out=scratch,
        )
        np.add(np.sqrt(second_moment, out=scratch), 1e-8, out=scratch)
        for fit_idx, step_offset in enumerate(prior_steps):
            bias_correction = math.sqrt(1 - _ADAM_BETAS[1] ** (step_offset + step)) / (
                1 - _ADAM_BETAS[0] ** (step_offset + step)
            )
            np.multiply(
                first_moment[fit_idx],
                learning_rate * bias_correction,
                out=gradient[fit_idx],
            )
        weights -= np.divide(gradient, scratch, out=scratch)
        if step % _STEPS_PER_FLUSH == 0:
            state[np.abs(state) < _FLUSH_THRESHOLD] = 0


def _unpack_layers(
    layer_sizes: tuple[int, ...], flat_params: np.ndarray
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return per-layer (weight matrix, bias) views into a flat parameter vector or a stack of such vectors."""
    end_offsets = np.cumsum(
        [(fan_in + 1) * fan_out for fan_in, fan_out in pairwise(layer_sizes)]
    )
    parts = np.split(flat_params, end_offsets[:-1], axis=-1)
    blocks = [
        part.reshape(*flat_params.shape[:-1], -1, fan_out)
        for part, fan_out in zip(parts, layer_sizes[1:])
    ]
    return [(block[..., :-1, :], block[..., -1:, :]) for block in blocks]


def _forward_pass(
    layers: list[tuple[np.ndarray, np.ndarray]], points: np.ndarray
) -> list[np.ndarray]:
    activations = [points]
    for matrix, bias in layers[:-1]:
        activations.append(np.maximum(activations[-1] @ matrix + bias, 0))
    return [*activations, activations[-1] @ layers[-1][0] + layers[-1][1]]


def _initialize_weights(
    layer_sizes: tuple[int, ...], rng: np.random.Generator
) -> np.ndarray:
    """Return a flat parameter vector with Glorot uniform initialization (Glorot and Bengio, 2010)."""
    return np.concatenate(
        [
            rng.uniform(-1, 1, (fan_in + 1) * fan_out) * np.sqrt(6 / (fan_in + fan_out))
            for fan_in, fan_out in pairwise(layer_sizes)
        ]
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
