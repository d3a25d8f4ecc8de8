"""Logistic regression on hashed features, trained on soft labels."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from playtally.llm.common.arrays import (
    distinct_in_lists,
    list_sums,
    mix64,
    list_offsets,
    list_parent_indices,
    concat_ranges,
)
from playtally.llm.quality.labellers import ABUSE, CLUTTER, REPETITION, TextMetrics

NUM_FEATURES = 1 << 18

# Multiples of a metric's faulty threshold. Each edge that the metric reaches sets a binary feature.
_METRIC_BIN_EDGES = np.array([0.25, 0.5, 0.75, 1.0, 1.25, 1.5, 2.0])
# Added to the text length when normalising term counts, since short texts are weak evidence.
_SMOOTHING_WORDS = 100
_TRAINING_STEPS = 400
_BATCH_SIZE = 64
_LEARNING_RATE = 0.4
# Initial AdaGrad accumulator. Stops a rare feature from getting a large weight on its first update.
_DAMPING = 0.1


class SparseFeatures(NamedTuple):
    """A sparse feature matrix with one row per text and `sizes[i]` entries in row i."""

    slots: np.ndarray
    values: np.ndarray
    sizes: np.ndarray

    def probabilities(self, weights: np.ndarray) -> np.ndarray:
        """Return the sigmoid of each row's weighted sum."""
        return (
            1 + np.tanh(list_sums(weights[self.slots] * self.values, self.sizes) / 2)
        ) / 2


def hashed_features(metrics: TextMetrics) -> SparseFeatures:
    """Build hashed features from each text's words, word shapes and binned metrics, plus a bias."""
    labellers = (*CLUTTER, *REPETITION, *ABUSE)
    bin_edges = np.outer(
        [labeller.faulty_from for labeller in labellers], _METRIC_BIN_EDGES
    )
    bin_mask = (metrics.measured(labellers)[:, :, None] >= bin_edges).reshape(
        len(metrics.n_words), -1
    )
    bin_text_indices, bin_indices = np.nonzero(np.insert(bin_mask, 0, True, axis=1))
    shapes, shape_counts, n_shapes = distinct_in_lists(metrics.shapes, metrics.n_words)

    hashes = [metrics.terms, mix64(mix64(shapes)), mix64(bin_indices + 1)]
    text_indices = np.concatenate(
        [
            list_parent_indices(metrics.n_terms),
            list_parent_indices(n_shapes),
            bin_text_indices,
        ]
    )
    values = [
        _sqrt_term_frequencies(metrics.term_counts, metrics.n_terms),
        _sqrt_term_frequencies(shape_counts, n_shapes),
        np.ones(len(bin_text_indices)),
    ]
    sort_order = np.argsort(text_indices, kind="stable")
    return SparseFeatures(
        (np.concatenate(hashes) & np.uint64(NUM_FEATURES - 1)).astype(np.int32)[
            sort_order
        ],
        np.concatenate(values).astype(np.float32)[sort_order],
        np.bincount(text_indices, minlength=len(metrics.n_words)),
    )


def fit_weights(features: SparseFeatures, targets: np.ndarray, seed: int) -> np.ndarray:
    """Minimise the cross-entropy against `targets` using AdaGrad on random mini-batches."""
    weights = np.zeros(NUM_FEATURES)
    squared_grad_sums = np.full(NUM_FEATURES, _DAMPING)
    if not len(targets):
        return weights
    offsets = list_offsets(features.sizes)
    order = np.random.default_rng(seed).permutation(len(targets))
    n_steps = max(_TRAINING_STEPS, 2 * len(order) // _BATCH_SIZE)
    for rows in np.resize(order, (n_steps, min(_BATCH_SIZE, len(order)))):
        entries = concat_ranges(offsets[rows], features.sizes[rows])
        batch = SparseFeatures(
            features.slots[entries], features.values[entries], features.sizes[rows]
        )
        errors = np.repeat(batch.probabilities(weights) - targets[rows], batch.sizes)
        gradient = np.bincount(batch.slots, errors * batch.values, NUM_FEATURES)[
            batch.slots
        ]
        # Duplicate feature indices are assigned the same value, so each update applies only once.
        squared_grad_sums[batch.slots] += gradient**2
        weights[batch.slots] -= (
            _LEARNING_RATE * gradient / np.sqrt(squared_grad_sums[batch.slots])
        )
    return weights


def _sqrt_term_frequencies(counts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    return np.sqrt(
        counts / np.repeat(list_sums(counts, sizes) + _SMOOTHING_WORDS, sizes)
    )
