"""Learn binary codes with iterative quantisation (ITQ; Gong and Lazebnik, CVPR 2011).

Vectors are centred and projected onto their principal components, then a rotation is learned that
minimises their distance to the vertices of a binary hypercube. This balances variance across the
bits, so each is set for about half of the vectors. Longer codes concatenate rotations from several
random initialisations.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np

_MAX_COMPONENTS = 128
_ITERATIONS = 30
_MAX_TABLES = 96
_CALIBRATION_PAIRS = 4000
# Pseudo-count of zero vectors that shrinks the mean towards the origin. The exact mean of a few
# near-duplicates would lie between them and give them opposite codes.
_CENTRE_PRIOR = 100


class Quantiser(NamedTuple):
    """Encodes vectors as binary codes, split into one substring of `bits` bits per hash table."""

    centre: np.ndarray
    projection: np.ndarray
    bits: int

    def signs(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return each unit vector's binary code as a row of booleans."""
        return (unit_vectors - self.centre) @ self.projection > 0

    def substrings(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return each unit vector's binary code as a row of integers, one per substring."""
        signs = self.signs(unit_vectors).reshape(len(unit_vectors), -1, self.bits)
        return signs @ (1 << np.arange(self.bits))


def to_unit_vectors(vectors: np.ndarray, dimension: int) -> np.ndarray:
    """Truncate or zero-pad the vectors to `dimension` and return them as L2-normalised rows."""
    rows = np.zeros((len(vectors), dimension))
    for row, vector in zip(rows, vectors):
        row[: len(vector)] = vector[:dimension]
    # Rescale first so that squaring extreme values does not overflow or underflow.
    rows /= np.maximum(np.abs(rows).max(axis=1, keepdims=True), np.finfo(float).tiny)
    return rows / np.maximum(
        np.linalg.norm(rows, axis=1, keepdims=True), np.finfo(float).tiny
    )


def learn_rotation(points: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Fit an ITQ rotation by alternating binarisation and orthogonal Procrustes updates."""
    rotation, _ = np.linalg.qr(rng.standard_normal((points.shape[1],) * 2))
    for _ in range(_ITERATIONS):
        codes = np.where(points @ rotation > 0, 1.0, -1.0)
        u, _, vt = np.linalg.svd(points.T @ codes)
        rotation = u @ vt
    return rotation


def fit_quantiser(
    sample: np.ndarray, *, bits: int, cosine: float, recall: float, seed: int
) -> Quantiser:
    """Fit a quantiser on a `sample` of unit vectors, with just enough substrings to reach `recall`.

    Recall is measured on calibration pairs with a similarity of exactly `cosine`, the worst case.
    If the maximum number of tables cannot reach the target with substrings of `bits` bits, shorter
    substrings are used.
    """
    rng = np.random.default_rng(seed)
    centre = sample.sum(axis=0) / (len(sample) + _CENTRE_PRIOR)
    centred = sample - centre
    components = np.linalg.eigh(centred.T @ centred)[1][:, -_MAX_COMPONENTS:]
    points = centred @ components
    anchors, positives = _generate_calibration_pairs(sample, cosine, rng)

    projection = np.empty((len(centre), 0))
    bit_matches = np.empty((_CALIBRATION_PAIRS, 0), bool)
    for length in range(bits, 0, -1):
        retrieved = np.zeros(_CALIBRATION_PAIRS, bool)
        for end in range(length, length * _MAX_TABLES + 1, length):
            while projection.shape[1] < end:
                extension = Quantiser(
                    centre, components @ learn_rotation(points, rng), length
                )
                projection = np.hstack([projection, extension.projection])
                bit_matches = np.hstack(
                    [
                        bit_matches,
                        extension.signs(anchors) == extension.signs(positives),
                    ]
                )
            retrieved |= bit_matches[:, end - length : end].all(axis=1)
            if retrieved.mean() >= recall:
                return Quantiser(centre, projection[:, :end], length)
    return Quantiser(centre, np.zeros((len(centre), 1)), 1)


def _generate_calibration_pairs(
    sample: np.ndarray, cosine: float, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Generate pairs at similarity `cosine` by rotating samples towards other samples plus noise."""
    anchors, targets = rng.choice(sample, (2, _CALIBRATION_PAIRS))
    targets = targets + rng.standard_normal(targets.shape) / math.sqrt(sample.shape[1])
    orthogonal = targets - anchors * np.sum(anchors * targets, axis=1, keepdims=True)
    orthogonal = to_unit_vectors(orthogonal, sample.shape[1])
    return anchors, cosine * anchors + math.sqrt(1 - cosine**2) * orthogonal
