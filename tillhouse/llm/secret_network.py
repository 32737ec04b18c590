"""A character-level CNN that classifies candidate secrets, and its probability calibration.

The input is a candidate value with its left and right context. The layers are character embeddings,
a convolution, pooling over each of the three regions, and a hidden layer. Long candidates are split
into consecutive frames, whose logits are averaged.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tillhouse.llm.learning import Adam, minibatches, sigmoid

BEFORE_CHARS, VALUE_CHARS, AFTER_CHARS = 24, 40, 8

_FRAME_CHARS = BEFORE_CHARS + VALUE_CHARS + AFTER_CHARS
_VALUE_SLICE = slice(BEFORE_CHARS, BEFORE_CHARS + VALUE_CHARS)
_FRAME_SLICES = (
    slice(0, _VALUE_SLICE.start),
    _VALUE_SLICE,
    slice(_VALUE_SLICE.stop, _FRAME_CHARS),
)
_ALPHABET = 128
_EMBEDDING = 10
_KERNEL = 5
_FILTERS = 32
_HIDDEN = 24
_FRAME_BATCH_SIZE = 256


class Candidate(NamedTuple):
    """A potential secret with its surrounding context."""

    before: str
    value: str
    after: str


def to_frames(candidates: Sequence[Candidate]) -> tuple[np.ndarray, np.ndarray]:
    """Return character-code frames covering each candidate, and each frame's candidate index."""
    frames, candidate_indices = [], []
    for candidate_idx, (before, value, after) in enumerate(candidates):
        left = before[-BEFORE_CHARS:].rjust(BEFORE_CHARS, "\0")
        right = after[:AFTER_CHARS].ljust(AFTER_CHARS, "\0")
        last_start = max(0, len(value) - VALUE_CHARS)
        for start in (*range(0, last_start, VALUE_CHARS), last_start):
            middle = value[start : start + VALUE_CHARS].ljust(VALUE_CHARS, "\0")
            frames.append(left + middle + right)
            candidate_indices.append(candidate_idx)
    codes = np.frombuffer("".join(frames).encode("ascii", "replace"), np.uint8)
    return codes.reshape(-1, _FRAME_CHARS), np.array(candidate_indices, np.intp)


class CharacterNetwork:
    """Character-level CNN with forward and backward passes implemented in NumPy."""

    def __init__(self) -> None:
        rng = np.random.default_rng(0)

        def init_layer(fan_in: int, fan_out: int) -> list[np.ndarray]:
            return [rng.normal(0, fan_in**-0.5, (fan_in, fan_out)), np.zeros(fan_out)]

        embeddings = rng.normal(0, 0.3, (_ALPHABET, _EMBEDDING))
        for channel, predicate in enumerate((str.isdigit, str.isupper, str.islower)):
            embeddings[:, channel] = [predicate(chr(code)) for code in range(_ALPHABET)]
        layers = (
            init_layer(_KERNEL * _EMBEDDING, _FILTERS)
            + init_layer((len(_FRAME_SLICES) + 1) * _FILTERS, _HIDDEN)
            + init_layer(_HIDDEN, 1)
        )
        self.parameters = [param.astype(np.float32) for param in (embeddings, *layers)]

    def forward(self, frames: np.ndarray) -> tuple[np.ndarray, tuple]:
        """Return one logit per frame and the activations needed by ``gradients``."""
        (
            embeddings,
            kernels,
            kernel_bias,
            hidden_weights,
            hidden_bias,
            out_weights,
            out_bias,
        ) = self.parameters
        padded = np.pad(frames, ((0, 0), (_KERNEL // 2, _KERNEL // 2)))
        codes = sliding_window_view(padded, _KERNEL, axis=1).ravel()
        patches = embeddings.take(codes, axis=0).reshape(-1, len(kernels))
        feature_maps = np.maximum(patches @ kernels + kernel_bias, 0).reshape(
            -1, _FRAME_CHARS, _FILTERS
        )
        max_pools = [feature_maps[:, region].max(axis=1) for region in _FRAME_SLICES]
        pooled = np.hstack([*max_pools, feature_maps[:, _VALUE_SLICE].mean(axis=1)])
        hidden = np.maximum(pooled @ hidden_weights + hidden_bias, 0)
        return (hidden @ out_weights + out_bias)[:, 0], (
            codes,
            patches,
            feature_maps,
            pooled,
            hidden,
        )

    def gradients(self, frames: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradient of the mean cross-entropy loss with respect to each parameter."""
        _, kernels, _, hidden_weights, _, out_weights, _ = self.parameters
        logits, (codes, patches, feature_maps, pooled, hidden) = self.forward(frames)
        grad_logits = (sigmoid(logits) - labels)[:, None] / len(frames)
        grad_hidden = grad_logits @ out_weights.T * (hidden > 0)
        *grad_max_pools, grad_mean_pool = np.hsplit(
            grad_hidden @ hidden_weights.T, len(_FRAME_SLICES) + 1
        )
        grad_maps = np.zeros_like(feature_maps)
        for region, grad_max_pool in zip(_FRAME_SLICES, grad_max_pools):
            max_indices = feature_maps[:, region].argmax(axis=1, keepdims=True)
            np.put_along_axis(
                grad_maps[:, region], max_indices, grad_max_pool[:, None], axis=1
            )
        grad_maps[:, _VALUE_SLICE] += grad_mean_pool[:, None] / VALUE_CHARS
        grad_maps = (grad_maps * (feature_maps > 0)).reshape(-1, _FILTERS)
        grad_embedded = (grad_maps @ kernels.T).reshape(-1, _EMBEDDING)
        grads = [
            np.column_stack(
                [np.bincount(codes, column, _ALPHABET) for column in grad_embedded.T]
            )
        ]
        for inputs, grad_outputs in (
            (patches, grad_maps),
            (pooled, grad_hidden),
            (hidden, grad_logits),
        ):
            grads += inputs.T @ grad_outputs, grad_outputs.sum(axis=0)
        return grads

    def fit(
        self, candidates: Sequence[Candidate], labels: np.ndarray, steps: int
    ) -> None:
        frames, candidate_indices = to_frames(candidates)
        optimiser = Adam(self.parameters, rate=0.012)
        for step, batch in enumerate(minibatches(len(frames), 32, steps)):
            optimiser.step(
                self.gradients(frames[batch], labels[candidate_indices[batch]]),
                1 - step / steps,
            )

    def logits(self, candidates: Sequence[Candidate]) -> np.ndarray:
        frames, candidate_indices = to_frames(candidates)
        frame_logits = np.zeros(len(frames))
        for start in range(0, len(frames), _FRAME_BATCH_SIZE):
            batch = slice(start, start + _FRAME_BATCH_SIZE)
            frame_logits[batch] = self.forward(frames[batch])[0]
        return np.bincount(candidate_indices, frame_logits) / np.bincount(
            candidate_indices
        )


@dataclass(frozen=True)
class Calibration:
    """Maps logits to probabilities. Those at or above ``threshold`` are classified as secrets.

    ``recall`` and ``false_alarms`` are the true and false positive rates at that threshold on
    held-out findings.
    """

    slope: float
    intercept: float
    threshold: float
    recall: float
    false_alarms: float

    def probabilities(self, logits: np.ndarray) -> np.ndarray:
        return sigmoid(self.slope * logits + self.intercept)


def calibrate(
    logits: np.ndarray, labels: np.ndarray, counts: np.ndarray, min_recall: float
) -> Calibration:
    """Fit Platt scaling to held-out logits and select a decision threshold.

    ``counts`` is the number of findings each logit represents. The classes are weighted equally, so
    the scaling does not depend on class balance. The threshold is 0.5, lowered as needed to reach
    ``min_recall``.
    """
    weights = counts / np.where(labels, counts[labels].sum(), counts[~labels].sum())
    targets = np.where(labels, 0.999, 0.001)
    inputs = np.column_stack((logits, np.ones(len(logits))))
    coefs = np.zeros(2)
    for _ in range(50):
        predictions = sigmoid(inputs @ coefs)
        hessian = inputs.T * (
            weights * predictions * (1 - predictions)
        ) @ inputs + 1e-3 * np.eye(2)
        coefs -= np.linalg.solve(
            hessian, inputs.T @ (weights * (predictions - targets))
        )

    probabilities = sigmoid(inputs @ coefs)
    ranked_positives = np.flatnonzero(labels)[np.argsort(-probabilities[labels])]
    meets_recall = (
        np.cumsum(counts[ranked_positives]) >= min_recall * counts[labels].sum()
    )
    threshold = min(0.5, probabilities[ranked_positives[meets_recall.argmax()]])
    flagged = probabilities >= threshold
    rates = (weights[flagged & labels].sum(), weights[flagged & ~labels].sum())
    return Calibration(*map(float, (*coefs, threshold, *rates)))
