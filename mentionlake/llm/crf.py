"""A linear-chain conditional random field (CRF), vectorized over batches of sequences.

Lafferty, McCallum and Pereira, "Conditional Random Fields" (ICML 2001).
"""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

from mentionlake.llm.arrays import lengths_to_offsets, parent_indices

_LEARNING_RATE, _TRANSITION_RATE = 0.1, 0.5


class Features(NamedTuple):
    """Sparse features over `size` positions, stored as parallel `feature` and `position` index arrays."""

    feature: np.ndarray
    position: np.ndarray
    size: int

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Compute the emission score for each position and label. `weights` has one row per label."""
        return np.stack(
            [
                np.bincount(self.position, row[self.feature], self.size)
                for row in weights
            ],
            axis=1,
        )


def forward_backward(
    scores: np.ndarray,
    offsets: np.ndarray,
    transitions: np.ndarray,
    count_transitions: bool = True,
) -> tuple[np.ndarray, np.ndarray | None]:
    """Compute the label marginals at each position and, for training, the expected transition counts.

    `offsets` delimits the sequences. They are packed in time-major order, longest first, so that one
    matrix multiplication advances all active sequences.
    """
    lengths = np.diff(offsets)
    sequence_ids = parent_indices(offsets)
    length_rank = np.argsort(np.argsort(-lengths, kind="stable"))
    step_offsets = lengths_to_offsets(
        len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    )
    packed_idx = (
        step_offsets[np.arange(len(scores)) - offsets[sequence_ids]]
        + length_rank[sequence_ids]
    )
    emissions = np.empty(scores.shape)
    emissions[packed_idx] = np.exp(scores - scores.max(axis=1, keepdims=True))
    exp_transitions = np.exp(transitions - transitions.max())
    ones = np.ones(transitions.shape)
    bounds = step_offsets.tolist()
    step_ranges = list(zip(bounds, bounds[1:], bounds[2:]))

    forward = emissions.copy()
    for prev_start, start, end in step_ranges:
        current_step = forward[start:end]
        current_step *= forward[prev_start : prev_start + end - start].dot(
            exp_transitions
        )
        current_step /= current_step.dot(ones)
    backward = np.ones(scores.shape)
    for prev_start, start, end in reversed(step_ranges):
        next_step = emissions[start:end]
        next_step *= backward[start:end]
        next_step /= next_step.dot(ones)
        backward[prev_start : prev_start + end - start] = next_step.dot(
            exp_transitions.T
        )

    marginals = np.multiply(forward, backward, out=backward)
    marginals /= marginals.dot(ones)
    if not count_transitions:
        return marginals[packed_idx], None
    transition_idx = np.flatnonzero(np.diff(sequence_ids) == 0)
    source = forward[packed_idx[transition_idx]]
    target = emissions[packed_idx[transition_idx + 1]]
    source /= (source.dot(exp_transitions) * target).dot(ones)
    return marginals[packed_idx], exp_transitions * source.T.dot(target)


def fit_crf(
    batches: Iterable[tuple[Features, np.ndarray, np.ndarray]],
    num_labels: int,
    num_features: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and transitions to increase the conditional likelihood, with one AdaGrad step per batch.

    Each batch holds the sequence features, the sequence offsets, and the true label at each position.
    """
    weights = np.zeros((num_labels, num_features), np.float32)
    transitions = np.zeros((num_labels, num_labels))
    weight_accumulator = np.ones_like(weights)
    transition_accumulator = np.ones_like(transitions)
    for features, offsets, labels in batches:
        marginals, expected_counts = forward_backward(
            features.scores(weights), offsets, transitions
        )
        errors = np.eye(num_labels)[labels] - marginals
        feature_ids, inverse = np.unique(features.feature, return_inverse=True)
        gradient = np.stack(
            [np.bincount(inverse, column[features.position]) for column in errors.T]
        )
        weight_accumulator[:, feature_ids] += gradient**2
        weights[:, feature_ids] += (
            _LEARNING_RATE * gradient / np.sqrt(weight_accumulator[:, feature_ids])
        )

        transition_idx = np.flatnonzero(np.diff(parent_indices(offsets)) == 0)
        gradient = -expected_counts
        np.add.at(gradient, (labels[transition_idx], labels[transition_idx + 1]), 1)
        transition_accumulator += gradient**2
        transitions += _TRANSITION_RATE * gradient / np.sqrt(transition_accumulator)
    return weights, transitions
