"""A linear-chain conditional random field (CRF) over binary features, vectorized across sequences."""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

from riskloom.llm.arrays import lengths_to_offsets, offsets_to_segment_ids

# Clip scores to within this range of the maximum, so that messages cannot underflow between rescalings.
_SCORE_RANGE = 30.0
_STEPS_PER_RESCALING = 8


@dataclass(frozen=True)
class SparseFeatures:
    """Binary features of ``count`` items in coordinate (COO) format: item ``items[i]`` has feature ``slots[i]``."""

    items: np.ndarray
    slots: np.ndarray
    count: int


@dataclass(frozen=True)
class ChainCrf:
    """A CRF with emission scores ``weights[label, feature]`` and label-pair scores ``transitions[label, next_label]``."""

    weights: np.ndarray
    transitions: np.ndarray

    def potentials(self, features: SparseFeatures) -> np.ndarray:
        """Return the unary potential of each item and label, relative to the item's highest-scoring label."""
        scores = np.stack(
            [
                np.bincount(features.items, row[features.slots], features.count)
                for row in self.weights
            ]
        )
        return np.ascontiguousarray(
            np.exp(np.maximum(scores - scores.max(axis=0), -_SCORE_RANGE)).T
        )

    def marginals(self, potentials: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each item's marginal label probabilities given its sequence. ``offsets`` delimits the sequences."""
        return _marginals(potentials, *self._forward_backward(potentials, offsets))

    def _moves(self) -> np.ndarray:
        return np.exp(
            np.maximum(self.transitions - self.transitions.max(), -_SCORE_RANGE)
        )

    def _forward_backward(
        self, potentials: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each item's unnormalized forward and backward messages, both including its own potential.

        Items are packed in time-major order, longest sequence first, so one matrix product advances every sequence.
        """
        sequence_ids = offsets_to_segment_ids(offsets)
        timesteps = np.arange(len(potentials)) - offsets[sequence_ids]
        step_offsets = lengths_to_offsets(np.bincount(timesteps))
        packed_idx = (
            step_offsets[timesteps]
            + np.argsort(np.argsort(-np.diff(offsets), kind="stable"))[sequence_ids]
        )
        forward = np.empty_like(potentials)
        forward[packed_idx] = potentials
        backward, transition_matrix, step_offsets = (
            forward.copy(),
            self._moves(),
            step_offsets.tolist(),
        )
        steps = [
            (slice(a, a + c - b), slice(b, c))
            for a, b, c in zip(step_offsets, step_offsets[1:], step_offsets[2:])
        ]
        _propagate_messages(forward, transition_matrix, steps)
        _propagate_messages(
            backward,
            transition_matrix.T.copy(),
            [(curr, prev) for prev, curr in reversed(steps)],
        )
        return forward.take(packed_idx, axis=0), backward.take(packed_idx, axis=0)

    def gradients(
        self, features: SparseFeatures, labels: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the log-likelihood gradients (observed minus expected counts) for the weights and transitions."""
        potentials = self.potentials(features)
        transition_matrix = self._moves()
        forward, backward = self._forward_backward(potentials, offsets)
        observed = np.eye(len(transition_matrix))[labels]
        residuals = observed - _marginals(potentials, forward, backward)
        num_features = self.weights.shape[1]
        weight_grad = np.stack(
            [
                np.bincount(features.slots, column[features.items], num_features)
                for column in residuals.T
            ]
        )

        next_idx = np.flatnonzero(np.diff(offsets_to_segment_ids(offsets)) == 0) + 1
        alpha = forward[next_idx - 1]
        beta = backward[next_idx]
        normalizers = ((alpha @ transition_matrix) * beta).sum(axis=1, keepdims=True)
        return weight_grad, observed[next_idx - 1].T @ observed[
            next_idx
        ] - transition_matrix * ((alpha / normalizers).T @ beta)

    @classmethod
    def fit(
        cls,
        batches: Iterable[tuple],
        num_labels: int,
        num_features: int,
        learning_rate: float = 0.3,
        l2_penalty: float = 0.02,
    ):
        """Maximize the L2-regularized likelihood with AdaGrad. Each batch is a tuple of arguments to ``gradients``."""
        model = cls(
            np.zeros((num_labels, num_features)), np.zeros((num_labels, num_labels))
        )
        parameters = (model.weights, model.transitions)
        accumulators = [np.ones_like(param) for param in parameters]
        for batch in batches:
            for param, accumulator, gradient in zip(
                parameters, accumulators, model.gradients(*batch)
            ):
                nonzero_idx = np.flatnonzero(gradient)
                regularized_grad = (
                    gradient.flat[nonzero_idx] - l2_penalty * param.flat[nonzero_idx]
                )
                accumulator.flat[nonzero_idx] += regularized_grad**2
                param.flat[nonzero_idx] += (
                    learning_rate
                    * regularized_grad
                    / np.sqrt(accumulator.flat[nonzero_idx])
                )
        return model


def _propagate_messages(
    messages: np.ndarray,
    transition_matrix: np.ndarray,
    steps: list[tuple[slice, slice]],
) -> None:
    for step_idx, (source, target) in enumerate(steps):
        target_messages = messages[target]
        target_messages *= messages[source].dot(transition_matrix)
        if step_idx % _STEPS_PER_RESCALING == 0:
            target_messages /= target_messages.sum(axis=1, keepdims=True)


def _marginals(
    potentials: np.ndarray, forward: np.ndarray, backward: np.ndarray
) -> np.ndarray:
    joint = forward / potentials
    joint *= backward
    joint /= joint.sum(axis=1, keepdims=True)
    return joint
