"""A binary linear-chain conditional random field (CRF), vectorized over a batch of sequences.

A labelling's score is the sum of the emission scores of items labelled 1, plus `agreement` for each
adjacent pair with equal labels. An emission score is linear in the features of the current,
previous and next items. With two labels, each forward or backward message is one log-odds value.
"""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True, eq=False)
class SequenceBatch:
    """Sequences with one row of `features` per item. Sequence i is rows bounds[i]:bounds[i + 1]."""

    features: np.ndarray
    bounds: np.ndarray

    def links(self) -> np.ndarray:
        """Return the indices of items that have a successor in the same sequence."""
        is_first = np.zeros(len(self.features) + 1, bool)
        is_first[self.bounds] = True
        return np.flatnonzero(~is_first[1:])


@dataclass(frozen=True, eq=False)
class LinearChainCRF:
    """A binary CRF. The three columns of `weights` apply to the current, previous and next item."""

    weights: np.ndarray
    agreement: float

    def marginals(self, batch: SequenceBatch) -> np.ndarray:
        """Return each item's marginal probability of label 1 given its full sequence."""
        emissions, forward, backward = self._messages(batch)
        return _sigmoid(forward + backward - emissions)

    def loss(
        self, batch: SequenceBatch, labels: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Return the negative log-likelihood and its gradient (weights first, then agreement)."""
        emissions, forward, backward = self._messages(batch)
        edges = batch.links()
        is_same_label = labels[edges] == labels[edges + 1]
        transition_scores = np.zeros(len(labels))
        transition_scores[edges] = self.agreement
        log_partition = np.logaddexp(forward, transition_scores).sum()

        errors = np.zeros((len(labels), 3))
        errors[:, 0] = _sigmoid(forward + backward - emissions) - labels
        errors[edges, 1], errors[edges + 1, 2] = errors[edges + 1, 0], errors[edges, 0]
        left, right = forward[edges], backward[edges + 1]
        same_label_logits = (
            self.agreement + np.logaddexp(0, left + right) - np.logaddexp(left, right)
        )
        return (
            log_partition - emissions @ labels - self.agreement * is_same_label.sum(),
            np.append(
                batch.features.T @ errors,
                (_sigmoid(same_label_logits) - is_same_label).sum(),
            ),
        )

    def _messages(
        self, batch: SequenceBatch
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return emission, forward and backward log-odds. Both messages include the emission."""
        emissions, to_next, to_previous = (batch.features @ self.weights).T
        edges = batch.links()
        emissions[edges + 1] += to_next[edges]
        emissions[edges] += to_previous[edges + 1]

        lengths = np.diff(batch.bounds)
        positions = np.arange(len(emissions)) - np.repeat(batch.bounds[:-1], lengths)
        positions_from_end = np.repeat(lengths, lengths) - 1 - positions
        forward = self._forward(emissions, positions)
        return (
            emissions,
            forward,
            self._forward(emissions[::-1], positions_from_end[::-1])[::-1],
        )

    def _forward(self, emissions: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Compute forward log-odds, given the items' zero-based `positions` in their sequences.

        Each item maps a belief about its label to one about the next label with a 2 x 2 matrix.
        A parallel prefix scan doubles the number of items each matrix covers on every pass, so a
        sequence of a million items takes twenty passes.
        """
        transition = np.exp(self.agreement * np.eye(2) - max(self.agreement, 0))
        matrices = transition[:, :, None] * _sigmoid(np.array([-emissions, emissions]))
        active, stride = np.flatnonzero(positions), 1
        while len(active):
            current = matrices.take(active, axis=2)
            previous = matrices.take(active - stride, axis=2)
            product = current[:, :1] * previous[0] + current[:, 1:] * previous[1]
            matrices[:, :, active] = product / product.max(axis=(0, 1))
            stride *= 2
            active = active[positions[active] >= stride]
        score_0, score_1 = matrices.sum(axis=1)
        return emissions + np.where(
            positions > 0, np.roll(np.log(score_1 / score_0), 1), 0
        )


def fit_crf(
    batch: SequenceBatch, labels: np.ndarray, l2_penalty: float
) -> LinearChainCRF:
    """Fit a CRF by minimizing negative log-likelihood plus ``l2_penalty * ||params||^2 / 2``."""

    def build_crf(params: np.ndarray) -> LinearChainCRF:
        return LinearChainCRF(params[:-1].reshape(-1, 3), params[-1])

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        loss, gradient = build_crf(params).loss(batch, labels)
        return loss + l2_penalty * (params @ params) / 2, gradient + l2_penalty * params

    return build_crf(_minimize(objective, np.zeros(3 * batch.features.shape[1] + 1)))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    tolerance: float = 1e-5,
) -> np.ndarray:
    """Minimize a strictly convex function with L-BFGS.

    Stops once the relative improvement is at most `tolerance`. As in the standard notation, ``s``
    is a change in the parameters and ``y`` is the corresponding change in the gradient.
    """
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=30)
    value, gradient = objective(params)
    while gradient.any():
        step, alphas = -gradient, []
        for s, y in reversed(history):
            alphas.append(s @ step / (s @ y))
            step = step - alphas[-1] * y
        s, y = (
            history[-1] if history else (gradient / np.linalg.norm(gradient), gradient)
        )
        step = step * (s @ y) / (y @ y)
        for (s, y), alpha in zip(history, reversed(alphas)):
            step = step + (alpha - y @ step / (s @ y)) * s

        while not (trial := objective(params + step))[0] <= value + 1e-4 * (
            gradient @ step
        ):
            step = step / 2
        history.append((step, trial[1] - gradient))
        params, improvement, (value, gradient) = params + step, value - trial[0], trial
        if improvement <= tolerance * value:
            break
    return params
