"""A binary linear-chain conditional random field (CRF), vectorised across many chains.

A label sequence scores `features @ weights` for each item labelled 1, minus `switch_cost` for each label change.
Because the labels are binary, each forward or backward message is stored as a single log-odds value.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from nightledger.llm.batches import counts_to_offsets


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


@dataclass(frozen=True)
class ChainCrf:
    """CRF parameters. Methods take `features`, one row per item, and the `lengths` of the consecutive chains."""

    weights: np.ndarray
    switch_cost: float

    def marginals(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return each item's marginal probability of label 1, given its whole chain."""
        emissions, forward, backward = self._messages(features, lengths)
        return _sigmoid(forward + backward - emissions)

    def loss(
        self, features: np.ndarray, lengths: np.ndarray, labels: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Return the negative log-likelihood of the labels and its gradient (weights first, then switch cost)."""
        emissions, forward, backward = self._messages(features, lengths)
        last_idx = np.cumsum(lengths)[lengths > 0] - 1
        edge_idx = np.delete(np.arange(len(labels)), last_idx)
        left = forward[edge_idx]
        right = backward[edge_idx + 1]
        log_partition = (
            np.logaddexp(0, left - self.switch_cost).sum()
            + np.logaddexp(0, forward[last_idx]).sum()
        )
        switches = np.count_nonzero(labels[edge_idx] != labels[edge_idx + 1])
        expected = _sigmoid(
            np.logaddexp(left, right) - self.switch_cost - np.logaddexp(0, left + right)
        ).sum()
        gradient = np.append(
            (_sigmoid(forward + backward - emissions) - labels) @ features,
            switches - expected,
        )
        return (
            log_partition - emissions @ labels + self.switch_cost * switches,
            gradient,
        )

    def _messages(
        self, features: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        emissions = np.einsum("ij,j->i", features, self.weights)
        return (
            emissions,
            self._sweep(emissions, lengths),
            self._sweep(emissions[::-1], lengths[::-1])[::-1],
        )

    def _sweep(self, emissions: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Run the forward pass on all chains at once, returning each item's log odds given its chain prefix."""
        messages = emissions.copy()
        offsets = counts_to_offsets(lengths)
        indices, ends = offsets[:-1] + 1, offsets[1:]
        while (active := indices < ends).any():
            indices, ends = indices[active], ends[active]
            prev = messages[indices - 1]
            messages[indices] += np.logaddexp(prev, -self.switch_cost) - np.logaddexp(
                prev - self.switch_cost, 0
            )
            indices = indices + 1
        return messages


def fit_chain_crf(
    features: np.ndarray, lengths: np.ndarray, labels: np.ndarray, penalty: float
) -> ChainCrf:
    """Fit a CRF by L2-regularised maximum likelihood. Empty input gives all-zero parameters."""

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        loss, gradient = ChainCrf(params[:-1], params[-1]).loss(
            features, lengths, labels
        )
        return loss + penalty * params @ params / 2, gradient + penalty * params

    best_params = _minimise(objective, features.shape[1] + 1, 1 / max(len(labels), 1))
    return ChainCrf(best_params[:-1], float(best_params[-1]))


def _minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    size: int,
    first_step: float,
) -> np.ndarray:
    """Minimise a strongly convex function using BFGS with backtracking line search, starting from the origin."""
    params = np.zeros(size)
    inverse_hessian = np.eye(size)
    value, gradient = objective(params)
    step = -first_step * gradient
    while -gradient @ step > 1e-4:
        next_value, next_gradient = objective(params + step)
        if next_value > value + 1e-4 * gradient @ step:
            step = step / 4
            continue
        grad_delta = next_gradient - gradient
        projection = np.eye(size) - np.outer(step, grad_delta) / (step @ grad_delta)
        inverse_hessian = projection @ inverse_hessian @ projection.T + np.outer(
            step, step
        ) / (step @ grad_delta)
        params = params + step
        value = next_value
        gradient = next_gradient
        step = -inverse_hessian @ gradient
    return params
