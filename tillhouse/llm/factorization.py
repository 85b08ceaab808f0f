"""A second-order factorization machine for binary features (Rendle, 2010).

The logit is the sum of a bias, the weight of each active feature, and the dot product of the latent factors of each
pair of active features. The pairwise term equals half of (the squared sum minus the sum of squares), so it can be
computed in linear time.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tillhouse.llm.arrays import concat_ranges

TRAINING_STEPS = 1000
BATCH_SIZE = 256
LEARNING_RATE = 0.1

# Regularize factors more strongly than weights, so they only learn what the linear terms cannot.
FACTOR_PENALTY_MULTIPLIER = 3


@dataclass(frozen=True)
class FactorizationMachine:
    """Model parameters: a bias, plus one linear weight and one latent factor vector per feature."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def probabilities(
        self, rows: np.ndarray, features: np.ndarray, n_rows: int
    ) -> np.ndarray:
        """Predict the positive-class probability of each row from distinct (row, feature) index pairs."""
        linear_coef = self.weights - 0.5 * np.square(self.factors).sum(axis=1)
        logits = self.bias + np.bincount(rows, linear_coef[features], n_rows)
        for factor in self.factors.T:
            logits += 0.5 * np.square(np.bincount(rows, factor[features], n_rows))
        return _sigmoid(logits)


def fit_factorization_machine(
    rows: np.ndarray,
    features: np.ndarray,
    labels: np.ndarray,
    penalties: np.ndarray,
    rank: int,
    seed: int = 0,
) -> FactorizationMachine:
    """Minimize total log loss with mini-batch proximal Adam. ``rows`` must be sorted; rank 0 fits a linear model.

    Each feature's penalty scales an L1 term on its weight and a group lasso term on its factors. This sets most
    features to exactly zero, which matters for long texts: noise would accumulate over their millions of pairs.
    """
    rng = np.random.default_rng(seed)
    row_offsets = np.searchsorted(rows, np.arange(len(labels) + 1))
    penalties = (penalties / len(labels)).astype(np.float32)[:, None]
    bias = np.log([[(labels.sum() + 1) / (len(labels) - labels.sum() + 1)]]).astype(
        np.float32
    )
    weights = np.zeros_like(penalties)
    factors = rng.normal(0, 0.01, (len(penalties), rank)).astype(np.float32)
    optimizers = _ProximalAdam(bias), _ProximalAdam(weights), _ProximalAdam(factors)

    for step in range(TRAINING_STEPS):
        batch = rng.integers(len(labels), size=BATCH_SIZE)
        sizes = row_offsets[batch + 1] - row_offsets[batch]
        inputs = np.zeros((BATCH_SIZE, len(weights)), np.float32)
        inputs[
            np.repeat(np.arange(BATCH_SIZE), sizes),
            features[concat_ranges(row_offsets[batch], sizes)],
        ] = 1

        factor_sums = inputs @ factors
        linear_coef = weights - 0.5 * np.square(factors).sum(axis=1, keepdims=True)
        logits = (
            bias
            + inputs @ linear_coef
            + 0.5 * np.square(factor_sums).sum(axis=1, keepdims=True)
        )
        errors = (_sigmoid(logits) - labels[batch, None]).astype(
            np.float32
        ) / BATCH_SIZE
        weight_grad = inputs.T @ errors
        factor_grad = inputs.T @ (errors * factor_sums) - weight_grad * factors

        # Zero is a stationary point for the factors, so delay their penalty until they have had time to grow.
        lr = LEARNING_RATE * (1 - step / TRAINING_STEPS)
        warmup = np.clip(10 * step / TRAINING_STEPS - 1, 0, 1)
        optimizers[0].step(errors.sum(keepdims=True), lr, 0)
        optimizers[1].step(weight_grad, lr, penalties)
        optimizers[2].step(
            factor_grad, lr / 4, FACTOR_PENALTY_MULTIPLIER * warmup * penalties
        )
    return FactorizationMachine(
        bias.item(), weights[:, 0].astype(float), factors.astype(float)
    )


class _ProximalAdam:
    """In-place Adam optimizer with per-row step sizes that soft-thresholds each row's L2 norm by its penalty."""

    def __init__(self, params: np.ndarray):
        self.values = params
        self.mean = 0
        self.square = 0
        self.steps = 0

    def step(
        self, gradient: np.ndarray, lr: float, penalties: np.ndarray | float
    ) -> None:
        self.steps += 1
        self.mean += (gradient - self.mean) * max(0.1, 1 / self.steps)
        self.square += (
            np.square(gradient).sum(axis=1, keepdims=True) - self.square
        ) * max(0.01, 1 / self.steps)
        step_size = lr / (np.sqrt(self.square) + penalties + 1e-8)
        self.values -= step_size * self.mean
        norm = np.linalg.norm(self.values, axis=1, keepdims=True)
        self.values *= np.maximum(norm - step_size * penalties, 0) / np.maximum(
            norm, 1e-12
        )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
