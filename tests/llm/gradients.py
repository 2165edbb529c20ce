"""Helpers for checking gradients against finite differences."""

from collections.abc import Callable

import numpy as np
import pytest

from vitrine.llm.neural import Weights


def perturb_weights(weights: Weights) -> Weights:
    """Return float64 weights with Gaussian noise added to break their regular initialization."""
    rng = np.random.default_rng(1)
    return {name: w + 0.3 * rng.standard_normal(w.shape) for name, w in weights.items()}


def assert_gradients_match_numerical(
    gradients: Weights, weights: Weights, loss_fn: Callable[[], float]
) -> None:
    assert gradients.keys() == weights.keys()
    for name, values in weights.items():
        delta = 1e-6 * np.random.default_rng(2).standard_normal(values.shape)
        values += delta
        loss_plus = loss_fn()
        values -= 2 * delta
        loss_minus = loss_fn()
        values += delta
        assert (gradients[name] * delta).sum() == pytest.approx(
            (loss_plus - loss_minus) / 2, rel=1e-4
        ), name
