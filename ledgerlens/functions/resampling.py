"""Repeatable bootstrap weights, drawn inside tasks from the keys of the rows."""

from __future__ import annotations

import math

import numpy as np


def _weight_table() -> np.ndarray:
    """Poisson(1) weight of each 16-bit number."""
    steps = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)])
    return np.searchsorted(steps, (np.arange(1 << 16) + 0.5) / (1 << 16), "right").astype(np.float64)


_WEIGHTS = _weight_table()


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def poisson_weights(keys: np.ndarray, n_boot: int, seed: int) -> np.ndarray:
    """How often each row occurs in each of ``n_boot`` resamples.

    Drawing n of n rows with replacement takes each about Poisson(1) times. A row's
    weights depend only on its key and the seed, so they don't change with the
    partitioning, and no row has to know of the others.
    """
    words = -(-n_boot // 4)  # four weights from each 64-bit number
    start = _mix(keys.astype(np.int64).view(np.uint64) + _mix(np.array([seed], np.int64).view(np.uint64)))
    drawn = _mix(start[:, None] + np.arange(1, words + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    return _WEIGHTS[drawn.view(np.uint16)][:, :n_boot]
