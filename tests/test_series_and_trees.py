"""Seasonal decomposition, spend shocks, tree attributions and detector metrics, against their definitions."""

import datetime as dt
import itertools
import math

import numpy as np
import pytest
from ledgerlens.functions.trees import expected_value, grow_tree, tree_shap


def test_attributions_are_shapley_values():
    rng = np.random.default_rng(4)
    tree = grow_tree(rng.normal(size=(64, 4)), rng, 6)
    feature, threshold, left, right, size, value = tree
    rows = rng.normal(size=(20, 4))

    def mean(x, known, node=0):
        """Mean path length if only the ``known`` features are."""
        if feature[node] < 0:
            return value[node]
        ends = left[node], right[node]
        if feature[node] in known:
            return mean(x, known, ends[int(x[feature[node]] > threshold[node])])
        return sum(size[k] * mean(x, known, k) for k in ends) / size[node]

    got = tree_shap(rows, *tree)
    for x, mine in zip(rows, got):
        for f in range(4):
            others = [k for k in range(4) if k != f]
            want = 0.0
            for n in range(4):
                for known in itertools.combinations(others, n):
                    want += (mean(x, {*known, f}) - mean(x, known)) * math.factorial(n) * math.factorial(3 - n) / 24
            assert mine[f] == pytest.approx(want)
        base = expected_value(*[a[None] for a in (feature, size, value)])
        assert mine.sum() + base == pytest.approx(mean(x, range(4)))
