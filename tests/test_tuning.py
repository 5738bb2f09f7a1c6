"""Batched fits of classifier chains against single fits and against their own saved models."""

from __future__ import annotations

import numpy as np
import pytest
from marlin.operators import features as FE
from marlin.operators.splits import stratified_splits

NAMES = [f"f{k}" for k in range(6)]
SETTINGS = [
    {"model": m, "k": k, "c": c, "w": w, "p": p, "whiten": v}
    for m, k, c, w, p, v in [
        ("logistic_regression", 4, "1", "8", "2", False), ("logistic_regression", 4, "0.01", "auto", "0.9", True),
        ("linear_svc", 6, "10", "1", "mle", False), ("linear_svc", 3, "1e-15", "1", "9", True),
        ("rbf_svc", 5, "100", "4", "0.75", True), ("rbf_svc", 5, "1", "auto", "3", False),
    ]
]


@pytest.fixture(scope="module")
def data(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(400, 6)) * [1, 5, 100, 1, 1, 0]
    y = x[:, 0] + x[:, 1] / 5 + rng.normal(size=400) / 3 > 1
    rows = [(k, float(b), a.tolist()) for k, (a, b) in enumerate(zip(x, y))]
    return spark.createDataFrame(rows, "id long, label double, features array<double>").repartition(3).persist()


def test_component_counts():
    rng = np.random.default_rng(3)
    x = rng.normal(size=(500, 3)) @ rng.normal(size=(3, 8)) * 5 + rng.normal(size=(500, 8)) / 10
    spectrum = np.linalg.eigvalsh(np.cov(x.T))[::-1]
    assert FE.component_count(spectrum, "mle", 500) == 3
    assert FE.component_count(np.array([5.0, 3, 2]), "0.5", 9) == 1 and FE.component_count(np.array([5.0, 3, 2]), "0.75", 9) == 2
    assert FE.component_count(np.array([5.0, 3, 2]), "7", 9) == 3 and FE.component_count(np.zeros(3), 0.5, 9) == 1
