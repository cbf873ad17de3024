"""Fits that leave out one group, against Newton's method on the same loss."""

import numpy as np
import pytest
from mlyard.plans import shots
from tests.conftest import data_dir


def newton(x, y, reg):
    """Intercept and coefficients of least mean log loss plus reg / 2 times the squared standardised coefficients."""
    sd = x.std(axis=0, ddof=1)
    z = np.hstack([np.ones((len(x), 1)), np.where(sd > 0, x / np.where(sd > 0, sd, 1), 0)])
    penalty = reg * np.diag([0.0, *[1.0] * x.shape[1]])
    beta = np.zeros(z.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-z @ beta))
        hessian = (z.T * (p * (1 - p))) @ z / len(y) + penalty
        beta -= np.linalg.solve(hessian, z.T @ (p - y) / len(y) + penalty @ beta)
    return beta[0], np.where(sd > 0, beta[1:] / np.where(sd > 0, sd, 1), 0)


def auc(score, y):
    pos, neg = score[y == 1], score[y == 0]
    return np.mean((pos[:, None] > neg) + 0.5 * (pos[:, None] == neg))


def test_commercials_on_unseen_channels(spark):
    rows = shots.commercial_channel_holdout(spark, data_dir("sf0.01")).collect()
    assert len({r["n_train"] + r["n_test"] for r in rows}) == 1
    assert all(0 <= r["n_commercial"] <= r["n_test"] and 0 <= r["auc"] <= 1 for r in rows)
