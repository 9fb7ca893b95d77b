"""Penalised, robust and tree fits on the cereal train rows against the objectives they minimise."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from brindle.operators import regression as reg
from brindle.plans import cereal


@pytest.fixture(scope="module")
def train(spark, sf0001):
    split = cereal.split12(spark, sf0001)
    pdf = split.where("side = 'train'").select(*cereal.F12, "rating").toPandas()
    return split, pdf[cereal.F12].to_numpy(float), pdf["rating"].to_numpy(float)


def penalised_minimiser(x, y, lam, alpha, sweeps=20000):
    """Coordinate descent on (1/2n)|y - b - Xw|^2 + lam (alpha sum s_j|w_j| + (1-alpha)/2 sum s_j^2 w_j^2 / s_y)."""
    mu, s = x.mean(0), x.std(0)
    xs = (x - mu) / s
    yc = y - y.mean()
    sy = y.std()
    n, p = xs.shape
    u = np.zeros(p)
    r = yc.copy()
    denom = 1.0 + lam * (1 - alpha) / sy
    for _ in range(sweeps):
        biggest = 0.0
        for j in range(p):
            rho = xs[:, j] @ (r + xs[:, j] * u[j]) / n
            new = np.sign(rho) * max(abs(rho) - lam * alpha, 0.0) / denom
            if new != u[j]:
                r -= xs[:, j] * (new - u[j])
                biggest = max(biggest, abs(new - u[j]))
                u[j] = new
        if biggest < 1e-13:
            break
    w = u / s
    return y.mean() - mu @ w, w


@pytest.mark.parametrize("lam,alpha", [(0.5, 0.0), (0.5, 0.5), (1.0, 1.0)])
def test_penalised_fits_reach_the_minimiser(train, spark, lam, alpha):
    split, x, y = train
    b, w = penalised_minimiser(x, y, lam, alpha)
    fit = reg.fit_linear(split.where("side = 'train'"), cereal.F12, reg_param=lam, elastic_net_param=alpha,
                         max_iter=10000)
    got = np.array(fit.coefficients)
    for g, want in zip(got, w):
        if want == 0.0:
            assert abs(g) < 1e-6
        else:
            assert abs(g - want) <= max(1e-4 * abs(want), 1e-6)
    assert abs(fit.intercept - b) <= max(1e-4 * abs(b), 1e-5)


def test_huber_is_stationary(train):
    split, x, y = train
    fit = reg.fit_linear(split.where("side = 'train'"), cereal.F12, loss="huber", max_iter=10000)
    b, w, s, eps = fit.intercept, np.array(fit.coefficients), fit.scale, 1.35
    n = len(y)
    r = y - b - x @ w
    z = r / s
    dh = np.where(np.abs(z) <= eps, 2 * z, 2 * eps * np.sign(z))
    grad_w = -(x * dh[:, None]).sum(0) / (2 * n)
    grad_b = -dh.sum() / (2 * n)
    h = np.where(np.abs(z) <= eps, z * z, 2 * eps * np.abs(z) - eps * eps)
    grad_s = (1 + h - z * dh).sum() / (2 * n)
    scale = np.abs(x).mean(0) + 1
    assert np.all(np.abs(grad_w) / scale < 1e-3) and abs(grad_b) < 1e-3 and abs(grad_s) < 1e-3


def test_tree_laws(spark, sf0001):
    split = cereal.split12(spark, sf0001)
    train_mean = split.where("side = 'train'").agg(F.avg("rating")).first()[0]
    lo, hi = split.where("side = 'train'").agg(F.min("rating"), F.max("rating")).first()
    for name, fn in (("tree", cereal.decision_tree_predictions), ("forest", cereal.random_forest_predictions),
                     ("gbt", cereal.gbt_predictions)):
        pdf = fn(spark, sf0001).toPandas()
        rmse = np.sqrt(((pdf["rating"] - pdf["prediction"]) ** 2).mean())
        assert rmse < np.sqrt(((pdf["rating"] - train_mean) ** 2).mean()), name
        assert (pdf.groupby("product_id")["prediction"].nunique() == 1).all()
        if name == "tree":
            assert pdf["prediction"].nunique() <= 32
        if name == "forest":
            assert pdf["prediction"].between(lo, hi).all()
