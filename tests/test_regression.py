"""Regression fits against closed forms, robustness and model-selection laws."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from brindle.operators import regression as reg
from brindle.plans import cereal

FEATS = ["x1", "x2", "x3"]


@pytest.fixture(scope="module")
def planted(spark):
    rnd = np.random.default_rng(7)
    n = 600
    x = np.column_stack([rnd.integers(1, 50, n), rnd.uniform(-100, 100, n), rnd.integers(0, 7, n)]).astype(float)
    exact = 50 + 2 * x[:, 0] - 0.5 * x[:, 1] + 3 * x[:, 2]
    noise = rnd.integers(-5, 6, n).astype(float)
    spike = np.where(np.arange(n) % 50 == 0, 500.0, 0.0)
    rows = [(i, *map(float, x[i]), float(exact[i]), float(exact[i] + noise[i]), float(exact[i] + noise[i] + spike[i]))
            for i in range(n)]
    df = spark.createDataFrame(rows, "row_id long, x1 double, x2 double, x3 double, y_exact double, y double, y_out double")
    return reg.assemble(df, FEATS), x, exact + noise


def test_ols_recovers_planted(planted):
    df, _, _ = planted
    fit = reg.fit_linear(df, FEATS, "y_exact", solver="normal")
    assert np.allclose(fit.coefficients, [2, -0.5, 3], atol=1e-8) and abs(fit.intercept - 50) < 1e-7


def test_ols_matches_numpy(planted):
    df, x, y = planted
    fit = reg.fit_linear(df, FEATS, "y", solver="normal")
    a = np.column_stack([np.ones(len(y)), x])
    coef = np.linalg.lstsq(a, y, rcond=None)[0]
    assert np.allclose([fit.intercept, *fit.coefficients], coef, rtol=1e-8, atol=1e-8)
    glm = reg.fit_glm(df, FEATS, "y")
    assert np.allclose([glm.intercept, *glm.coefficients], coef, rtol=1e-6, atol=1e-6)


def test_one_feature_penalised_closed_form(planted):
    df, x, y = planted
    one = reg.assemble(df.drop("features"), ["x1"])
    sx, sy = x[:, 0].std(), y.std()
    z = np.mean((x[:, 0] - x[:, 0].mean()) * (y - y.mean())) / sx
    for lam, alpha in ((0.5, 0.0), (0.5, 0.5), (1.0, 1.0)):
        want = np.sign(z) * max(abs(z) - lam * alpha, 0) / (sx * (1 + lam * (1 - alpha) / sy))
        fit = reg.fit_linear(one, ["x1"], "y", reg_param=lam, elastic_net_param=alpha, max_iter=1000)
        assert abs(fit.coefficients[0] - want) < 1e-4 * max(1, abs(want))


def test_huber_resists_outliers(planted):
    df, _, _ = planted
    ols = reg.fit_linear(df, FEATS, "y_out", solver="normal")
    hub = reg.fit_linear(df, FEATS, "y_out", loss="huber", max_iter=1000)
    err = lambda f: abs(f.intercept - 50) + sum(abs(a - b) for a, b in zip(f.coefficients, [2, -0.5, 3]))
    assert err(hub) < err(ols) / 5 and hub.scale > 0


def test_metric_aggs_degenerate(spark):
    df = spark.createDataFrame([(5.0, 4.0), (5.0, 6.0)], "y double, p double")
    r = df.agg(*reg.metric_aggs(F.col("y"), F.col("p"), "")).first()
    assert r["rows"] == 2 and abs(r["rmse"] - 1.0) < 1e-12 and r["r2"] is None
    e = df.where("y > 10").agg(*reg.metric_aggs(F.col("y"), F.col("p"), "")).first()
    assert e["rows"] == 0 and e["rmse"] is None and e["r2"] is None


def test_compare_and_grid_laws(spark, sf0001):
    cmp = {r["model"]: r for r in cereal.compare_models(spark, sf0001).collect()}
    assert set(cmp) == {"linear", "glm", "isotonic", "decision_tree", "random_forest", "gbt"}
    assert abs(cmp["linear"]["rmse"] - cmp["glm"]["rmse"]) < 1e-6
    split = cereal.split12(spark, sf0001)
    test = split.where("side = 'test'")
    mean_rmse = test.agg(F.sqrt(F.avg((F.col("rating") - F.lit(
        split.where("side = 'train'").agg(F.avg("rating")).first()[0])) ** 2))).first()[0]
    for m in ("decision_tree", "random_forest", "gbt"):
        assert cmp[m]["rmse"] < mean_rmse
    grid = cereal.tune_grid(spark, sf0001).collect()
    assert len(grid) == 90 and sum(r["status"] == "skipped" for r in grid) == 30
    best = [r for r in grid if r["best"]]
    assert len(best) == 1
    fitted = [r for r in grid if r["status"] == "fitted"]
    assert all(best[0]["test_rmse"] <= r["test_rmse"] for r in fitted)
    ols = [r for r in fitted if r["loss"] == "squaredError" and r["reg_param"] == 0.0]
    assert len({round(r["test_rmse"], 9) for r in ols}) == 1
