"""Doubtful ratings and feature selection against direct NumPy computations."""

import hashlib

import numpy as np
import pandas as pd
import pytest

from brindle.plans import ratings
from brindle.sources.tables import CEREAL_FEATURES_11, CEREAL_FEATURES_12


def cereals(folder, features):
    return pd.read_parquet(f"{folder}/cereal_products.parquet").dropna(subset=[*features, "rating"])


def fitted(x, y, at):
    ones = np.ones((len(x), 1))
    weights = np.linalg.lstsq(np.hstack([ones, x]), y, rcond=None)[0]
    return np.hstack([np.ones((len(at), 1)), at]) @ weights


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_doubtful_ratings(spark, data_root, folder):
    df = cereals(f"{data_root}/{folder}", CEREAL_FEATURES_11).drop_duplicates("product_id")
    df = df[(df[CEREAL_FEATURES_11] != -1).all(axis=1)]
    x, y = df[CEREAL_FEATURES_11].to_numpy(float), df["rating"].to_numpy(float)
    rounds = np.zeros(len(df), int)
    for number in range(1, 100):
        left = rounds == 0
        expected = fitted(x[left], y[left], x)
        off = np.abs(y - expected)
        new = left & (off > 4 * np.sqrt(np.mean(off[left] ** 2)))
        if not new.any():
            break
        rounds[new] = number
    want = {k: (r, e) for k, r, e in zip(df["product_id"], rounds, expected) if r}
    got = {r["product_id"]: r for r in ratings.doubtful_ratings(spark, f"{data_root}/{folder}").collect()}
    assert {k: r["round"] for k, r in got.items()} == {k: r for k, (r, _) in want.items()}
    for k, r in got.items():
        assert r["expected"] == pytest.approx(want[k][1], rel=1e-6)
        assert r["residual"] == pytest.approx(r["rating"] - r["expected"])


def test_rows_are_parted_in_rounds(spark, tmp_path):
    # Made up: a gross error hides a smaller one until it is gone.
    rows = [(k, float(k % 10), 2.0 * (k % 10) + (k % 3 - 1) * 0.1) for k in range(300)]
    rows[17], rows[58] = (17, 7.0, 5000.0), (58, 8.0, 30.0)
    df = spark.createDataFrame(rows, "product_id long, x double, rating double")
    clean, doubtful = ratings.split_doubtful(df, ["x"], str(tmp_path / "a"))
    assert {r["product_id"]: r["round"] for r in doubtful.collect()} == {17: 1, 58: 2} and clean.count() == 298
    clean, doubtful = ratings.split_doubtful(df.limit(0), ["x"], str(tmp_path / "b"))
    assert clean.count() == doubtful.count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_selected_features(spark, data_root, folder):
    df = cereals(f"{data_root}/{folder}", CEREAL_FEATURES_12)
    fold = np.array([int(hashlib.md5(f"42:{k}".encode()).hexdigest()[:8], 16) % 5 for k in df["product_id"]])
    y, chosen = df["rating"].to_numpy(float), []

    def error(features):
        x = df[features].to_numpy(float).reshape(len(df), -1)
        return np.sqrt(sum(np.sum((y[fold == f] - fitted(x[fold != f], y[fold != f], x[fold == f])) ** 2) for f in range(5)) / len(y))

    got = sorted(ratings.selected_features(spark, f"{data_root}/{folder}").collect())
    assert len(got) == 13 and got[0]["feature"] is None and sum(r["best"] for r in got) == 1
    for r in got:
        if r["step"]:
            errors = {c: error([*chosen, c]) for c in CEREAL_FEATURES_12 if c not in chosen}
            assert errors[r["feature"]] <= min(errors.values()) * (1 + 1e-9)
            chosen.append(r["feature"])
        assert r["cv_rmse"] == pytest.approx(error(chosen), rel=1e-7)
    assert min(got, key=lambda r: r["cv_rmse"])["best"]
