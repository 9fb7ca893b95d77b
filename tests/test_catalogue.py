"""Batch drift, estimated nutrition facts and look-alikes, against SQL and NumPy."""

import numpy as np
import pandas as pd
import pytest

from brindle.plans import catalogue
from compare import assert_same, duck

FOLDERS = pytest.mark.parametrize("folder", ["sf0.001", "odd"])


@FOLDERS
@pytest.mark.parametrize("job,sql", [
    (catalogue.batch_drift, catalogue.BATCH_DRIFT_SQL), (catalogue.closest_cereals, catalogue.CLOSEST_CEREALS_SQL)])
def test_jobs_match_sql(spark, data_root, folder, job, sql):
    assert_same(job(spark, f"{data_root}/{folder}"), duck(f"{data_root}/{folder}"), sql)


def test_a_shifted_batch_is_found(spark, tmp_path):
    # Made-up batches: one like the catalogue, one shifted, one without values.
    rng = np.random.default_rng(1)
    known = spark.createDataFrame([(float(x),) for x in rng.normal(size=2000).round(2)], "x double")
    rows = [("same", float(x)) for x in rng.normal(size=500).round(2)] + [("moved", float(x)) for x in rng.normal(1, 1, 500).round(2)]
    batches = spark.createDataFrame([*rows, ("empty", None)], "file_name string, x double")
    found = {r.file_name: r for r in catalogue.drifted_columns(batches, known, ["x"], str(tmp_path / "a")).collect()}
    assert {k: r.drifted for k, r in found.items()} == {"same": False, "moved": True}
    base = np.sort([r.x for r in known.collect()])
    for name, r in found.items():
        here = np.sort([x for f, x in rows if f == name])
        at = np.concatenate([base, here])
        shares = [np.searchsorted(v, at, "right") / len(v) for v in (here, base)]
        assert r.ks == pytest.approx(np.abs(shares[0] - shares[1]).max())
    assert catalogue.drifted_columns(batches, known.limit(0), ["x"], str(tmp_path / "b")).count() == 0


@FOLDERS
def test_nutrition_is_filled(spark, data_root, folder, tmp_path):
    df = pd.read_parquet(f"{data_root}/{folder}/cereal_products.parquet").drop_duplicates("product_id")
    x = np.column_stack([np.ones(len(df)), df[catalogue.ALWAYS_KNOWN].to_numpy(float)])
    wanted = {}
    for fact in catalogue.ESTIMATED:
        y = df[fact].to_numpy(float)
        unknown = np.isnan(y) | (y == -1)
        weights = np.linalg.lstsq(x[~unknown], y[~unknown], rcond=None)[0]
        wanted |= {(int(k), fact): max(0.0, v) for k, v in zip(df["product_id"][unknown], x[unknown] @ weights)}
    source = spark.read.parquet(f"{data_root}/{folder}/cereal_products.parquet")
    got = {(r.product_id, r.column_name): r.value for r in catalogue.fill_nutrition(source, str(tmp_path / "a")).collect()}
    assert got == {k: pytest.approx(v, rel=1e-8, abs=1e-8) for k, v in wanted.items()}
    whole = spark.read.parquet(str(tmp_path / "a" / "catalogue"))
    assert whole.count() == len(df) and whole.where("fiber IS NULL OR carbo < 0 OR sugars < 0 OR potass IS NULL").isEmpty()


def test_facts_that_no_product_has(spark, tmp_path):
    columns = [*catalogue.ALWAYS_KNOWN, *catalogue.ESTIMATED]
    rows = [(k, *[float(k + j) for j in range(len(columns) - 1)], -1.0) for k in range(3)]
    df = spark.createDataFrame(rows, "product_id long, " + ", ".join(f"{c} double" for c in columns))
    got = catalogue.fill_nutrition(df, str(tmp_path / "a")).collect()
    assert sorted(map(tuple, got)) == [(k, "potass", None) for k in range(3)]
    assert catalogue.fill_nutrition(df.limit(0), str(tmp_path / "b")).count() == 0
    nothing = catalogue.closest_products(df.selectExpr("product_id AS scenario_id", *columns), df.selectExpr("*", "'a' AS name", "1.0 AS rating"), columns)
    assert nothing.count() == 0


def test_nearest_products_are_found_without_comparing_all():
    rng = np.random.default_rng(8)
    facts = rng.integers(0, 30, (40_000, 4)).astype(float)
    facts[:9000] = facts[0]  # many products alike
    ids, scale = rng.permutation(len(facts)), np.array([3.0, 0.0, 2.0, 5.0])
    scenarios = np.concatenate([rng.uniform(-20, 60, (60, 4)), facts[:1]])
    compared = 0

    class Counted(catalogue._Nearest):
        def _compare(self, who, ids, facts):
            nonlocal compared
            compared += len(who) * len(ids)
            super()._compare(who, ids, facts)

    nearest = Counted(scenarios, scale, 5)
    for start in range(0, len(ids), 25_000):
        nearest.add(ids[start:start + 25_000], facts[start:start + 25_000])
    for k, scenario in enumerate(scenarios):
        squares = sum(((scenario[f] - facts[:, f]) / scale[f]) ** 2 for f in (0, 2, 3))
        order = np.lexsort((ids, np.sqrt(squares)))[:5]
        assert nearest.ids[k].tolist() == ids[order].tolist() and np.array_equal(nearest.distances[k], np.sqrt(squares)[order])
    assert compared < len(scenarios) * len(facts) / 4
