"""Saved rating model, scores of arriving products, standard classifiers."""

import os
import tempfile
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from brindle.operators import baselines
from brindle.operators import regression as reg
from brindle.plans import classifier, ingest, scoring
from brindle.sources import tables
from brindle.streaming import registry_feed as feed
from brindle.streaming.cereal_scoring import score_arrivals
from compare import duck

FEATURES = tables.CEREAL_FEATURES_11


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_catalogue_scores_equal_least_squares(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    rows = ingest.cereal_csv_inferred(spark, data_dir).select("rating", *FEATURES).dropna().toPandas().to_numpy(float)
    terms, *_ = np.linalg.lstsq(np.column_stack([np.ones(len(rows)), rows[:, 1:]]), rows[:, 0], rcond=None)
    products = duck(data_dir).execute(f"SELECT DISTINCT product_id, rating, {', '.join(FEATURES)} FROM cereal_products").fetchall()
    got = {r.product_id: r for r in scoring.catalogue_scores(spark, data_dir).collect()}
    assert sorted(got) == sorted(p[0] for p in products)
    for key, rating, *values in products:
        assert got[key].rating == rating
        if None in values:
            assert got[key].prediction is None
        else:
            assert got[key].prediction == pytest.approx(terms @ [1, *values], rel=1e-6, abs=1e-6)


def test_scoring_resumes_with_each_product_once(spark):
    root = tempfile.mkdtemp(prefix="scoring-")
    landing, model, target, checkpoint = (os.path.join(root, x) for x in ("landing", "model", "target", "checkpoint"))
    train = spark.createDataFrame([(float(a), float(b), 2.0 * a - b + 1) for a in range(5) for b in range(5)], "a double, b double, rating double")
    fit = reg.save_linear(train, ["a", "b"], model)
    assert fit.features == ["a", "b"] and np.allclose([fit.intercept, *fit.coefficients], [1, 2, -1])

    kind = "product_id long, rating double, a double, b double"

    def arrive(name, rows):
        products = spark.createDataFrame(rows, kind)
        products.coalesce(1).write.parquet(os.path.join(landing, name))
        score_arrivals(feed.registry_source(spark, landing + "/*", products.schema), model, target, checkpoint)
        return sorted(tuple(r) for r in spark.read.parquet(target).collect())

    first = arrive("one", [(1, None, 1.0, 1.0), (1, None, 1.0, 1.0), (2, 5.0, None, 1.0)])
    assert [(k, r, p and round(p, 6)) for k, r, p in first] == [(1, None, 2.0), (2, 5.0, None)]
    second = arrive("two", [(2, 5.0, None, 1.0), (3, 9.0, 3.0, 0.0)])
    assert [k for k, _, _ in second] == [1, 2, 3] and round(second[2][2], 6) == 7.0


def brute_force(rows):
    """Accuracy of the commonest class and of naive Bayes; rows are (side, values, class)."""
    train, test = ([r for r in rows if r[0] == side] for side in ("train", "test"))
    classes = sorted({c for _, _, c in rows})
    sizes = Counter(c for _, _, c in train)
    seen = Counter((k, v, c) for _, values, c in train for k, v in enumerate(values))
    categories = [len({values[k] for _, values, _ in rows}) for k in range(3)]

    def predicted(values):
        def score(c):
            out = float(sizes[c])
            for k, v in enumerate(values):
                out *= (seen[k, v, c] + 1) / (sizes[c] + categories[k])
            return out
        return max(classes, key=score)

    common = max(classes, key=lambda c: sizes[c])
    return np.mean([common == c for _, _, c in test]), np.mean([predicted(v) == c for _, v, c in test])


def test_compared_classifiers(spark, sf0001):
    got = {r.model: r for r in classifier.compared_classifiers(spark, sf0001).collect()}
    sides = {r.entry_id: r.side for r in classifier.exact_split_sides(spark, sf0001).collect()}
    rows = duck(sf0001).execute(
        "SELECT entry_id, breed1, dog_sex, breed2, owner_age_band FROM dog_registry WHERE owner_age_band IS NOT NULL").fetchall()
    majority, bayes = brute_force([(sides[r[0]], r[1:4], r[4]) for r in rows])
    assert set(got) == {"majority", "naive_bayes", "logistic_regression", "decision_tree", "random_forest"}
    assert got["majority"].accuracy == pytest.approx(majority) and got["naive_bayes"].accuracy == pytest.approx(bayes)
    assert len({r.test_rows for r in got.values()}) == 1


def test_all_classifiers_learn_what_can_be_learned(spark):
    rows = [("test" if k % 4 == 0 else "train", k % 3, crc32(b"%d" % k) % 50, 0, k % 3) for k in range(900)]
    df = spark.createDataFrame(rows, "side string, a int, b int, c int, label int")
    got = baselines.compare(df, {"a": 3, "b": 50, "c": 1}, "label", 3).collect()
    assert all(r.accuracy > 0.95 for r in got if r.model != "majority")
    empty = baselines.compare(df.where(F.lit(False)), {"a": 0, "b": 0, "c": 0}, "label", 0).collect()
    assert [(r.test_rows, r.accuracy) for r in empty] == [(0, None)] * 5
