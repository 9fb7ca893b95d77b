"""The rating and classifier jobs' own results, worked out again with NumPy."""

import numpy as np
import pytest
from brindle.plans import cereal, classifier, registry
from compare import duck
from test_regression_exact import penalised_minimiser

SIDE = "('0x' || substr(md5('42:' || product_id::VARCHAR), 1, 8))::BIGINT % 10000 < 8000"


def sides(folder, features):
    """Train and test arrays: id, rating, features."""
    columns = ", ".join(features)
    known = " AND ".join(f"{c} IS NOT NULL" for c in [*features, "rating"])
    rows = np.array(duck(folder).execute(f"SELECT {SIDE}, product_id, rating, {columns} FROM cereal_products WHERE {known}").fetchall(), float)
    return rows[rows[:, 0] == 1][:, 1:], rows[rows[:, 0] == 0][:, 1:]


def least_squares(rows):
    return np.linalg.lstsq(np.column_stack([np.ones(len(rows)), rows[:, 2:]]), rows[:, 1], rcond=None)[0]


def measured(rows, terms):
    error = rows[:, 1] - terms[0] - rows[:, 2:] @ terms[1:]
    return len(rows), np.sqrt((error**2).mean()), 1 - (error**2).mean() / rows[:, 1].var()


@pytest.fixture(scope="module")
def eleven(sf0001):
    train, test = sides(sf0001, cereal.F11)
    return train, test, least_squares(train)


def test_coefficients_and_metrics(spark, sf0001, eleven):
    train, test, terms = eleven
    got = {r.term: r.value for r in cereal.rating_coefficients(spark, sf0001).collect()}
    assert [got[c] for c in ["intercept", *cereal.F11]] == pytest.approx(terms.tolist(), rel=1e-5, abs=1e-7)
    on_train, on_test = measured(train, terms), measured(test, terms)
    assert tuple(cereal.train_metrics(spark, sf0001).first()) == pytest.approx(on_train, rel=1e-6)
    assert tuple(cereal.holdout_rmse(spark, sf0001).first()) == pytest.approx(on_test[:2], rel=1e-6)
    assert tuple(cereal.holdout_r2(spark, sf0001).first()) == pytest.approx((on_test[0], on_test[2]), rel=1e-6)
    both = cereal.rating_regression(spark, sf0001).first()
    assert tuple(both) == pytest.approx((on_train[0], on_test[0], *on_train[1:], *on_test[1:]), rel=1e-6)


def test_scored_rows_and_scenarios(spark, sf0001, eleven):
    _, test, terms = eleven
    got = sorted((r.product_id, r.rating, *r.features, r.prediction) for r in cereal.scored_test_rows(spark, sf0001).collect())
    wanted = sorted((*row, terms[0] + row[2:] @ terms[1:]) for row in test)
    assert np.allclose(got, wanted, rtol=1e-6, atol=1e-6)
    rows = duck(sf0001).execute(f"SELECT scenario_id, {', '.join(cereal.F11)} FROM cereal_scenarios").fetchall()
    what_if = {r.scenario_id: r.prediction for r in cereal.what_if_scores(spark, sf0001).collect()}
    assert what_if == pytest.approx({k: terms[0] + np.dot(values, terms[1:]) for k, *values in rows}, rel=1e-5, abs=1e-5)


@pytest.mark.parametrize("job,penalty,share", [
    (cereal.ols_terms, 0, 0), (cereal.glm_terms, 0, 0), (cereal.ridge_terms, 0.5, 0),
    (cereal.elastic_net_terms, 0.5, 0.5), (cereal.lasso_terms, 1, 1)])
def test_linear_terms(spark, sf0001, job, penalty, share):
    train, _ = sides(sf0001, cereal.F12)
    b, w = penalised_minimiser(train[:, 2:], train[:, 1], penalty, share) if penalty else (least_squares(train)[0], least_squares(train)[1:])
    got = {r.term: r.value for r in job(spark, sf0001).collect()}
    assert [got[c] for c in ["intercept", *cereal.F12]] == pytest.approx([b, *w], rel=2e-3, abs=2e-4)


def test_huber_terms_resist_outliers(spark, sf0001):
    train, _ = sides(sf0001, cereal.F12)
    got = {r.term: r.value for r in cereal.huber_terms(spark, sf0001).collect()}
    error = np.abs(train[:, 1] - got["intercept"] - train[:, 2:] @ [got[c] for c in cereal.F12])
    plain = least_squares(train)
    other = np.abs(train[:, 1] - plain[0] - train[:, 2:] @ plain[1:])
    assert got["scale"] > 0 and np.median(error) < np.median(other) and error.mean() < other.mean()


def test_best_trial_has_the_lowest_test_error(spark):
    rows = [(1, 1, "squaredError", 0.0, 0.0, "fitted", 1.0, 3.0), (2, 1, "huber", 0.0, 0.5, "skipped", None, None),
            (3, 1, "huber", 0.5, 0.0, "fitted", 9.0, 2.0), (4, 1, "huber", 1.0, 0.0, "fitted", 0.1, 2.0),
            (5, 1, "huber", 1.0, 0.0, "fitted", 0.1, float("nan"))]
    assert cereal.best_trial(spark.createDataFrame(rows, cereal.GRID_SCHEMA)).first().trial == 3


def test_approximate_distinct_counts(spark, sf0001):
    exact, near = registry.distinct_counts(spark, sf0001).first(), registry.distinct_counts_approx(spark, sf0001).first()
    assert (near.owners, near.dogs) == pytest.approx((exact.owners, exact.dogs), rel=0.1)
