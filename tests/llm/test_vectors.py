"""Vector operators on random vectors, against comparing every pair."""

import direct
import numpy as np
import pytest
from pyspark.sql import functions as F

from brindle.llm import hard_negatives, neighbors

KIND = "id long, label int, vector array<double>, row string, dims string"


@pytest.fixture(scope="module")
def vectors():
    """Clustered vectors, many of them equal."""
    rng = np.random.default_rng(1)
    middles = rng.normal(size=(12, 16))
    rows = [(k, k % 5, (middles[k % 12] + 0.4 * rng.normal(size=16)).tolist(), "", "") for k in range(900)]
    return rows + [(900 + k, k % 5, rows[3][2], "", "") for k in range(300)]


@pytest.fixture(scope="module")
def odd(vectors):
    """No vector, NULL and infinite components, zeros, no label, another length."""
    bad = [None, [None] * 16, [float("inf")] * 16, [float("nan")] + [0.1] * 15]
    return [(10_000 + 10 * k, 1, v, "", "") for k, v in enumerate(bad)] + [(20_000, 1, [0.5, 0.5], "", "")]


def test_nearest_finds_almost_all(spark, vectors, odd):
    df = spark.createDataFrame(vectors + odd + [(30_000, 1, [0.0] * 16, "", "")], KIND)
    got = neighbors.nearest(df, "id", "vector", F.col("id") % 10 == 0, shard_rows=400).collect()
    wanted = direct.nearest([(r[0], r[2]) for r in vectors], set(range(0, 1200, 10)), 10)
    found = {q: [(r.distance, r.key) for r in sorted(got, key=lambda r: r.rank) if r.query_key == q] for q in wanted}
    assert {r.query_key for r in got} == set(wanted)
    assert all(len(x) == 10 and x == sorted(x) for x in found.values())
    assert np.mean([len({k for _, k in found[q]} & {k for _, k in wanted[q]}) for q in wanted]) > 9.5
    # Many rows are equal to this one: those of least key come first.
    assert found[900] == [(0.0, k) for k in (3, *range(901, 910))]


def test_nearest_of_few_rows(spark, vectors):
    few = spark.createDataFrame([*vectors[:3], vectors[0]], KIND)
    got = neighbors.nearest(few, "id", "vector", F.lit(True)).collect()
    assert len(got) == 12 and [(r.key, r.distance) for r in got if r.query_key == 0 and r.rank == 1] == [(0, 0.0)] * 2
    assert neighbors.nearest(few.limit(0), "id", "vector", F.lit(True)).count() == 0


def test_hard_negatives_equal_comparing_all(spark, vectors, odd):
    df = spark.createDataFrame(vectors + odd[:4] + [(40_000, None, vectors[0][2], "", "")], KIND).repartition(5)
    got = hard_negatives.hard_negatives(df, "id", "label", "vector", F.col("id") % 50 == 0)
    assert got.columns == hard_negatives.COLUMNS
    assert sorted(tuple(r) for r in got.collect()) == direct.hard_negatives([r[:3] for r in vectors], set(range(0, 1200, 50)))
    assert hard_negatives.hard_negatives(df.limit(0), "id", "label", "vector", F.lit(True)).count() == 0


def test_scores_of_large_numbers_are_exact():
    a, b = np.array([[2**40 + 1, 3]]), np.array([[2**21, 1], [2**50, 7]])
    assert hard_negatives.scores(a, b).tolist() == [[(2**40 + 1) * 2**21 + 3, (2**40 + 1) * 2**50 + 21]]


def test_search_finds_neighbours_of_vectors_outside_the_graph():
    rng = np.random.default_rng(2)
    vectors, others = rng.normal(size=(3000, 24)), rng.normal(size=(200, 24))
    graph = neighbors.Graph(vectors)
    found, _ = graph.search((others / graph.scale).astype(np.float32), neighbors.QUERY_BEAM)
    wanted = np.argsort(((others[:, None] - vectors)**2).sum(2), 1)[:, :10]
    assert np.mean([len(set(a[:10]) & set(b)) for a, b in zip(found.tolist(), wanted.tolist())]) > 9.5
