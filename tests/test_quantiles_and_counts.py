"""Exact quantiles against brute force, approximate bounds, skew-safe counts."""

import math
import random

import numpy as np
from pyspark.sql import Window
from pyspark.sql import functions as F

from brindle.operators import aggregates as agg
from brindle.operators.quantiles import exact_quantiles, summary_stats, weighted_quantiles_small


def disc(values, p):
    s = sorted(values)
    return s[max(1, math.ceil(p * len(s))) - 1]


def test_exact_quantiles_brute_force_with_hot_value(spark):
    rnd = random.Random(5)
    data = [("a", 7.0)] * 400 + [("a", rnd.uniform(-50, 50)) for _ in range(800)]
    data += [("b", float(rnd.randint(0, 5))) for _ in range(333)] + [("c", 1.5)] + [("d", None)]
    df = spark.createDataFrame(data, "g string, v double")
    probs = [0.25, 0.5, 0.75, 0.999]
    got = {(r["g"], r["p"]): r["q"] for r in exact_quantiles(df, "g", "v", probs, buckets=16).collect()}
    for g in ("a", "b", "c"):
        vals = [v for k, v in data if k == g and v is not None]
        for p in probs:
            assert got[(g, p)] == disc(vals, p), (g, p)
    assert not any(k[0] == "d" for k in got)


def test_weighted_small(spark):
    df = spark.createDataFrame([(1, 5), (3, 2), (10, 1)], "n long, c long")
    r = weighted_quantiles_small(df, "n", "c", [0.25, 0.5, 0.75, 1.0]).first()
    expanded = [1] * 5 + [3] * 2 + [10]
    assert [r["q0"], r["q1"], r["q2"], r["q3"]] == [disc(expanded, p) for p in (0.25, 0.5, 0.75, 1.0)]


def test_summary_approx_rank_bound(spark):
    rnd = np.random.default_rng(1)
    vals = rnd.normal(size=5000)
    df = spark.createDataFrame([(float(v),) for v in vals], "x double")
    r = summary_stats(df, ["x"], exact=False).first()
    s = np.sort(vals)
    for p, q in ((0.25, r["p25"]), (0.5, r["p50"]), (0.75, r["p75"])):
        rank = np.searchsorted(s, q, side="right")
        assert abs(rank - math.ceil(p * len(s))) <= 0.001 * len(s) + 1
    assert r["count"] == 5000 and abs(r["mean"] - vals.mean()) < 1e-9


def test_summary_empty_column(spark):
    df = spark.createDataFrame([(None,), (None,)], "x double")
    r = summary_stats(df, ["x"]).first()
    assert r["count"] == 0 and r["mean"] is None and r["p50"] is None


def test_attach_group_count_hot_key_matches_window(spark):
    rows = [(i, 1 if i % 3 == 0 else (None if i % 11 == 0 else i % 17)) for i in range(3000)]
    df = spark.createDataFrame(rows, "entry_id long, owner_id long")
    got = agg.attach_group_count(df, "owner_id", "n", max_hot_keys=2, min_hot_rows=10, salts=8)
    want = (df.where("owner_id IS NOT NULL")
            .withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("owner_id"))))
    a = sorted(tuple(r) for r in got.collect())
    b = sorted(tuple(r) for r in want.select("entry_id", "owner_id", "n").collect())
    assert a == b


def test_histogram_sums_to_owned_rows(spark):
    df = spark.createDataFrame([(1,), (1,), (2,), (None,), (3,), (3,), (3,)], "owner_id long")
    h = {r["n"]: (r["owners"], r["rows"]) for r in agg.group_size_histogram(df, "owner_id").collect()}
    assert h == {1: (1, 1), 2: (1, 2), 3: (1, 3)}
