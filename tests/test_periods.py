"""Stored snapshot summaries against the rows themselves."""

import os

import pytest
from pyspark.sql import functions as F

from brindle.operators import summaries
from brindle.plans import periods
from brindle.sources import tables
from compare import duck

EXACT = """
WITH d AS (SELECT DISTINCT entry_id, snapshot_date, owner_id, dog_id FROM dog_registry),
     s AS (SELECT DISTINCT snapshot_date FROM d)
SELECT a.snapshot_date, b.snapshot_date, count(*), count(DISTINCT owner_id), count(DISTINCT dog_id)
FROM s a JOIN s b ON a.snapshot_date <= b.snapshot_date JOIN d ON d.snapshot_date BETWEEN a.snapshot_date AND b.snapshot_date
GROUP BY ALL
"""
SIZES = """
WITH d AS (SELECT DISTINCT entry_id, snapshot_date, owner_id FROM dog_registry WHERE owner_id IS NOT NULL)
SELECT snapshot_date, count(*) OVER (PARTITION BY snapshot_date, owner_id) FROM d
"""


def check(got, con):
    exact = {row[:2]: row[2:] for row in con.execute(EXACT).fetchall()}
    sizes = con.execute(SIZES).fetchall()
    assert {(r.from_snapshot, r.to_snapshot) for r in got} == set(exact)
    for r in got:
        rows, owners, dogs = exact[r.from_snapshot, r.to_snapshot]
        assert r.rows == rows and r.owners == pytest.approx(owners, rel=0.05) and r.dogs == pytest.approx(dogs, rel=0.05)
        ns = sorted(n for day, n in sizes if r.from_snapshot <= day <= r.to_snapshot)
        for share, value in ((0.25, r.n_p25), (0.5, r.n_p50), (0.75, r.n_p75)):
            low, high = sum(n < value for n in ns) / len(ns), sum(n <= value for n in ns) / len(ns)
            assert low - 0.02 <= share <= high + 0.02


def test_periods_from_summaries(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    check(periods.registry_period_profile(spark, data_dir).collect(), duck(data_dir))


def test_a_new_snapshot_is_added_beside_the_others(spark, sf0001, tmp_path):
    rows, path = tables.registry(spark, sf0001), str(tmp_path / "summaries")
    newest = rows.agg(F.max("snapshot_date")).first()[0]
    periods.add_registry_snapshots(rows.where(F.col("snapshot_date") < newest), path)
    before = {f for f in spark.read.parquet(path).inputFiles()}
    for _ in range(2):  # sent again it replaces itself
        periods.add_registry_snapshots(rows.where(F.col("snapshot_date") == newest), path)
    assert before < set(spark.read.parquet(path).inputFiles())
    check(periods.period_profiles(spark.read.parquet(path)).collect(), duck(sf0001))


def test_summaries_stay_small(spark):
    rows = spark.range(300_000).selectExpr("1 AS day", "id % 1000 AS owner", "id AS dog").union(
        spark.range(5).selectExpr("2 AS day", "CAST(NULL AS BIGINT) AS owner", "id AS dog"))
    made = summaries.summarise(rows, "day", "owner", ["owner", "dog"])
    sizes = {r.day: (r.a, r.b) for r in made.select("day", F.octet_length("dog_sketch").alias("a"), F.octet_length("sizes").alias("b")).collect()}
    assert sizes[1][0] < 20_000 and sizes[1][1] < 40_000 and sizes[2][1] is None
    got = {(r.from_day, r.to_day): r for r in summaries.merged_periods(made, "day", ["owner"], [0.5]).collect()}
    assert got[1, 2].quantiles == [300] and got[2, 2].quantiles is None and got[2, 2].owner == 0
