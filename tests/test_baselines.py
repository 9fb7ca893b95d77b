"""Standard classifiers on rows and on weighted examples."""

import pytest
from pyspark.sql import functions as F

from brindle.operators import baselines


def test_equal_rows_are_put_together_beyond_a_limit(spark, monkeypatch):
    rows = spark.range(4000).selectExpr(
        "cast(id % 7 AS int) a", "cast(id % 3 AS int) b", "cast(if(id % 11 = 0, 2, id % 7 % 3) AS int) label", "if(id % 4 = 0, 'test', 'train') side")
    whole = {r.model: (r.test_rows, r.accuracy) for r in baselines.compare(rows, {"a": 7, "b": 3}, "label", 3).collect()}
    monkeypatch.setattr(baselines, "EXAMPLES", 100)
    examples = baselines.with_weights(rows, 3000)
    assert examples.count() < 400 and examples.agg(F.max("weight")).first()[0] <= 30
    sides = {r.side: r.n for r in examples.groupBy("side").agg(F.sum("weight").alias("n")).collect()}
    assert sides == pytest.approx({"test": 1000, "train": 3000})
    together = {r.model: (r.test_rows, r.accuracy) for r in baselines.compare(rows, {"a": 7, "b": 3}, "label", 3).collect()}
    assert together.keys() == whole.keys()
    for model, (n, accuracy) in whole.items():
        assert together[model] == (n, pytest.approx(accuracy, abs=0.02))
