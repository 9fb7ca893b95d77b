"""The network: hand-worked forward pass, array functions, gradients, training."""

import math

import numpy as np
from brindle.plans import classifier


def test_best_start_beats_guessing_the_commonest_band(spark, sf0001):
    got = classifier.age_band_classification(spark, sf0001).first()
    prep = classifier.prepare_from(spark, sf0001)
    per = [r["count"] for r in classifier.with_side(prep).where("side = 'test'").groupBy("label").count().collect()]
    assert got["test_rows"] == sum(per) and got["test_accuracy"] > max(per) / sum(per)
