"""Care for the rating model's training data: doubtful ratings, useful features."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brindle import session
from brindle.functions.hashing import key_hash
from brindle.operators import regression as reg
from brindle.sources import sinks, tables

# Residuals beyond this many root mean squared ones are doubtful.
DOUBTFUL = 4
FOLDS = 5


def split_doubtful(rows: DataFrame, features: list[str], path: str) -> tuple[DataFrame, DataFrame]:
    """Part rows whose rating doesn't fit their features from the others.

    Least squares is fitted again and again on the rows not yet doubtful,
    until no residual is off by more than ``DOUBTFUL`` times the root mean
    square.  Returns the clean rows and the doubtful ones, written below
    ``path``; the latter have ``expected``, ``residual`` and the ``round`` that
    found them.
    """
    rows = sinks.write_table(reg.assemble(rows, features), os.path.join(path, "judged"))
    found: Column = F.lit(None).cast("int")
    expected: Column = F.lit(None).cast("double")
    number = 0
    # Earlier rounds are conditions on a row, so no round needs a new table.
    while not (left := rows.where(found.isNull())).isEmpty():
        number += 1
        expected = reg.fit_linear(left, features, solver="normal").prediction()
        off = F.abs(F.col("rating") - expected)
        limit = DOUBTFUL * left.agg(F.sqrt(F.avg(off * off))).first()[0]
        if left.where(off > limit).isEmpty():
            break
        found = F.coalesce(found, F.when(off > limit, number))
    judged = rows.drop("features").withColumns({"expected": expected, "round": found})
    clean = judged.where("round IS NULL").drop("expected", "round")
    doubtful = judged.where("round IS NOT NULL").withColumn("residual", F.col("rating") - F.col("expected"))
    return (sinks.write_table(clean, os.path.join(path, "clean")),
            sinks.write_table(doubtful, os.path.join(path, "quarantine")))


def doubtful_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cereals whose rating doesn't fit their nutrition facts.

    Unknown facts (-1) and NULLs keep a product from being judged.  The clean
    training table and the quarantined products are both written."""
    features = tables.CEREAL_FEATURES_11
    known = reg.usable_rows(tables.cereals(spark, data_dir), features)
    for c in features:
        known = known.where(F.col(c) != -1)
    products = known.select("product_id", "rating", *features).dropDuplicates(["product_id"])
    _, doubtful = split_doubtful(products, features, session.new_output_path(spark, "ratings"))
    return doubtful.select("product_id", "rating", "expected", "residual", "round")


def fold_moments(rows: DataFrame, features: list[str], label: str, fold: Column) -> np.ndarray:
    """Per fold the sums of products of all pairs among 1, the features and the label."""
    columns = [F.lit(1.0), *[F.col(c).cast("double") for c in [*features, label]]]
    size = len(columns)
    pairs = [(i, j) for i in range(size) for j in range(i, size)]
    sums = rows.groupBy(fold.alias("fold")).agg(F.array(*[F.sum(columns[i] * columns[j]) for i, j in pairs]).alias("sums"))
    moments = np.zeros((FOLDS, size, size))
    for row in sums.collect():
        for (i, j), value in zip(pairs, row["sums"]):
            moments[row["fold"], i, j] = moments[row["fold"], j, i] = value
    return moments


def cross_validated_rmse(moments: np.ndarray, chosen: list[int]) -> float:
    """Error of least squares on the chosen features (from 1), each fold
    predicted by a fit on the others."""
    used, error = [0, *chosen], 0.0
    for fold in moments:
        rest = moments.sum(axis=0) - fold
        weights = np.linalg.lstsq(rest[np.ix_(used, used)], rest[used, -1], rcond=None)[0]
        error += fold[-1, -1] - 2 * weights @ fold[used, -1] + weights @ fold[np.ix_(used, used)] @ weights
    return float(np.sqrt(max(error, 0.0) / moments[:, 0, 0].sum()))


def selected_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nutrition facts in the order in which they help the rating model most.

    The table is read once, for sums of products per fold; all fits after
    that are solved from those few numbers."""
    features = tables.CEREAL_FEATURES_12
    rows = reg.usable_rows(tables.cereals(spark, data_dir), features)
    moments = fold_moments(rows, features, "rating", (key_hash("product_id") % FOLDS).cast("int"))
    steps: list[tuple[int, str | None, float]] = []
    if moments[:, 0, 0].sum() > 0:
        chosen: list[int] = []
        steps.append((0, None, cross_validated_rmse(moments, chosen)))
        while len(chosen) < len(features):
            left = [k for k in range(1, len(features) + 1) if k not in chosen]
            errors = [cross_validated_rmse(moments, [*chosen, k]) for k in left]
            best = int(np.argmin(errors))
            chosen.append(left[best])
            steps.append((len(chosen), features[left[best] - 1], errors[best]))
    lowest = min(steps, key=lambda s: s[2])[0] if steps else None
    return spark.createDataFrame([(*s, s[0] == lowest) for s in steps], "step int, feature string, cv_rmse double, best boolean")
