"""Standard classifiers on categorical columns, to compare a model with.

Every category is a number from 0 on, as the vocabularies give them.  The majority
class and naive Bayes come from exact counts; the others are MLlib's.
"""

from __future__ import annotations

from pyspark.ml.classification import DecisionTreeClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brindle.functions import arrays

# MLlib's models tell this many categories per column apart.  Rarer ones, and those
# that no train row has, count as the rarest of these.
TOLD_APART = 1000
# MLlib's models learn from all rows up to this many, and from weighted ones beyond.
EXAMPLES = 1 << 18


def class_counts(train: DataFrame, label: str, classes: int) -> list[int]:
    """Rows per class 0..classes-1."""
    found = dict(train.groupBy(label).agg(F.count("*")).collect())
    return [found.get(k, 0) for k in range(classes)]


def naive_bayes_hits(train: DataFrame, test: DataFrame, inputs: dict[str, int], label: str, classes: int) -> int:
    """How many test rows naive Bayes gets right.

    ``inputs`` has each column's number of categories m.  The class with the largest
    n_c * product over the columns of (n_cv + 1) / (n_c + m) wins, the first on ties.
    Test rows with equal values are scored together, next to the counts of their
    categories, so the work grows with the combinations that occur."""
    totals = class_counts(train, label, classes)
    scores = [F.lit(float(n)) for n in totals]
    combined = test.groupBy(*inputs, label).agg(F.count("*").alias("rows"))
    for name, categories in inputs.items():
        per_class = [F.count_if(F.col(label) == k).alias(f"{name}_{k}") for k in range(classes)]
        counts = train.groupBy(F.col(name).alias(f"{name}_value")).agg(*per_class)
        combined = combined.join(counts, F.col(name) == F.col(f"{name}_value"), "left")
        for k, n in enumerate(totals):
            known = F.coalesce(F.col(f"{name}_{k}"), F.lit(0))
            scores[k] = scores[k] * ((known + 1) / F.lit(float(n + categories)))
    right = arrays.argmax(F.array(*scores)) == F.col(label)
    return combined.agg(F.sum(F.when(right, F.col("rows")).otherwise(0))).first()[0] or 0


def _nominal(column: Column, name: str, categories: int) -> Column:
    """Tell MLlib that the numbers are names, not amounts."""
    return column.alias(name, metadata={"ml_attr": {"type": "nominal", "name": name, "num_vals": categories}})


def with_vectors(train: DataFrame, rows: DataFrame, inputs: list[str]) -> DataFrame:
    """Add ``one_hot`` (sparse, a place per category) and ``ranks`` (a place per column,
    the commonest category first)."""
    spark, columns = rows.sparkSession, list(rows.columns)
    for name in inputs:
        top = train.groupBy(name).agg(F.count("*").alias("n")).orderBy(F.desc("n"), name).limit(TOLD_APART).collect()
        ranks = spark.createDataFrame([(row[0], rank) for rank, row in enumerate(top)], f"{name} int, rank int")
        rank = F.coalesce("rank", F.lit(len(top) - 1)).cast("double")
        rows = rows.join(F.broadcast(ranks), name, "left").withColumn(f"{name}_rank", rank).drop("rank")
        columns.append(_nominal(F.col(f"{name}_rank"), f"{name}_rank", len(top)))
    rows = rows.select(columns)
    ranks, hot = [f"{name}_rank" for name in inputs], [f"{name}_hot" for name in inputs]
    rows = OneHotEncoder(inputCols=ranks, outputCols=hot, dropLast=False).fit(rows).transform(rows)
    rows = VectorAssembler(inputCols=hot, outputCol="one_hot").transform(rows)
    return VectorAssembler(inputCols=ranks, outputCol="ranks").transform(rows).drop(*hot, *ranks)


def with_weights(rows: DataFrame, n: int) -> DataFrame:
    """Add ``weight``, the number of equal rows that one stands for.

    It is 1 for up to ``EXAMPLES`` of ``n`` train rows.  Of more, equal ones are put together, with
    a weight of n / EXAMPLES at most, so that a forest's samples still vary by small steps."""
    unit = -(-n // EXAMPLES)
    if unit <= 1:
        return rows.withColumn("weight", F.lit(1.0))
    parts = F.ceil(F.col("n") / unit).cast("int")
    equal = rows.groupBy(*rows.columns).agg(F.count("*").alias("n"))
    examples = equal.select(*rows.columns, (F.col("n") / parts).alias("weight"), F.explode(F.array_repeat(F.lit(0), parts)).alias("part"))
    return examples.drop("part").repartition(rows.sparkSession.sparkContext.defaultParallelism)


def estimators(label: str, seed: int = 42, n: int = 0) -> dict:
    """MLlib's classifiers: logistic regression on sparse one-hot vectors, trees on categories.

    A leaf has at least five rows; with more than ``EXAMPLES`` of ``n`` train rows their weights count."""
    leaf = dict(minInstancesPerNode=5) if n <= EXAMPLES else dict(minWeightFractionPerNode=4.5 / n)
    trees = dict(featuresCol="ranks", labelCol=label, weightCol="weight", maxBins=TOLD_APART, seed=seed, **leaf)
    return {
        "logistic_regression": LogisticRegression(featuresCol="one_hot", labelCol=label, family="multinomial", maxIter=30, regParam=1e-4,
                                                  weightCol="weight"),
        "decision_tree": DecisionTreeClassifier(maxDepth=6, **trees),
        "random_forest": RandomForestClassifier(numTrees=20, maxDepth=6, **trees),
    }


def compare(rows: DataFrame, inputs: dict[str, int], label: str, classes: int) -> DataFrame:
    """Accuracy of each classifier on the rows whose ``side`` is ``test``.

    ``rows`` is a written table: every model reads it.  Returns ``model``, ``test_rows``
    and ``accuracy``, which is NULL without test rows or without train rows."""
    train, test = rows.where("side = 'train'"), rows.where("side = 'test'")
    n = test.count()
    totals = class_counts(train, label, classes)
    hits: dict[str, int | None] = dict.fromkeys(["majority", "naive_bayes", *estimators(label)])
    if n and sum(totals):
        hits["majority"] = test.where(F.col(label) == totals.index(max(totals))).count()
        hits["naive_bayes"] = naive_bayes_hits(train, test, inputs, label, classes)
        examples = with_weights(rows.select(*inputs, label, "side"), sum(totals))
        vectors = with_vectors(train, examples, list(inputs)).persist()
        for name, estimator in estimators(label, n=sum(totals)).items():
            model = estimator.fit(vectors.where("side = 'train'"))
            right = model.transform(vectors.where("side = 'test'")).where(F.col("prediction") == F.col(label))
            hits[name] = round(right.agg(F.sum("weight")).first()[0] or 0)
        vectors.unpersist()
    return rows.sparkSession.createDataFrame(
        [(name, n, None if h is None else h / n) for name, h in hits.items()], "model string, test_rows long, accuracy double")


def likeliest_labels(train: DataFrame, rows: DataFrame, inputs: list[str], label: str) -> DataFrame:
    """Naive Bayes' ``likeliest`` label for each combination of ``inputs`` in ``rows``.

    Works on the values themselves, NULL being one, and scores as in
    ``naive_bayes_hits``; of equal scores the first label in order wins.  NULL without
    train rows.  ``label`` has few distinct values."""
    totals = sorted(train.groupBy(label).agg(F.count("*")).collect())
    combined = rows.select(*inputs).distinct()
    if not totals:
        return combined.withColumn("likeliest", F.lit(None).cast(train.schema[label].dataType))
    categories = train.agg(*[F.count_distinct(F.struct(name)) for name in inputs]).first()
    scores = [F.lit(float(n)) for _, n in totals]
    for name, m in zip(inputs, categories):
        per_label = [F.count_if(F.col(label) == value).alias(f"{name}_{k}") for k, (value, _) in enumerate(totals)]
        counts = train.groupBy(F.col(name).alias(f"{name}_value")).agg(*per_label)
        combined = combined.join(counts, F.col(name).eqNullSafe(F.col(f"{name}_value")), "left")
        for k, (_, n) in enumerate(totals):
            scores[k] = scores[k] * ((F.coalesce(f"{name}_{k}", F.lit(0)) + 1) / F.lit(float(n + m)))
    names = F.array(*[F.lit(value) for value, _ in totals])
    return combined.select(*inputs, F.get(names, arrays.argmax(F.array(*scores))).alias("likeliest"))
