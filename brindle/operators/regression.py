"""Rating regression with MLlib, and the metrics around it.

Fits run in MLlib (one distributed pass of normal-equation statistics for
least squares, iterative distributed solvers otherwise).  A fitted linear
model is a handful of numbers, so scoring with it is a plain Spark
expression ``intercept + sum(coef * feature)``; tree and isotonic models
score with their own ``transform``.  Metrics for any number of models are
sums in one aggregation.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import (DecisionTreeRegressor, GBTRegressor, GeneralizedLinearRegression,
                                   IsotonicRegression, LinearRegression, RandomForestRegressor)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brindle.functions.hashing import side_by_weight

MODEL_SEED = 42


def usable_rows(df: DataFrame, features: list[str], label: str | None = "rating") -> DataFrame:
    """Rows whose features (and label, if given) are all non-NULL."""
    cond = F.lit(True)
    for c in features + ([label] if label else []):
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def with_split(df: DataFrame, key: Column | str, train_fraction: float = 0.8, seed: str = "42") -> DataFrame:
    """Add ``side`` from the key's hash bucket (train below the fraction)."""
    return df.withColumn("side", side_by_weight(key, train_fraction, seed))


def assemble(df: DataFrame, features: list[str], out_col: str = "features") -> DataFrame:
    """Pack the numeric feature columns, in order, into one MLlib vector."""
    cast = df.withColumns({c: F.col(c).cast("double") for c in features})
    return VectorAssembler(inputCols=features, outputCol=out_col, handleInvalid="error").transform(cast)


def feature_array(df: DataFrame, features: list[str], out_col: str = "features") -> DataFrame:
    """The assembled vector as ``array<double>`` (dense), for tables and SQL."""
    return assemble(df, features, "_vec").withColumn(out_col, vector_to_array(F.col("_vec"))).drop("_vec")


@dataclass
class LinearFit:
    """A fitted linear model in original units."""
    features: list[str]
    intercept: float
    coefficients: list[float]
    scale: float | None = None
    iterations: int = 0
    extra: dict = field(default_factory=dict)

    def prediction(self, columns: list[str] | None = None) -> Column:
        """intercept + sum(coef * column); NULL when any column is NULL."""
        cols = columns or self.features
        expr = F.lit(float(self.intercept))
        for c, w in zip(cols, self.coefficients):
            expr = expr + F.lit(float(w)) * F.col(c).cast("double")
        return expr

    def terms(self, spark: SparkSession, with_scale: bool = False) -> DataFrame:
        rows = [("intercept", float(self.intercept))] + [(c, float(w)) for c, w in zip(self.features, self.coefficients)]
        if with_scale and self.scale is not None:
            rows.append(("scale", float(self.scale)))
        return spark.createDataFrame(rows, "term string, value double")


def fit_linear(train: DataFrame, features: list[str], label: str = "rating", *, loss: str = "squaredError",
               reg_param: float = 0.0, elastic_net_param: float = 0.0, max_iter: int = 100,
               solver: str = "auto", vector_col: str = "features") -> LinearFit:
    """MLlib ``LinearRegression`` on an assembled table.

    Penalty: reg_param * (a * sum s_j |w_j| + (1 - a)/2 * sum s_j^2 w_j^2 / s_y)
    with population standard deviations s (MLlib's standardisation).
    Huber loss estimates its scale jointly (epsilon 1.35) and allows only
    an L2 penalty; MLlib rejects other settings with IllegalArgumentException.
    """
    lr = LinearRegression(featuresCol=vector_col, labelCol=label, loss=loss, regParam=reg_param,
                          elasticNetParam=elastic_net_param, maxIter=max_iter, solver=solver, epsilon=1.35)
    model = lr.fit(train)
    iters = int(model.summary.totalIterations)
    scale = float(model.scale) if loss == "huber" else None
    return LinearFit(features, float(model.intercept), [float(v) for v in model.coefficients], scale, iters)


def save_linear(train: DataFrame, features: list[str], path: str, label: str = "rating") -> LinearFit:
    """Fit least squares on plain columns and save it, features included, as an
    MLlib pipeline at ``path``, which must not exist."""
    columns = train.select(*[F.col(c).cast("double") for c in features], F.col(label).cast("double"))
    stages = [VectorAssembler(inputCols=features, outputCol="features"),
              LinearRegression(featuresCol="features", labelCol=label, solver="normal")]
    Pipeline(stages=stages).fit(columns).write().save(path)
    return load_linear(path)


def load_linear(path: str) -> LinearFit:
    """The model that ``save_linear`` saved."""
    assembler, model = PipelineModel.load(path).stages
    return LinearFit(assembler.getInputCols(), float(model.intercept), [float(v) for v in model.coefficients])


def fit_glm(train: DataFrame, features: list[str], label: str = "rating", vector_col: str = "features") -> LinearFit:
    """Gaussian GLM with identity link: maximum likelihood = least squares."""
    model = GeneralizedLinearRegression(featuresCol=vector_col, labelCol=label, family="gaussian",
                                        link="identity").fit(train)
    return LinearFit(features, float(model.intercept), [float(v) for v in model.coefficients])


def fit_isotonic(train: DataFrame, label: str = "rating", vector_col: str = "features", feature_index: int = 0,
                 increasing: bool = True):
    """Isotonic (non-decreasing) regression on one feature of the vector."""
    return IsotonicRegression(featuresCol=vector_col, labelCol=label, featureIndex=feature_index,
                              isotonic=increasing).fit(train)


def tree_estimators(label: str = "rating", vector_col: str = "features", seed: int = MODEL_SEED) -> dict:
    """The tree families with MLlib's default sizes: depth 5, 32 bins;
    20 trees for the forest, 20 rounds of step 0.1 for boosting."""
    common = dict(featuresCol=vector_col, labelCol=label, maxDepth=5, maxBins=32, seed=seed)
    return {
        "decision_tree": DecisionTreeRegressor(**common),
        "random_forest": RandomForestRegressor(numTrees=20, **common),
        "gbt": GBTRegressor(maxIter=20, stepSize=0.1, lossType="squared", **common),
    }


def metric_aggs(label: Column, prediction: Column, prefix: str, where: Column | None = None) -> list[Column]:
    """rows, RMSE and R^2 (around the mean of the same rows) as aggregates.

    RMSE is NULL without rows; R^2 is NULL without rows or for a constant label.
    """
    cond = where if where is not None else F.lit(True)
    y = F.when(cond, label.cast("double"))
    err = F.when(cond, label.cast("double") - prediction)
    n = F.count(y)
    mse = F.avg(err * err)
    return [n.cast("bigint").alias(f"{prefix}rows"),
            F.sqrt(mse).alias(f"{prefix}rmse"),
            (F.lit(1.0) - F.try_divide(mse, F.var_pop(y))).alias(f"{prefix}r2")]
