"""Cereal rating regression: fit, score, compare model families, tune.

Usable rows have all features and the rating; -1 ("unknown" in carbo,
sugars and potass) stays a number.  The split is by key hash: a row is
train when h('42', product_id) mod 10000 < 8000, so copies of a row share
a side and nothing depends on partitioning.  The split table is written
once and every fit and score of a job reads it.
"""

from __future__ import annotations

import itertools
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import IllegalArgumentException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brindle import session
from brindle.operators import regression as reg
from brindle.sources import csv_text, sinks, tables

F11 = tables.CEREAL_FEATURES_11
F12 = tables.CEREAL_FEATURES_12

# The tuning grid: every combination, the last list varying fastest.
GRID_MAX_ITER = [1, 10, 100, 1000, 10000]
GRID_LOSS = ["squaredError", "huber"]
GRID_REG_PARAM = [0.0, 0.5, 1.0]
GRID_ELASTIC_NET = [0.0, 0.5, 1.0]
FIT_THREADS = 8


def prepared_split(spark: SparkSession, data_dir: str, features: list[str], name: str) -> DataFrame:
    df = tables.cereals(spark, data_dir)
    rows = reg.with_split(reg.usable_rows(df, features), "product_id")
    rows = reg.assemble(rows, features)
    return sinks.write_table(rows, session.new_output_path(spark, name))


def _train(split: DataFrame) -> DataFrame:
    return split.where(F.col("side") == "train")


def _test(split: DataFrame) -> DataFrame:
    return split.where(F.col("side") == "test")


# --------------------------------------------------------- the rating model

def rating_model(spark: SparkSession, data_dir: str):
    split = prepared_split(spark, data_dir, F11, "cereal_split11")
    return split, reg.fit_linear(_train(split), F11, solver="normal")


def assembled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """product_id, rating and the eleven features as one array per row."""
    df = reg.usable_rows(tables.cereals(spark, data_dir), F11, label=None)
    return reg.feature_array(df, F11).select("product_id", "rating", "features")


def rating_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    _, fit = rating_model(spark, data_dir)
    return fit.terms(spark)


def scored_test_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out rows with rating, prediction and features, written as a table."""
    split, fit = rating_model(spark, data_dir)
    out = reg.feature_array(_test(split).drop("features"), F11).select(
        "product_id", "rating", fit.prediction().alias("prediction"), "features")
    return sinks.write_table(out, session.new_output_path(spark, "cereal_scored"))


def score_scenarios(scenarios: DataFrame, fit: reg.LinearFit) -> DataFrame:
    """Predictions for hypothetical inputs, unclamped; NULL if a value is NULL."""
    return scenarios.select("scenario_id", "description", fit.prediction().alias("prediction"))


def what_if_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    _, fit = rating_model(spark, data_dir)
    return score_scenarios(tables.read_table(spark, data_dir, "cereal_scenarios"), fit)


def train_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    split, fit = rating_model(spark, data_dir)
    t = _train(split)
    return t.agg(*reg.metric_aggs(F.col("rating"), fit.prediction(), "")).select("rows", "rmse", "r2")


def holdout_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    split, fit = rating_model(spark, data_dir)
    return _test(split).agg(*reg.metric_aggs(F.col("rating"), fit.prediction(), "")).select("rows", "rmse")


def holdout_r2(spark: SparkSession, data_dir: str) -> DataFrame:
    split, fit = rating_model(spark, data_dir)
    return _test(split).agg(*reg.metric_aggs(F.col("rating"), fit.prediction(), "")).select("rows", "r2")


def side_metrics(split: DataFrame, fit: reg.LinearFit) -> DataFrame:
    """Train and test rows, RMSE and R^2 in one pass over the split."""
    pred = fit.prediction()
    out = split.agg(*reg.metric_aggs(F.col("rating"), pred, "train_", F.col("side") == "train"),
                    *reg.metric_aggs(F.col("rating"), pred, "test_", F.col("side") == "test"))
    return out.select("train_rows", "test_rows", "train_rmse", "train_r2", "test_rmse", "test_r2")


def rating_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit least squares on the train side; report train and hold-out metrics.

    Also writes the scored hold-out rows, the coefficients and the
    predictions for every cereal_scenarios row.
    """
    split, fit = rating_model(spark, data_dir)
    scored = reg.feature_array(_test(split).drop("features"), F11).select(
        "product_id", "rating", "features", fit.prediction().alias("prediction"))
    sinks.write_table(scored, session.new_output_path(spark, "cereal_scored"))
    sinks.write_table(fit.terms(spark), session.new_output_path(spark, "cereal_coefficients"))
    sinks.write_table(score_scenarios(tables.read_table(spark, data_dir, "cereal_scenarios"), fit),
                      session.new_output_path(spark, "cereal_what_if"))
    return side_metrics(split, fit)


def rating_regression_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rating regression over the cereal CSV batches with inferred types.

    Key: file_name ':' line_no.  The what-if input is built from the data:
    every feature at twice its largest value, far outside what was seen.
    """
    lines = tables.read_table(spark, data_dir, "cereal_csv_lines")
    rows = csv_text.scan_inferred(lines, keep=("file_name", "line_no"))
    rows = rows.withColumn("row_key", F.concat_ws(":", "file_name", F.col("line_no").cast("string")))
    rows = reg.with_split(reg.usable_rows(rows, F11), "row_key")
    split = sinks.write_table(reg.assemble(rows, F11), session.new_output_path(spark, "cereal_csv_split"))
    fit = reg.fit_linear(_train(split), F11, solver="normal")
    extreme = split.agg(*[(F.max(c) * 2).alias(c) for c in F11]).select(
        F.lit(0).cast("bigint").alias("scenario_id"), F.lit("every feature at twice its maximum").alias("description"),
        *F11)
    sinks.write_table(score_scenarios(extreme, fit), session.new_output_path(spark, "cereal_csv_what_if"))
    return side_metrics(split, fit)


# -------------------------------------------------------- twelve-feature fits

def split12(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepared_split(spark, data_dir, F12, "cereal_split12")


def linear_terms(spark: SparkSession, data_dir: str, *, loss: str = "squaredError", reg_param: float = 0.0,
                 elastic_net_param: float = 0.0) -> DataFrame:
    train = _train(split12(spark, data_dir))
    if loss == "squaredError" and (reg_param == 0.0 or elastic_net_param == 0.0):
        fit = reg.fit_linear(train, F12, solver="normal", reg_param=reg_param, elastic_net_param=elastic_net_param)
    else:
        fit = reg.fit_linear(train, F12, loss=loss, reg_param=reg_param, elastic_net_param=elastic_net_param,
                             max_iter=10000, solver="l-bfgs" if loss == "huber" else "auto")
    return fit.terms(spark, with_scale=loss == "huber")


def ols_terms(spark, data_dir):
    return linear_terms(spark, data_dir)


def ridge_terms(spark, data_dir):
    return linear_terms(spark, data_dir, reg_param=0.5)


def elastic_net_terms(spark, data_dir):
    return linear_terms(spark, data_dir, reg_param=0.5, elastic_net_param=0.5)


def lasso_terms(spark, data_dir):
    return linear_terms(spark, data_dir, reg_param=1.0, elastic_net_param=1.0)


def huber_terms(spark, data_dir):
    return linear_terms(spark, data_dir, loss="huber")


def glm_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return reg.fit_glm(_train(split12(spark, data_dir)), F12).terms(spark)


def isotonic_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fitted value per distinct training calories value, with its row count."""
    train = _train(split12(spark, data_dir))
    model = reg.fit_isotonic(train)
    per_x = train.groupBy("calories").agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
    pts = reg.assemble(per_x.withColumn("_x", F.col("calories")), ["_x"], "features")
    return model.transform(pts).select(F.col("calories").cast("int"), F.col("prediction").alias("fitted"), "rows")


def tree_predictions(spark: SparkSession, data_dir: str, family: str) -> DataFrame:
    split = split12(spark, data_dir)
    model = reg.tree_estimators()[family].fit(_train(split))
    return model.transform(_test(split)).select("product_id", "rating", "prediction")


def decision_tree_predictions(spark, data_dir):
    return tree_predictions(spark, data_dir, "decision_tree")


def random_forest_predictions(spark, data_dir):
    return tree_predictions(spark, data_dir, "random_forest")


def gbt_predictions(spark, data_dir):
    return tree_predictions(spark, data_dir, "gbt")


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six model families on one split; hold-out RMSE and R^2 for each.

    Fits run concurrently; scoring is one pass: the linear models are
    expressions, the others add their prediction columns in turn, and one
    aggregation computes every metric.
    """
    split = split12(spark, data_dir)
    train, test = _train(split), _test(split)
    jobs = {"linear": lambda: reg.fit_linear(train, F12, solver="normal"),
            "glm": lambda: reg.fit_glm(train, F12),
            "isotonic": lambda: reg.fit_isotonic(train)}
    for name, est in reg.tree_estimators().items():
        jobs[name] = (lambda e=est: e.fit(train))
    with ThreadPoolExecutor(max_workers=FIT_THREADS) as pool:
        futures = {k: pool.submit(f) for k, f in jobs.items()}
        models = {k: f.result() for k, f in futures.items()}
    scored = test
    for name in ("isotonic", "decision_tree", "random_forest", "gbt"):
        scored = models[name].setPredictionCol(f"pred_{name}").transform(scored)
    preds = {"linear": models["linear"].prediction(), "glm": models["glm"].prediction()}
    for name in ("isotonic", "decision_tree", "random_forest", "gbt"):
        preds[name] = F.col(f"pred_{name}")
    order = ["linear", "glm", "isotonic", "decision_tree", "random_forest", "gbt"]
    aggs = [a for i, m in enumerate(order) for a in reg.metric_aggs(F.col("rating"), preds[m], f"m{i}_")]
    row = scored.agg(*aggs)
    entries = [F.struct(F.lit(m).alias("model"), F.col(f"m{i}_rmse").alias("rmse"), F.col(f"m{i}_r2").alias("r2"))
               for i, m in enumerate(order)]
    return row.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


# -------------------------------------------------------------- the grid

def grid_points() -> list[dict]:
    """Trials 1..90 in order (max_iter, loss, reg_param, elastic_net_param)."""
    pts = itertools.product(GRID_MAX_ITER, GRID_LOSS, GRID_REG_PARAM, GRID_ELASTIC_NET)
    return [dict(trial=i + 1, max_iter=m, loss=lo, reg_param=r, elastic_net_param=a)
            for i, (m, lo, r, a) in enumerate(pts)]


def _fit_family(train: DataFrame, loss: str, reg_param: float, en: float, iters: list[int]):
    """Fit one (loss, reg_param, elastic_net_param) for each max_iter.

    A fit that took no iterations (a direct normal-equation solve) does not
    depend on max_iter, and one that stopped before its limit (converged)
    is what every larger limit gives too, so both are shared; the solvers
    are deterministic on the same data.  An invalid combination is
    reported once as skipped for all its max_iter values.
    """
    out = {}
    for m in sorted(iters):
        try:
            fit = reg.fit_linear(train, F12, loss=loss, reg_param=reg_param, elastic_net_param=en, max_iter=m)
        except IllegalArgumentException as e:
            return {mi: ("skipped", str(e).splitlines()[0]) for mi in iters}
        out[m] = ("fitted", fit)
        if fit.iterations == 0:
            for mi in iters:
                out.setdefault(mi, ("fitted", fit))
            break
        if fit.iterations < m:
            for mi in iters:
                if mi > m:
                    out.setdefault(mi, ("fitted", fit))
            break
    return out


def grid_trials(split: DataFrame) -> list[dict]:
    """Every grid point with its status, fit and train/test RMSE.

    The split is cached for the duration of the grid: every fit and the
    final scoring pass read it.
    """
    split = split.persist()
    try:
        return _grid_trials(split)
    finally:
        split.unpersist()


def _grid_trials(split: DataFrame) -> list[dict]:
    train = _train(split)
    points = grid_points()
    families: dict[tuple, list[int]] = {}
    for p in points:
        families.setdefault((p["loss"], p["reg_param"], p["elastic_net_param"]), []).append(p["max_iter"])
    with ThreadPoolExecutor(max_workers=FIT_THREADS) as pool:
        futures = {k: pool.submit(_fit_family, train, *k, v) for k, v in families.items()}
        results = {k: f.result() for k, f in futures.items()}
    fits = []
    for p in points:
        status, fit = results[(p["loss"], p["reg_param"], p["elastic_net_param"])][p["max_iter"]]
        p["status"] = status
        p["fit"] = fit if status == "fitted" else None
        if p["fit"] is not None and all(p["fit"] is not f for f in fits):
            fits.append(p["fit"])
    aggs = []
    for i, fit in enumerate(fits):
        err = F.col("rating") - fit.prediction()
        aggs += [F.sqrt(F.avg(F.when(F.col("side") == "train", err * err))).alias(f"tr{i}"),
                 F.sqrt(F.avg(F.when(F.col("side") == "test", err * err))).alias(f"te{i}")]
    row = split.agg(*aggs).first() if aggs else None
    for p in points:
        if p["fit"] is None:
            p["train_rmse"] = p["test_rmse"] = None
        else:
            i = next(j for j, f in enumerate(fits) if f is p["fit"])
            p["train_rmse"], p["test_rmse"] = row[f"tr{i}"], row[f"te{i}"]
    return points


def _finite(x) -> bool:
    return x is not None and x == x and x not in (float("inf"), float("-inf"))


GRID_SCHEMA = ("trial int, max_iter int, loss string, reg_param double, elastic_net_param double, "
               "status string, train_rmse double, test_rmse double")


def trials_frame(spark: SparkSession, points: list[dict]) -> DataFrame:
    rows = [(p["trial"], p["max_iter"], p["loss"], p["reg_param"], p["elastic_net_param"], p["status"],
             p["train_rmse"], p["test_rmse"]) for p in points]
    return spark.createDataFrame(rows, GRID_SCHEMA)


def best_trial(trials: DataFrame) -> DataFrame:
    """The fitted trial with the lowest finite test RMSE; lowest trial number on ties."""
    ok = trials.where((F.col("status") == "fitted") & F.col("test_rmse").isNotNull()
                      & ~F.isnan("test_rmse") & (F.abs(F.col("test_rmse")) != F.lit(float("inf"))))
    return ok.orderBy("test_rmse", "trial").limit(1)


def tune_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """All 90 grid points with status, RMSEs and the winner marked ``best``."""
    trials = trials_frame(spark, grid_trials(split12(spark, data_dir)))
    trials = sinks.write_table(trials, session.new_output_path(spark, "cereal_grid"))
    winner = best_trial(trials).select("trial", F.lit(True).alias("best"))
    out = trials.join(F.broadcast(winner), "trial", "left")
    return out.select(*[c for c in trials.columns], F.coalesce(F.col("best"), F.lit(False)).alias("best"))


def select_best(spark: SparkSession, data_dir: str) -> DataFrame:
    trials = trials_frame(spark, grid_trials(split12(spark, data_dir)))
    return best_trial(trials).select("trial", "max_iter", "loss", "reg_param", "elastic_net_param", "test_rmse")


def refit_best_what_if(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the grid's winner on the train rows and score every scenario."""
    split = split12(spark, data_dir)
    points = grid_trials(split)
    ok = [p for p in points if p["status"] == "fitted" and _finite(p["test_rmse"])]
    scenarios = tables.read_table(spark, data_dir, "cereal_scenarios")
    if not ok:
        return scenarios.where(F.lit(False)).select("scenario_id", F.lit(None).cast("int").alias("trial"),
                                                    F.lit(None).cast("double").alias("prediction"))
    win = min(ok, key=lambda p: (p["test_rmse"], p["trial"]))
    fit = reg.fit_linear(_train(split), F12, loss=win["loss"], reg_param=win["reg_param"],
                         elastic_net_param=win["elastic_net_param"], max_iter=win["max_iter"])
    return scenarios.select("scenario_id", F.lit(win["trial"]).cast("int").alias("trial"),
                            fit.prediction().alias("prediction"))


# ------------------------------------------------------------- profiling

SUMMARY_COLUMNS = F12 + ["rating"]


def nutrition_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """count, mean, stddev, min, exact quartiles and max of every numeric column."""
    from brindle.operators.quantiles import summary_stats
    return summary_stats(tables.cereals(spark, data_dir), SUMMARY_COLUMNS, exact=True)


def nutrition_summary_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same summary with one-pass approximate quartiles."""
    from brindle.operators.quantiles import summary_stats
    return summary_stats(tables.cereals(spark, data_dir), SUMMARY_COLUMNS, exact=False)


def weighted_sides(spark: SparkSession, data_dir: str) -> DataFrame:
    """product_id and its 80/20 side for every cereal row."""
    return reg.with_split(tables.cereals(spark, data_dir).select("product_id"), "product_id")


# ------------------------------------------------------------------ SQL
# Reference SQL for DuckDB over views named after the tables.

_SIDE_SQL = "CASE WHEN ('0x' || substr(md5('42:' || product_id::VARCHAR), 1, 8))::BIGINT % 10000 < 8000 THEN 'train' ELSE 'test' END"

WEIGHTED_SIDES_SQL = f"SELECT product_id, {_SIDE_SQL} AS side FROM cereal_products"

ASSEMBLED_FEATURES_SQL = """
SELECT product_id, rating,
       [calories::DOUBLE, protein::DOUBLE, fat::DOUBLE, sodium::DOUBLE, fiber, carbo, sugars::DOUBLE,
        potass::DOUBLE, vitamins::DOUBLE, weight, cups] AS features
FROM cereal_products
WHERE calories IS NOT NULL AND protein IS NOT NULL AND fat IS NOT NULL AND sodium IS NOT NULL AND fiber IS NOT NULL
  AND carbo IS NOT NULL AND sugars IS NOT NULL AND potass IS NOT NULL AND vitamins IS NOT NULL
  AND weight IS NOT NULL AND cups IS NOT NULL
"""

_SUMMARY_LONG = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c}::DOUBLE AS v FROM cereal_products" for c in F12 + ["rating"])

NUTRITION_SUMMARY_SQL = f"""
WITH long AS ({_SUMMARY_LONG}),
simple AS (SELECT column_name, count(v)::BIGINT AS count, avg(v) AS mean, stddev_samp(v) AS stddev,
                  min(v) AS min, max(v) AS max FROM long GROUP BY column_name),
vc AS (SELECT column_name, v, count(*) AS c FROM long WHERE v IS NOT NULL GROUP BY 1, 2),
ranked AS (SELECT column_name, v, sum(c) OVER (PARTITION BY column_name ORDER BY v) AS cum,
                  sum(c) OVER (PARTITION BY column_name) AS n FROM vc),
q AS (SELECT column_name, min(CASE WHEN cum >= ceil(0.25 * n) THEN v END) AS p25,
             min(CASE WHEN cum >= ceil(0.5 * n) THEN v END) AS p50,
             min(CASE WHEN cum >= ceil(0.75 * n) THEN v END) AS p75 FROM ranked GROUP BY column_name)
SELECT s.column_name, s.count, s.mean, s.stddev, s.min, q.p25, q.p50, q.p75, s.max
FROM simple s LEFT JOIN q ON s.column_name = q.column_name
"""

ISOTONIC_STEPS_SQL = f"""
WITH t AS (SELECT calories, rating FROM cereal_products
           WHERE calories IS NOT NULL AND protein IS NOT NULL AND fat IS NOT NULL AND sodium IS NOT NULL
             AND fiber IS NOT NULL AND carbo IS NOT NULL AND sugars IS NOT NULL AND potass IS NOT NULL
             AND vitamins IS NOT NULL AND shelf IS NOT NULL AND weight IS NOT NULL AND cups IS NOT NULL
             AND rating IS NOT NULL AND {_SIDE_SQL} = 'train'),
x AS (SELECT calories, count(*) AS rows, sum(rating) AS s FROM t GROUP BY calories),
c AS (SELECT calories, rows, sum(s) OVER (ORDER BY calories) AS cs, sum(rows) OVER (ORDER BY calories) AS cn FROM x),
means AS (SELECT a.calories AS lo, b.calories AS hi,
                 (b.cs - a.cs + a_x.s) / (b.cn - a.cn + a_x.rows) AS m
          FROM c a JOIN x a_x ON a.calories = a_x.calories JOIN c b ON a.calories <= b.calories),
inner_min AS (SELECT x.calories, means.lo, min(means.m) AS mn FROM x JOIN means
              ON means.lo <= x.calories AND means.hi >= x.calories GROUP BY 1, 2)
SELECT calories::INTEGER AS calories, max(mn) AS fitted, (SELECT rows FROM x WHERE x.calories = im.calories)::BIGINT AS rows
FROM inner_min im GROUP BY calories
"""
