"""Care for the cereal catalogue: drifting batches, unknown nutrition facts, look-alikes."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brindle import session
from brindle.operators import aggregates
from brindle.sources import csv_text, sinks, tables
from brindle.sources.tables import CEREAL_FEATURES_11, CEREAL_FEATURES_12

# ------------------------------------------------------------------ drift

COMPARED = [*CEREAL_FEATURES_12, "rating"]
# Times sqrt((n + m) / (n m)): about one false alarm in a thousand.
DRIFT_LIMIT = 1.95


def value_counts(rows: DataFrame, columns: list[str], by: list[str]) -> DataFrame:
    """``column_name``, ``value`` (a double) and ``seen`` per distinct non-NULL value."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).try_cast("double").alias("value")) for c in columns])
    return (rows.select(*by, F.explode(pairs).alias("pair")).select(*by, "pair.*").where("value IS NOT NULL")
            .groupBy(*by, "column_name", "value").agg(F.count("*").alias("seen")))


def drifted_columns(batches: DataFrame, catalogue: DataFrame, columns: list[str], path: str) -> DataFrame:
    """How differently each batch's columns are spread from the catalogue's.

    ``batches`` has its batch in ``file_name``.  ``ks`` is the two-sample Kolmogorov-Smirnov
    distance, the largest difference of the two cumulative shares.  Between two of the
    batch's values only the catalogue's share grows, so the largest difference lies at one
    of the batch's values or just before it.  Returns ``file_name``, ``column_name``, ``n``
    (values in the batch), ``ks`` and ``drifted``, for the columns that have values on both
    sides.

    Only distinct values are sorted, over ranges rather than in one task per column."""
    ours = sinks.write_table(value_counts(batches, columns, ["file_name"]), os.path.join(path, "batch_values"))
    theirs = value_counts(catalogue, columns, []).withColumnRenamed("seen", "known")
    # The catalogue's running count, also at values that only batches have.
    places = ours.select("column_name", "value").distinct().join(theirs, ["column_name", "value"], "full")
    places = places.withColumn("known", F.coalesce("known", F.lit(0)))
    upto = aggregates.running_totals(places, ["column_name"], "value", "known", os.path.join(path, "catalogue_totals"))
    known = upto.select("column_name", "value", F.col("total").alias("at"), (F.col("total") - F.col("known")).alias("before"), F.col("sum").alias("m"))
    inside = aggregates.running_totals(ours, ["file_name", "column_name"], "value", "seen", os.path.join(path, "batch_totals"))
    here, there = F.col("total") / F.col("sum"), F.col("at") / F.col("m")
    here_before, there_before = (F.col("total") - F.col("seen")) / F.col("sum"), F.col("before") / F.col("m")
    found = inside.join(known.where("m > 0"), ["column_name", "value"]).groupBy("file_name", "column_name").agg(
        F.max("sum").alias("n"), F.max("m").alias("m"), F.max(F.greatest(F.abs(here - there), F.abs(here_before - there_before))).alias("ks"))
    limit = DRIFT_LIMIT * F.sqrt((F.col("n") + F.col("m")) / (F.col("n").cast("double") * F.col("m")))
    return found.select("file_name", "column_name", "n", "ks", (F.col("ks") > limit).alias("drifted"))


def batch_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare every CSV batch with the catalogue before the rating model is trained again.

    Rows of batches without a drifted column are written as the training table; the
    names of the others are written with their drifted columns.  Columns without values
    on either side have no distance and don't count as drifted."""
    path = session.new_output_path(spark, "batch_drift")
    lines = tables.read_table(spark, data_dir, "cereal_csv_lines")
    rows = sinks.write_table(csv_text.scan_inferred(lines, keep=("file_name",)), os.path.join(path, "rows"))
    catalogue = tables.cereals(spark, data_dir).select("product_id", *COMPARED).dropDuplicates(["product_id"])
    drift = drifted_columns(rows, catalogue, COMPARED, path)
    counts = F.array(*[F.struct(F.lit(c).alias("column_name"), F.count(F.col(c).try_cast("double")).alias("n")) for c in COMPARED])
    named = lines.select("file_name").distinct().join(
        rows.groupBy("file_name").agg(counts.alias("counts")), "file_name", "left")
    none = F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(0).cast("long").alias("n")) for c in COMPARED])
    every = named.select("file_name", F.explode(F.coalesce("counts", none)).alias("c")).select("file_name", "c.*")
    result = sinks.write_table(every.join(drift.drop("n"), ["file_name", "column_name"], "left"), os.path.join(path, "drift"))
    held = sinks.write_table(
        result.where("drifted").groupBy("file_name").agg(F.array_sort(F.collect_list("column_name")).alias("drifted_columns")),
        os.path.join(path, "held_back"))
    sinks.write_table(rows.join(held, "file_name", "left_anti"), os.path.join(path, "training"))
    return result


BATCH_DRIFT_SQL = f"""
WITH head AS (SELECT file_name, string_split(rtrim(line, chr(13)), ',') AS names FROM cereal_csv_lines WHERE line_no = 1),
r AS (SELECT l.file_name, string_split(regexp_replace(rtrim(line, chr(13)), '"[^"]*"', 'x', 'g'), ',') AS f, names
      FROM cereal_csv_lines l JOIN head USING (file_name) WHERE line_no > 1),
cols AS (SELECT unnest({COMPARED}) AS column_name),
b AS (SELECT file_name, column_name, TRY_CAST(f[list_position(names, column_name)] AS DOUBLE) AS x FROM r CROSS JOIN cols),
p AS (SELECT DISTINCT ON (product_id) * FROM cereal_products),
c AS (SELECT u.c AS column_name, u.x AS x FROM (SELECT unnest([{", ".join(f"{{'c': '{c}', 'x': {c}::DOUBLE}}" for c in COMPARED)}]) AS u FROM p)
      WHERE u.x IS NOT NULL),
sizes AS (SELECT column_name, count(*) AS m FROM c GROUP BY 1),
n AS (SELECT file_name, column_name, count(x) AS n FROM b GROUP BY ALL),
points AS (SELECT column_name, x FROM b WHERE x IS NOT NULL UNION SELECT column_name, x FROM c),
steps AS (SELECT n.file_name, p.column_name, p.x,
                 sum(coalesce(bx.k, 0)) OVER w / n.n::DOUBLE AS fb, sum(coalesce(cx.k, 0)) OVER w / m::DOUBLE AS fc
          FROM n JOIN points p USING (column_name) JOIN sizes USING (column_name)
          LEFT JOIN (SELECT file_name, column_name, x, count(*) AS k FROM b GROUP BY ALL) bx
            ON bx.file_name = n.file_name AND bx.column_name = p.column_name AND bx.x = p.x
          LEFT JOIN (SELECT column_name, x, count(*) AS k FROM c GROUP BY ALL) cx ON cx.column_name = p.column_name AND cx.x = p.x
          WHERE n.n > 0 WINDOW w AS (PARTITION BY n.file_name, p.column_name ORDER BY p.x)),
ks AS (SELECT file_name, column_name, max(abs(fb - fc)) AS ks FROM steps GROUP BY ALL)
SELECT file_name, column_name, n, ks, ks > 1.95 * sqrt((n + m) / (n * m)::DOUBLE) AS drifted
FROM n LEFT JOIN ks USING (file_name, column_name) LEFT JOIN sizes USING (column_name)
"""

# ------------------------------------------------- unknown nutrition facts

ESTIMATED = ["fiber", "carbo", "sugars", "potass"]
ALWAYS_KNOWN = ["calories", "protein", "fat", "sodium", "vitamins", "weight", "cups"]


def fact_weights(products: DataFrame, facts: list[str], inputs: list[str]) -> dict[str, np.ndarray]:
    """Least squares of each fact on ``inputs``: the intercept and a weight per input.

    Every fact is fitted on the products that have it; ones that none has are left out.
    The table is read for sums of products only, taken around the means so that they lose no digits."""
    means = products.agg(*[F.coalesce(F.avg(c), F.lit(0.0)) for c in inputs]).first()
    columns = [F.lit(1.0), *[F.col(c) - F.lit(float(m)) for c, m in zip(inputs, means)], F.col("fact")]
    pairs = [(i, j) for i in range(len(columns)) for j in range(i, len(columns))]
    long = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("fact")) for c in facts]))
    known = products.select(*inputs, long.alias("f")).select(*inputs, "f.*").dropna()
    sums = known.groupBy("column_name").agg(F.array(*[F.sum(columns[i] * columns[j]) for i, j in pairs]).alias("sums"))
    found = {}
    for row in sums.collect():
        moments = np.zeros((len(columns), len(columns)))
        for (i, j), value in zip(pairs, row["sums"]):
            moments[i, j] = moments[j, i] = value
        # Inputs in units of their own size, so that none is taken for a multiple of others.
        scale = np.sqrt(np.diag(moments)[:-1])
        scale[scale == 0] = 1
        weights = np.linalg.lstsq(moments[:-1, :-1] / np.outer(scale, scale), moments[:-1, -1] / scale, rcond=1e-12)[0] / scale
        weights[0] -= weights[1:] @ np.array(means, float)
        found[row["column_name"]] = weights
    return found


def fill_nutrition(catalogue: DataFrame, path: str) -> DataFrame:
    """Estimate unknown facts (NULL or -1) from those that every product has.

    Returns ``product_id``, ``column_name`` and ``value`` per unknown fact: at least 0, and
    NULL if the fact is known for no product or one of the product's inputs is NULL.  The
    completed catalogue, each product once, is written below ``path``."""
    products = sinks.write_table(catalogue.dropDuplicates(["product_id"]), os.path.join(path, "products"))
    known = {c: F.when(F.col(c) != -1, F.col(c).cast("double")) for c in ESTIMATED}
    weights = fact_weights(products.select(*ALWAYS_KNOWN, *[x.alias(c) for c, x in known.items()]), ESTIMATED, ALWAYS_KNOWN)
    estimates = {}
    for fact in ESTIMATED:
        value = F.lit(None).cast("double")
        if fact in weights:
            value = F.lit(float(weights[fact][0]))
            for c, w in zip(ALWAYS_KNOWN, weights[fact][1:]):
                value = value + F.lit(float(w)) * F.col(c)
            value = F.when(value < 0, 0.0).otherwise(value)
        estimates[fact] = value
    whole = products.withColumns({c: F.coalesce(known[c], estimates[c]) for c in ESTIMATED})
    sinks.write_table(whole.select(*catalogue.columns), os.path.join(path, "catalogue"))
    missing = F.array(*[F.struct(F.lit(c).alias("column_name"), estimates[c].alias("value"), known[c].isNull().alias("unknown")) for c in ESTIMATED])
    return products.select("product_id", F.explode(missing).alias("e")).where("e.unknown").select("product_id", "e.column_name", "e.value")


def filled_nutrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimates of the nutrition facts that the catalogue doesn't know."""
    return fill_nutrition(tables.cereals(spark, data_dir), session.new_output_path(spark, "filled_nutrition"))


# ------------------------------------------------------------- look-alikes

# Scenarios that are compared in one pass over the catalogue, and how many at a time.
SCENARIOS_PER_PASS = 20_000
_AT_ONCE = 2000
# Products that a task holds at once, and how many are compared without dividing them further.
_HELD = 1 << 19
_TOGETHER = 256


class _Nearest:
    """Each scenario's ``k`` nearest products so far, nearest first.

    Products are halved again and again along their widest feature.  Each part is compared
    only with the scenarios that may have one of their nearest products within its bounds."""

    def __init__(self, scenarios: np.ndarray, scale: np.ndarray, k: int):
        self.used = np.flatnonzero(scale)
        self.scenarios, self.scale, self.k = scenarios[:, self.used], scale[self.used], k
        self.distances = np.full((len(scenarios), k), np.inf)
        self.ids = np.full((len(scenarios), k), np.iinfo(np.int64).max)
        # No product with a larger squared distance is among the nearest.
        self.limits = np.full(len(scenarios), np.inf)

    def add(self, ids: np.ndarray, facts: np.ndarray) -> None:
        facts = facts[:, self.used]
        everyone = np.arange(len(self.scenarios))
        if np.isinf(self.limits).any():
            some = facts[::-(-len(facts) // (16 * _TOGETHER))]
            for start in range(0, len(everyone), _AT_ONCE):
                self._limit(everyone[start:start + _AT_ONCE], some)
        self._search(everyone, ids, facts)

    def _squares(self, who: np.ndarray, facts: np.ndarray, less: np.ndarray | float = 0.0) -> tuple[np.ndarray, np.ndarray]:
        """Squared distances, ``less`` a number per scenario, and how far off they may be.

        One matrix product gives them all: a^2 - 2ab + b^2."""
        middle = facts[0]
        a, b = (self.scenarios[who] - middle) / self.scale, (facts - middle) / self.scale
        aa, bb = np.einsum("ij,ij->i", a, a), np.einsum("ij,ij->i", b, b)
        left, right = np.column_stack([a, aa - less, np.ones(len(a))]), np.column_stack([-2 * b, np.ones(len(b)), bb])
        return left @ right.T, 1e-12 * (aa + bb.max())

    def _limit(self, who: np.ndarray, facts: np.ndarray) -> None:
        if len(facts) >= self.k:
            squares, error = self._squares(who, facts)
            found = np.partition(squares, self.k - 1, axis=1)[:, self.k - 1] + error
            self.limits[who] = np.fmin(self.limits[who], found)

    def _search(self, who: np.ndarray, ids: np.ndarray, facts: np.ndarray) -> None:
        low, high = facts.min(axis=0), facts.max(axis=0)
        points = self.scenarios[who]
        gaps = (points - np.clip(points, low, high)) / self.scale
        who = who[np.einsum("ij,ij->i", gaps, gaps) * (1 - 1e-12) <= self.limits[who]]
        if not len(who):
            return
        if (low == high).all():  # equally near to every scenario
            first = np.argsort(ids)[:self.k]
            ids, facts = ids[first], facts[first]
        if len(ids) <= _TOGETHER:
            for start in range(0, len(who), _AT_ONCE):
                self._compare(who[start:start + _AT_ONCE], ids, facts)
            return
        half = len(ids) // 2
        order = np.argpartition(facts[:, np.argmax((high - low) / self.scale)], half)
        for part in (order[:half], order[half:]):
            self._search(who, ids[part], facts[part])

    def _compare(self, who: np.ndarray, ids: np.ndarray, facts: np.ndarray) -> None:
        limits = self.limits[who]
        over, error = self._squares(who, facts, np.where(np.isinf(limits), 0.0, limits))
        row, place = np.divmod(np.flatnonzero(over <= np.where(np.isinf(limits), np.inf, error)[:, None]), len(ids))
        exact = np.zeros(len(row))
        for f, scale in enumerate(self.scale):
            exact += ((self.scenarios[who[row], f] - facts[place, f]) / scale) ** 2
        touched, row = np.unique(row, return_inverse=True)
        touched = who[touched]
        # The nearest so far and the new ones, by scenario, distance and id.
        rows = np.concatenate([np.repeat(np.arange(len(touched)), self.k), row])
        distances = np.concatenate([self.distances[touched].ravel(), np.sqrt(exact)])
        products = np.concatenate([self.ids[touched].ravel(), ids[place]])
        order = np.lexsort((products, distances, rows))
        starts = np.searchsorted(rows[order], np.arange(len(touched)))
        best = order[starts[:, None] + np.arange(self.k)]
        self.distances[touched], self.ids[touched] = distances[best], products[best]
        self.limits[touched] = np.fmin(self.limits[touched], self.distances[touched, -1] ** 2 * (1 + 1e-12))


def _nearest_of_task(scenarios: np.ndarray, scale: np.ndarray, k: int):
    """Each scenario's ``k`` nearest products among those of a task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nearest = _Nearest(scenarios, scale, k)
        held, rows = [], 0

        def search() -> None:
            table = pa.Table.from_batches(held)
            nearest.add(table.column(0).to_numpy(), np.column_stack([c.to_numpy() for c in table.columns[1:]]))

        for batch in batches:
            held.append(batch)
            rows += batch.num_rows
            if rows >= _HELD:
                search()
                held, rows = [], 0
        if rows:
            search()
        row, place = np.nonzero(np.isfinite(nearest.distances))
        yield pa.RecordBatch.from_arrays(
            [pa.array(row.astype(np.int32)), pa.array(nearest.ids[row, place]), pa.array(nearest.distances[row, place])],
            ["scenario", "product_id", "distance"])
    return run


def closest_products(scenarios: DataFrame, catalogue: DataFrame, features: list[str], k: int = 5) -> DataFrame:
    """The ``k`` products nearest to each scenario, by features in units of their spread.

    Products with an unknown feature (NULL or -1) or without a rating take no part, nor do
    scenarios with a NULL feature.  A feature that all products share is left out.  Of equally
    near products the smaller id comes first.  The catalogue is read once for every
    ``SCENARIOS_PER_PASS`` scenarios, and each task passes on ``k`` products per scenario."""
    spark = catalogue.sparkSession
    complete = " AND ".join(f"{c} IS NOT NULL AND {c} != -1" for c in features)
    products = catalogue.dropDuplicates(["product_id"]).where(f"rating IS NOT NULL AND {complete}")
    products = sinks.write_table(products.select("product_id", "name", "rating", *features), session.new_output_path(spark, "comparable_products"))
    spread = products.agg(*[F.coalesce(F.stddev_pop(c), F.lit(0.0)) for c in features]).first()
    scale = np.array(spread, float)
    wanted = scenarios.select("scenario_id", *[F.col(c).cast("double") for c in features]).dropna()
    passes = -(-wanted.count() // SCENARIOS_PER_PASS)
    facts = products.select("product_id", *[F.col(c).cast("double") for c in features])
    found = spark.createDataFrame([], "scenario_id long, product_id long, distance double")
    for number in range(passes):
        rows = wanted.where(F.pmod(F.xxhash64("scenario_id"), F.lit(passes)) == number).orderBy("scenario_id").collect()
        if not rows:
            continue
        values = np.array([row[1:] for row in rows], float)
        ids = F.broadcast(spark.createDataFrame([(i, row[0]) for i, row in enumerate(rows)], "scenario int, scenario_id long"))
        near = facts.mapInArrow(_nearest_of_task(values, scale, k), "scenario int, product_id long, distance double")
        found = found.union(near.join(ids, "scenario").select("scenario_id", "product_id", "distance"))
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("scenario_id").orderBy("distance", "product_id")))
    nearest = ranked.where(F.col("rank") <= k)
    return nearest.join(products.select("product_id", "name", "rating"), "product_id").select(
        "scenario_id", "rank", "product_id", "name", "rating", "distance")


def closest_cereals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five real cereals most like each hypothetical one, with their ratings."""
    return closest_products(tables.read_table(spark, data_dir, "cereal_scenarios"), tables.cereals(spark, data_dir), CEREAL_FEATURES_11)


CLOSEST_CEREALS_SQL = f"""
WITH p AS (SELECT DISTINCT ON (product_id) * FROM cereal_products),
c AS (SELECT * FROM p WHERE rating IS NOT NULL AND {" AND ".join(f"{c} IS NOT NULL AND {c} != -1" for c in CEREAL_FEATURES_11)}),
s AS (SELECT {", ".join(f"nullif(stddev_pop({c}), 0) AS s_{c}" for c in CEREAL_FEATURES_11)} FROM c),
d AS (SELECT q.scenario_id, c.product_id, c.name, c.rating,
             sqrt({" + ".join(f"coalesce(power((q.{c} - c.{c}) / s_{c}, 2), 0)" for c in CEREAL_FEATURES_11)}) AS distance
      FROM cereal_scenarios q CROSS JOIN c CROSS JOIN s)
SELECT scenario_id, row_number() OVER (PARTITION BY scenario_id ORDER BY distance, product_id)::INT AS rank, product_id, name, rating, distance
FROM d QUALIFY rank <= 5
"""
