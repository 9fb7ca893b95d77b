"""Exact and approximate quantiles and column summaries.

Exact quantiles here follow the "smallest value v with at least a
fraction p of the values at or below v" rule (``percentile_disc``).  They
are computed without sorting a whole column in one task:

1. count rows per distinct (group, value) - a partial aggregation, so a
   value held by a third of all rows is one row after the map side; this
   table is persisted for the next two steps;
2. cut each group's distinct values into ``buckets`` ranges with an
   approximate quantile sketch over the distinct values, and total the
   counts per range (groups x buckets numbers reach the driver);
3. rank values only inside the ranges that hold a wanted rank; each such
   range holds about 1/buckets of the group's distinct values.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Target number of distinct values ranked by one task in the last step.
VALUES_PER_BUCKET = 1_000_000
MIN_BUCKETS = 8
MAX_BUCKETS = 4096


def exact_quantiles(values: DataFrame, group_col: str, value_col: str, probs: list[float], *,
                    weight_col: str | None = None, buckets: int | None = None) -> DataFrame:
    """Exact ``percentile_disc`` quantiles of ``value_col`` per ``group_col``.

    ``values`` holds one row per observation (or, with ``weight_col``, a
    positive integer weight per row).  NULL values are ignored.  The number
    of groups must be small: groups x buckets cut points and range totals
    are brought to the driver.  Output: group_col, p, q (q has the value
    column's type); groups without values give no rows.
    """
    spark = values.sparkSession
    value_type = values.schema[value_col].dataType
    group_type = values.schema[group_col].dataType
    v = values.where(F.col(value_col).isNotNull())
    w = F.col(weight_col).cast("bigint") if weight_col else F.lit(1).cast("bigint")
    vc = v.groupBy(group_col, value_col).agg(F.sum(w).alias("_c")).persist()
    try:
        def sketch(b: int):
            fractions = [(i + 1) / b for i in range(b - 1)]
            return vc.groupBy(group_col).agg(
                F.percentile_approx(F.col(value_col), fractions, 10 * b).alias("_cuts"),
                F.sum("_c").alias("_n"), F.count(F.lit(1)).alias("_d")).collect()

        meta = sketch(buckets or MIN_BUCKETS)
        if buckets is None and meta:
            # Redo the sketch with more ranges only when a group has more
            # distinct values than MIN_BUCKETS ranges of VALUES_PER_BUCKET.
            widest = max(r["_d"] for r in meta)
            needed = min(MAX_BUCKETS, max(MIN_BUCKETS, math.ceil(widest / VALUES_PER_BUCKET)))
            if needed > MIN_BUCKETS:
                meta = sketch(needed)
        if not meta:
            return spark.createDataFrame([], T.StructType([
                T.StructField(group_col, group_type), T.StructField("p", T.DoubleType()),
                T.StructField("q", value_type)]))
        cut_rows = [(r[group_col], sorted(set(r["_cuts"]))) for r in meta]
        cut_schema = T.StructType([T.StructField(group_col, group_type),
                                   T.StructField("_cuts", T.ArrayType(value_type))])
        cuts = spark.createDataFrame(cut_rows, cut_schema)
        vcb = (vc.join(F.broadcast(cuts), group_col)
               .withColumn("_b", F.size(F.filter("_cuts", lambda x: x < F.col(value_col))))
               .drop("_cuts"))
        totals = vcb.groupBy(group_col, "_b").agg(F.sum("_c").alias("_bc")).collect()
        per_group: dict = {}
        for r in totals:
            per_group.setdefault(r[group_col], []).append((r["_b"], r["_bc"]))
        n_of = {r[group_col]: r["_n"] for r in meta}
        targets = []
        for g, parts in per_group.items():
            parts.sort()
            n = n_of[g]
            for p in probs:
                rank = max(1, math.ceil(p * n))
                before = 0
                for b, bc in parts:
                    if before < rank <= before + bc:
                        targets.append((g, b, before, float(p), rank))
                        break
                    before += bc
        tschema = T.StructType([T.StructField(group_col, group_type), T.StructField("_b", T.IntegerType()),
                                T.StructField("_before", T.LongType()), T.StructField("p", T.DoubleType()),
                                T.StructField("_r", T.LongType())])
        tdf = spark.createDataFrame(targets, tschema)
        inside = vcb.join(F.broadcast(tdf.select(group_col, "_b").distinct()), [group_col, "_b"], "left_semi")
        wv = Window.partitionBy(group_col, "_b").orderBy(value_col).rowsBetween(Window.unboundedPreceding, 0)
        inside = inside.withColumn("_cum", F.sum("_c").over(wv))
        hit = inside.join(F.broadcast(tdf), [group_col, "_b"])
        hit = hit.where((F.col("_before") + F.col("_cum") >= F.col("_r"))
                        & (F.col("_before") + F.col("_cum") - F.col("_c") < F.col("_r")))
        rows = hit.select(group_col, "p", F.col(value_col).alias("q")).collect()
        schema = T.StructType([T.StructField(group_col, group_type), T.StructField("p", T.DoubleType()),
                               T.StructField("q", value_type)])
        return spark.createDataFrame([tuple(r) for r in rows], schema)
    finally:
        vc.unpersist()


def weighted_quantiles_small(counts: DataFrame, value_col: str, count_col: str,
                             probs: list[float]) -> DataFrame:
    """Exact ``percentile_disc`` quantiles from a table of (value, count).

    For tables whose number of distinct values is small by construction,
    e.g. group sizes: sizes n with sum(n) <= rows take at most sqrt(2 rows)
    distinct values.  One window ranks the distinct values; output is one
    row with a column ``q<i>`` per probability.
    """
    w_all = Window.partitionBy().orderBy(value_col).rowsBetween(Window.unboundedPreceding, 0)
    w_tot = Window.partitionBy().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ranked = (counts.withColumn("_cum", F.sum(count_col).over(w_all))
              .withColumn("_n", F.sum(count_col).over(w_tot)))
    aggs = []
    for i, p in enumerate(probs):
        rank = F.greatest(F.ceil(F.lit(float(p)) * F.col("_n")), F.lit(1))
        aggs.append(F.min(F.when(F.col("_cum") >= rank, F.col(value_col))).alias(f"q{i}"))
    return ranked.agg(*aggs)


def _long(df: DataFrame, columns: list[str]) -> DataFrame:
    pairs = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in columns]
    return df.select(F.explode(F.array(*pairs)).alias("_kv")).select("_kv.column_name", "_kv.value")


def _simple_stats(df: DataFrame, columns: list[str]) -> DataFrame:
    """count, mean, sample stddev, min and max of each column, from one wide
    aggregation, turned into one row per column."""
    aggs = []
    for i, c in enumerate(columns):
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"n{i}"), F.avg(x).alias(f"a{i}"), F.stddev_samp(x).alias(f"s{i}"),
                 F.min(x).alias(f"lo{i}"), F.max(x).alias(f"hi{i}")]
    wide = df.agg(*aggs)
    rows = [F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").cast("bigint").alias("count"),
                     F.col(f"a{i}").alias("mean"), F.col(f"s{i}").alias("stddev"),
                     F.col(f"lo{i}").alias("min"), F.col(f"hi{i}").alias("max"))
            for i, c in enumerate(columns)]
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


QUARTILES = (0.25, 0.5, 0.75)


def summary_stats(df: DataFrame, columns: list[str], *, exact: bool = True,
                  accuracy: int = 10000) -> DataFrame:
    """Per column: count, mean, sample stddev, min, p25, p50, p75, max, as numbers.

    ``exact=True`` gives ``percentile_disc`` quartiles through
    :func:`exact_quantiles`; ``exact=False`` uses one-pass
    ``percentile_approx`` sketches whose rank error is at most
    ``1 / accuracy`` of the column's count.
    """
    simple = _simple_stats(df, columns)
    if exact:
        q = exact_quantiles(_long(df, columns), "column_name", "value", list(QUARTILES))
        q = (q.groupBy("column_name")
             .agg(*[F.max(F.when(F.col("p") == F.lit(p), F.col("q"))).alias(f"p{int(p * 100)}")
                    for p in QUARTILES]))
    else:
        aggs = [F.percentile_approx(F.col(c).cast("double"), list(QUARTILES), accuracy).alias(f"q{i}")
                for i, c in enumerate(columns)]
        wide = df.agg(*aggs)
        rows = [F.struct(F.lit(c).alias("column_name"), F.col(f"q{i}")[0].alias("p25"),
                         F.col(f"q{i}")[1].alias("p50"), F.col(f"q{i}")[2].alias("p75"))
                for i, c in enumerate(columns)]
        q = wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")
    out = simple.join(q, "column_name", "left")
    return out.select("column_name", "count", "mean", "stddev", "min", "p25", "p50", "p75", "max")
