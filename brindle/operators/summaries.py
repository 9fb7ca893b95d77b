"""Small stored summaries of snapshots that merge into any period.

A summary has exact row counts, HyperLogLog sketches for distinct values and a KLL
sketch for quantiles.  Its size depends on the sketches' precision only, not on the
number of rows, and merged summaries are as precise as one over all the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# 2^14 registers: distinct counts are about 0.8 % off.
LOG_REGISTERS = 14
# Ranks are about 0.3 % off.
QUANTILE_SIZE = 1000


def summarise(rows: DataFrame, period: str, group: str, distinct: list[str]) -> DataFrame:
    """One summary per value of ``period``, over distinct rows.

    ``sizes`` describes, for each row with a ``group``, how many rows of its period
    have that group.  Groups are counted first, so a large one is no burden to any
    task.  NULLs are no distinct value."""
    sketches = [F.hll_sketch_agg(F.col(c), F.lit(LOG_REGISTERS)).alias(f"{c}_sketch") for c in distinct]
    counted = rows.groupBy(period).agg(F.count("*").alias("rows"), *sketches)
    # A group of n rows adds n times the value n; rows are spread over tasks in any order.
    per_row = (rows.where(F.col(group).isNotNull()).groupBy(period, group).agg(F.count("*").alias("n"))
               .groupBy(period, "n").agg(F.sum("n").alias("times"))
               .select(period, "n", F.explode(_chunks(F.col("times"))).alias("chunk"))
               .select(period, "n", F.explode(F.sequence(F.lit(1).cast("long"), F.col("chunk")))))
    sizes = per_row.groupBy(period).agg(F.kll_sketch_agg_bigint(F.col("n"), F.lit(QUANTILE_SIZE)).alias("sizes"))
    return counted.join(sizes, period, "left")


def _chunks(times: Column, size: int = 1 << 16) -> Column:
    """``times`` as a sum of numbers up to ``size``, so that no array gets long."""
    whole = F.array_repeat(F.lit(size).cast("long"), (times / size).cast("int"))
    return F.filter(F.concat(whole, F.array(times % size)), lambda n: n > 0)


def add_snapshots(rows: DataFrame, path: str, period: str, group: str, distinct: list[str]) -> None:
    """Summarise the snapshots in ``rows`` and add them to the table at ``path``.

    A snapshot that is there already is replaced; the others are neither read nor
    changed."""
    made = summarise(rows, period, group, distinct).withColumn("of", F.col(period))
    made.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("of").parquet(path)


def merged_periods(summaries: DataFrame, period: str, distinct: list[str], fractions: list[float]) -> DataFrame:
    """Profile every span of snapshots from the stored summaries alone.

    Returns ``from_<period>``, ``to_<period>``, ``rows``, the number of distinct values per
    column and ``quantiles``, an array in the order of ``fractions`` (NULL without rows that
    have a group)."""
    known = [row[0] for row in summaries.select(period).collect()]  # one per snapshot
    dates = F.array(*map(F.lit, known)) if known else F.array().cast(f"array<{summaries.schema[period].dataType.simpleString()}>")
    spans = (summaries.withColumn("first", F.explode(F.filter(dates, lambda d: d <= F.col(period))))
             .withColumn("last", F.explode(F.filter(dates, lambda d: d >= F.col(period)))))
    merged = spans.groupBy("first", "last").agg(
        F.sum("rows").alias("rows"), *[F.hll_union_agg(f"{c}_sketch").alias(c) for c in distinct],
        F.kll_merge_agg_bigint("sizes").alias("sizes"), F.count("sizes").alias("sized"))
    quantiles = F.when(F.col("sized") > 0, F.array(*[F.kll_sketch_get_quantile_bigint("sizes", F.lit(q)) for q in fractions]))
    return merged.select(F.col("first").alias(f"from_{period}"), F.col("last").alias(f"to_{period}"), "rows",
                         *[F.hll_sketch_estimate(c).alias(c) for c in distinct], quantiles.alias("quantiles"))
