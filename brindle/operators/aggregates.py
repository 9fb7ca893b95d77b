"""Counting operators: rows per key, group sizes attached to rows, shares.

All of them aggregate with Spark's partial + final hash aggregation, so a
key that holds a large share of the rows is reduced inside each map task
before anything is shuffled.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brindle.sources.sinks import write_table

from brindle.functions.predicates import sole_value

# A key is "hot" when it holds at least max(MIN_HOT_ROWS, rows / MAX_HOT_KEYS)
# rows; at most MAX_HOT_KEYS keys can pass that bar, which bounds the
# broadcast table of hot keys whatever the data size.
MAX_HOT_KEYS = 1000
MIN_HOT_ROWS = 10000
HOT_SALTS = 512


def group_count(df: DataFrame, key: str, out_col: str = "rows") -> DataFrame:
    """Rows per distinct key value; NULL is a group of its own."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(out_col))


def attach_group_count(df: DataFrame, key: str, out_col: str, *,
                       max_hot_keys: int = MAX_HOT_KEYS,
                       min_hot_rows: int = MIN_HOT_ROWS,
                       salts: int = HOT_SALTS, n_rows: int | None = None) -> DataFrame:
    """Add to each row with a non-NULL ``key`` the number of rows sharing it.

    Rows with a NULL key are dropped (an inner join never matches NULL).
    Skew: per-key counts come from a partially aggregated group-by.  Keys
    holding at least ``max(min_hot_rows, rows / max_hot_keys)`` rows are
    attached through a broadcast of at most ``max_hot_keys`` counts; their
    rows are then spread over ``salts`` shuffle partitions so that a key
    holding a third of all rows does not land in one task.  All other rows
    meet their count in an ordinary shuffle (or AQE broadcast) join.
    ``n_rows``, the number of rows with a non-NULL key, is counted when not given.
    """
    kept = df.where(F.col(key).isNotNull())
    counts = kept.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    if n_rows is None:
        n_rows = kept.select(key).count()
    threshold = max(int(min_hot_rows), int(math.ceil(n_rows / max(1, max_hot_keys))))
    hot = counts.where(F.col("_n") >= threshold).select(key, F.col("_n").alias("_hot_n"))
    # One struct join key (key, salt): the shuffle must hash both parts, so
    # the salted rows of a hot key spread over many partitions.
    cold = counts.where(F.col("_n") < threshold).select(
        F.struct(F.col(key).alias("k"), F.lit(0).cast("long").alias("s")).alias("_jk"),
        F.col("_n").alias("_cold_n"))
    tagged = kept.join(F.broadcast(hot), key, "left")
    spread = F.pmod(F.xxhash64(F.spark_partition_id(), *[F.col(c) for c in df.columns]), F.lit(salts)) + 1
    salt = F.when(F.col("_hot_n").isNull(), F.lit(0)).otherwise(spread).cast("long")
    salted = tagged.withColumn("_jk", F.struct(F.col(key).alias("k"), salt.alias("s")))
    joined = salted.join(cold, "_jk", "left")
    out = joined.withColumn(out_col, F.coalesce(F.col("_hot_n"), F.col("_cold_n")).cast("bigint"))
    return out.select(*df.columns, out_col)


def group_size_histogram(df: DataFrame, key: str) -> DataFrame:
    """How many keys have exactly n rows, for every n that occurs.

    NULL keys are left out.  Output: n, owners (keys with n rows), rows = n * owners.
    """
    sizes = group_count(df.where(F.col(key).isNotNull()), key, "n")
    return (sizes.groupBy("n").agg(F.count(F.lit(1)).alias("owners"))
            .select(F.col("n").cast("bigint"), F.col("owners").cast("bigint"),
                    (F.col("n") * F.col("owners")).cast("bigint").alias("rows")))


def percent(part: Column, whole: Column) -> Column:
    """100 * part / whole, NULL when whole is 0 or NULL."""
    return F.try_divide(part.cast("double") * F.lit(100.0), whole.cast("double"))


def share_of_total(df: DataFrame, values: list[str], matched: Column) -> DataFrame:
    """Pure-value rows among the rows where ``matched`` holds, per value,
    with their share of all rows of ``df``.

    The denominator counts every row of ``df`` (before ``matched`` drops
    any), the numerators only matched rows; one aggregation computes all.
    Output: value, matches, total, pct (NULL when total is 0).
    """
    counts = df.agg(F.count(F.lit(1)).cast("bigint").alias("total"),
                    *[F.count_if(matched & sole_value(v)).cast("bigint").alias(f"_m{i}") for i, v in enumerate(values)])
    rows = [F.struct(F.lit(v).alias("value"), F.col(f"_m{i}").alias("matches")) for i, v in enumerate(values)]
    return (counts.select(F.explode(F.array(*rows)).alias("r"), "total")
            .select("r.value", "r.matches", "total")
            .withColumn("pct", percent(F.col("matches"), F.col("total"))))


def breed_shares(df: DataFrame) -> DataFrame:
    """Pure-row count and share of all rows for every value in either slot.

    A row is pure ``v`` when v sits in one slot, that slot's mark is NULL
    and the other slot is NULL; such a row is pure for exactly one value,
    so the pure counts come from one group-by over the pure rows' value.
    Every value that occurs in a slot gets a row, also with zero pure rows.
    """
    b1, m1, b2, m2 = "breed1", "breed1_mixed", "breed2", "breed2_mixed"
    pure_value = (F.when(F.col(b1).isNotNull() & F.col(m1).isNull() & F.col(b2).isNull(), F.col(b1))
                  .when(F.col(b2).isNotNull() & F.col(m2).isNull() & F.col(b1).isNull(), F.col(b2)))
    total = df.count()
    pure = (df.select(pure_value.alias("breed")).where(F.col("breed").isNotNull())
            .groupBy("breed").agg(F.count(F.lit(1)).alias("pure_rows")))
    values = (df.select(F.explode(F.array(F.col(b1), F.col(b2))).alias("breed"))
              .where(F.col("breed").isNotNull()).distinct())
    # Both sides are one row per distinct breed value; the total is a scalar.
    out = values.join(pure, "breed", "left")
    return out.select(
        "breed",
        F.coalesce(F.col("pure_rows"), F.lit(0)).cast("bigint").alias("pure_rows"),
        F.lit(total).cast("bigint").alias("total"),
    ).withColumn("pct", percent(F.col("pure_rows"), F.col("total")))


def running_totals(df: DataFrame, by: list[str], order: str, amount: str, path: str) -> DataFrame:
    """Add ``total``, the sum of ``amount`` up to each row in its group, and ``sum``, that of the whole group.

    ``order`` tells a group's rows apart.  Rows are sorted over ranges and written to
    ``path``, so a large group is summed by many tasks; each range adds what the ones
    before it hold."""
    ranged = df.repartitionByRange(*by, order).withColumn("range", F.spark_partition_id())
    ranged = write_table(ranged, path)
    parts = ranged.groupBy("range", *by).agg(F.sum(amount).alias("part"))
    group = Window.partitionBy(*by)
    before = F.sum("part").over(group.orderBy("range")) - F.col("part")
    starts = parts.select("range", *by, before.alias("before"), F.sum("part").over(group).alias("sum"))
    inside = F.sum(amount).over(Window.partitionBy("range", *by).orderBy(order))
    return ranged.withColumn("inside", inside).join(starts, ["range", *by]).select(
        *df.columns, (F.col("inside") + F.col("before")).alias("total"), "sum")
