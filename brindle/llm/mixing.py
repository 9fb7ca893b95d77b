"""Mixing sources to target weights.

Every document gets a hash-random key.  Within each source the documents
stand in key order, and prefix sums of their sizes over that order tell
where the source's budget ends: whole passes over the source first, then
the documents before the cut once more.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brindle.llm.storage import broadcast_if_few, saved

# Key ranges per source.  A source's prefix sums run over these first, and
# only the range that holds the cut is sorted row by row.
KEY_RANGES = 4096


def source_targets(sizes: DataFrame, weights: list[float], max_repeats: int) -> DataFrame:
    """Share the total size out over the sources.

    ``sizes`` has one row per source: ``source``, ``source_size``.  Sources in
    code-point order, NULL last, take ``weights`` in turn.  No target exceeds
    ``max_repeats`` times its source's size; what a source can't take goes to
    the others by weight.  Adds ``target`` (double).

    The sources that reach their limit are those with the least room per
    weight, so in that order the fair share per weight after each prefix of
    full sources is a running sum.
    """
    everyone = Window.partitionBy()
    turn = F.row_number().over(everyone.orderBy(F.col("source").asc_nulls_last())) - 1
    share = F.array(*[F.lit(float(w)) for w in weights])
    ranked = (
        sizes.withColumn("weight", F.get(share, F.pmod(turn, F.lit(len(weights)))))
        .withColumn("room", F.col("source_size") * float(max_repeats))
    )
    by_room = everyone.orderBy(F.col("room") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_room.rowsBetween(0, Window.unboundedFollowing)
    left = F.sum("source_size").over(everyone) - F.coalesce(F.sum("room").over(before), F.lit(0.0))
    rated = ranked.withColumn("rate", left / F.sum("weight").over(onward))
    # The first source with room for its share ends the full ones.
    fits = F.when(F.col("rate") * F.col("weight") <= F.col("room"), F.col("rate"))
    rate = F.first(fits, ignorenulls=True).over(by_room.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    target = F.least(F.col("room"), F.coalesce(rate * F.col("weight"), F.col("room")))
    return rated.select("source", "source_size", target.cast("double").alias("target"))


def mixed(df: DataFrame, key: Column, source: Column, size: Column, *,
          weights: list[float], max_repeats: int = 3, seed: int = 29) -> DataFrame:
    """Decide how often the mix takes each row.

    Returns the input's columns in the struct ``record`` with ``size`` (long),
    ``source_size`` (long), ``target`` (double) and ``copies`` (int, 0 for rows
    left out).  A source's taken size differs from its target by half a row at
    most.  The same rows give the same mix in every run.  NULL is a source of
    its own and NULL sizes count as 0.  Rows equal in ``key`` are told apart by their
    other columns, and of wholly equal ones as many are taken as fit.  An empty table
    gives no rows.
    """
    columns = [F.col(f"`{c}`") for c in df.columns]
    whole = df.select(
        F.struct(*columns).alias("record"),
        source.alias("source"),
        F.coalesce(size, F.lit(0)).cast("long").alias("size"),
        F.xxhash64(F.lit(seed), key, *columns).alias("key"),
    )
    span = F.shiftright("key", 64 - (KEY_RANGES.bit_length() - 1)).cast("int")
    light = saved(whole.select("source", "size", "key"), "mix-sizes").withColumn("span", span)

    spans = saved(light.groupBy("source", "span").agg(F.sum("size").alias("span_size")), "mix-spans")
    targets = source_targets(spans.groupBy("source").agg(F.sum("span_size").alias("source_size")), weights, max_repeats)
    repeats = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("int")
    targets = (targets.withColumn("passes", repeats)
               .withColumn("rest", F.col("target") - F.col("passes") * F.col("source_size"))
               .withColumnRenamed("source", "of"))
    targets = saved(targets, "mix-targets")
    same = F.col("source").eqNullSafe(F.col("of"))
    running = Window.partitionBy("source").orderBy("span")
    cut_spans = saved(
        spans.withColumn("before", F.sum("span_size").over(running) - F.col("span_size"))
        .join(broadcast_if_few(targets), same)
        .where((F.col("before") < F.col("rest")) & (F.col("rest") <= F.col("before") + F.col("span_size")))
        .select("of", F.col("span").alias("cut_span"), "before", "rest"), "mix-cuts")
    # In the cut's key range, the first key whose rows reach the rest, and how many
    # of these rows, almost always one, still bring the sum nearer to it.
    in_range = Window.partitionBy("source").orderBy("key")
    cuts = (
        light.join(broadcast_if_few(cut_spans), same & (F.col("span") == F.col("cut_span")))
        .groupBy("source", "key", "before", "rest").agg(F.sum("size").alias("size"), F.count("*").alias("rows"))
        .withColumn("before", F.col("before") + F.sum("size").over(in_range) - F.col("size"))
        .where((F.col("before") < F.col("rest")) & (F.col("rest") <= F.col("before") + F.col("size")))
        .select(F.col("source").alias("cut_source"), F.col("key").alias("cut_key"), "rows",
                F.ceil((F.col("rest") - F.col("before")) * F.col("rows") / F.col("size") - 0.5).alias("fit"))
    )
    plan = saved(targets.join(cuts, F.col("of").eqNullSafe(F.col("cut_source")), "left").drop("cut_source", "rest"), "mix-plan")

    planned = whole.join(broadcast_if_few(plan), same)
    split = (F.col("fit") > 0) & (F.col("fit") < F.col("rows"))
    more = F.when(F.col("key") == F.col("cut_key"), F.col("fit") > 0).otherwise(F.col("key") < F.col("cut_key"))
    out = ["record", "size", "source_size", "target"]
    copies = (F.col("passes") + F.coalesce(more, F.lit(False)).cast("int")).alias("copies")
    if plan.where(split).isEmpty():
        return planned.select(*out, copies)
    # The cut goes through a group of equal rows: they are counted and dealt out again.
    at_cut = F.coalesce(split & (F.col("key") == F.col("cut_key")), F.lit(False))
    taken = planned.where(~at_cut).select(*out, copies)
    equal = planned.where(at_cut).groupBy(*out, "passes", "fit").agg(F.count("*").alias("rows"))
    dealt = F.explode(F.sequence(F.lit(1).cast("long"), F.col("rows"))).alias("number")
    equal = equal.select(*out, "passes", "fit", dealt)
    return taken.union(equal.select(*out, (F.col("passes") + (F.col("number") <= F.col("fit")).cast("int")).alias("copies")))
