"""Connected components by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brindle.llm.storage import saved
from brindle.session import work_tables


def _stars(edges: DataFrame, large: bool) -> DataFrame:
    """Link every node's larger (``large``) or smaller neighbours to the least
    node among the neighbours and the node itself."""
    if large:
        near = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        near = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = near.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    joined = near.join(least, "a")
    if large:
        out = joined.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        out = joined.select("b", "least").union(least.select(F.col("a").alias("b"), "least")).select(
            F.col("b").alias("a"), F.col("least").alias("b"))
    return out.where(F.col("a") != F.col("b")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each linked node to its component's least node.

    ``edges`` has two long columns ``a`` and ``b``, in either order; repeated
    links and links of a node to itself do no harm.  Returns ``node`` and
    ``component`` for every node but the least of each component.  The steps
    end when every node points straight at its component, after a number of
    rounds that grows with the logarithm of the largest component."""
    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    with work_tables(edges.sparkSession) as made:
        edges = saved(edges.where(F.col("a") != F.col("b")).select("a", "b").distinct(), "links")
        before = None
        while (now := state(edges)) != before:
            before = now
            edges = made.only(saved(_stars(_stars(edges, True), False), "links"))
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
