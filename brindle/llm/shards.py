"""Shuffling a table into equal shards by a two-pass external shuffle.

The first pass scatters the records over buckets small enough for one
task's memory, by a seeded hash of their position in the input, and writes
that down.  The second pass reads each bucket into one task, shuffles it
(Fisher-Yates) and numbers the records.  The written first pass makes the
result stable: a task that runs again after a lost executor finds the same
buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brindle.llm.storage import saved

BUCKET_BYTES = 16 << 20


def record_bytes(df: DataFrame):
    """Bytes of a record's strings, with 64 for everything else."""
    texts = [F.octet_length(F.col(f"`{f.name}`")) for f in df.schema if f.dataType.simpleString() == "string"]
    return sum((F.coalesce(t, F.lit(0)).cast("long") for t in texts), F.lit(64).cast("long"))


def shuffled_shards(df: DataFrame, shards: int, *, seed: int = 17, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Put every record into one of ``shards`` shards, in random order.

    Returns ``record`` (a struct of all input columns), ``shard`` (int, from
    0) and ``slot`` (long, the record's place in its shard, from 0 without
    gaps).  Shard sizes differ by one record at most.  Columns may have any
    names and hold NULLs; repeated records are records of their own, so a
    value that fills much of the table is spread like any other.  An empty
    table gives no rows; with fewer records than shards some stay empty.
    """
    total = df.agg(F.sum(record_bytes(df))).first()[0] or 0
    buckets = max(1, -(-total // bucket_bytes))
    record = F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("record")
    scattered = saved(
        df.select(record, F.monotonically_increasing_id().alias("position"))
        .withColumn("bucket", F.pmod(F.xxhash64(F.lit(seed), "position"), F.lit(buckets)).cast("int")),
        "scattered")

    # One row of two numbers per bucket: some 100 MB for 100 TB of records.
    everything = Window.partitionBy()
    sizes = scattered.groupBy("bucket").agg(F.count("*").alias("n"))
    starts = sizes.select(
        "bucket",
        (F.sum("n").over(everything.orderBy("bucket")) - F.col("n")).alias("start"),
        F.sum("n").over(everything).alias("total"),
    )
    # The partition number is the bucket, and seeds the bucket's shuffle.
    shuffled = (
        scattered.repartitionById(buckets, "bucket")
        .groupBy("bucket").agg(F.sort_array(F.collect_list(F.struct("position", "record"))).alias("rows"))
        .withColumn("rows", F.shuffle("rows", seed))
        .join(F.broadcast(starts), "bucket")
        .select("start", "total", F.posexplode("rows").alias("place", "row"))
    )
    place = F.col("start") + F.col("place")
    return (
        shuffled.select(F.col("row.record").alias("record"), place.alias("place"), "total")
        .withColumn("shard", F.expr(f"int(place * {int(shards)}L div total)"))
        .withColumn("slot", F.expr(f"place - (shard * total + {int(shards) - 1}) div {int(shards)}L"))
        .select("record", "shard", "slot")
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the records below ``path``, one folder per shard, in slot order."""
    (sharded.select("record.*", "shard", "slot")
     .sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))
