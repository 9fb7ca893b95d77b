"""The registry's profile for any span of snapshots, from stored summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brindle import session
from brindle.operators import summaries
from brindle.sources import tables

DISTINCT = ["owner_id", "dog_id"]
QUARTILES = [0.25, 0.5, 0.75]


def add_registry_snapshots(rows: DataFrame, path: str) -> None:
    """Summarise whole snapshots of the registry into the table at ``path``.

    Re-sent entries are exact copies and count once."""
    entries = rows.select("entry_id", "snapshot_date", *DISTINCT).distinct()
    summaries.add_snapshots(entries, path, "snapshot_date", "owner_id", DISTINCT)


def period_profiles(stored: DataFrame) -> DataFrame:
    """Rows, distinct owners and dogs, and quartiles of dogs per owner for every period."""
    merged = summaries.merged_periods(stored, "snapshot_date", DISTINCT, QUARTILES)
    return merged.select(
        F.col("from_snapshot_date").alias("from_snapshot"), F.col("to_snapshot_date").alias("to_snapshot"), "rows",
        F.col("owner_id").alias("owners"), F.col("dog_id").alias("dogs"),
        *[F.get("quantiles", F.lit(k)).alias(name) for k, name in enumerate(["n_p25", "n_p50", "n_p75"])])


def registry_period_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a summary per snapshot and profile every period from the summaries."""
    path = session.new_output_path(spark, "registry_summaries")
    add_registry_snapshots(tables.registry(spark, data_dir), path)
    return period_profiles(spark.read.parquet(path))
