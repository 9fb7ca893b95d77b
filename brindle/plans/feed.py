"""The registry read as a stream, run to the end of the available feed."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brindle import session
from brindle.operators.aggregates import percent
from brindle.sources import tables
from brindle.streaming import registry_feed as feed


FILES_PER_BATCH = 1000


def table_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A Parquet table of ``data_dir``, a file or a folder of files, as a stream."""
    table, path = tables.read_table(spark, data_dir, name), tables.table_path(data_dir, name)
    first = table.select(F.col("_metadata.file_name").alias("name")).first()
    if first is not None and first["name"] == os.path.basename(path):
        return feed.registry_source(spark, data_dir, table.schema, file_glob=os.path.basename(path))
    return feed.registry_source(spark, path, table.schema, max_files_per_trigger=FILES_PER_BATCH)


def registry_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dog_registry table as a stream."""
    return table_stream(spark, data_dir, "dog_registry")


def _paths(spark: SparkSession, name: str) -> tuple[str, str]:
    root = session.new_output_path(spark, name)
    return os.path.join(root, "table"), os.path.join(root, "checkpoint")


def incremental_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct entry id once, ingested as a stream into a table."""
    target, cp = _paths(spark, "registry_stream_ingest")
    feed.ingest(registry_stream(spark, data_dir), target, cp)
    return spark.read.parquet(target).select(*tables.REGISTRY_COLUMNS)


def stream_owner_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    path, cp = _paths(spark, "registry_stream_owners")
    feed.owner_counts(registry_stream(spark, data_dir), path, cp)
    out = feed.current_state(spark, path, ["owner_id"], ["rows", "last_loaded_at"])
    return out.select("owner_id", F.col("rows").cast("bigint"), "last_loaded_at")


def stream_pure_breed_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    path, cp = _paths(spark, "registry_stream_breeds")
    feed.pure_breed_counts(registry_stream(spark, data_dir), path, cp)
    out = feed.current_state(spark, path, ["snapshot_date"], ["rows", "labrador_rows", "chihuahua_rows"])
    return out.select("snapshot_date", F.col("rows").cast("bigint"), F.col("labrador_rows").cast("bigint"),
                      F.col("chihuahua_rows").cast("bigint"),
                      percent(F.col("labrador_rows"), F.col("rows")).alias("labrador_pct"),
                      percent(F.col("chihuahua_rows"), F.col("rows")).alias("chihuahua_pct"))


def stream_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    path, cp = _paths(spark, "registry_stream_late")
    feed.late_row_counts(registry_stream(spark, data_dir), path, cp)
    out = feed.current_state(spark, path, ["snapshot_date"], ["on_time_rows", "late_rows", "max_delay_days"])
    return out.select("snapshot_date", F.col("on_time_rows").cast("bigint"), F.col("late_rows").cast("bigint"),
                      F.col("max_delay_days").cast("int"))


def stream_windowed_counts(spark: SparkSession, data_dir: str, stream: DataFrame | None = None) -> DataFrame:
    """Windowed counts per snapshot with a watermark on the arrival time."""
    target, cp = _paths(spark, "registry_stream_windows")
    feed.windowed_snapshot_counts(stream if stream is not None else registry_stream(spark, data_dir), target, cp)
    return spark.read.parquet(target)


# ------------------------------------------------------------------ SQL
# Reference SQL for DuckDB: the final state after the whole feed, computed
# over the distinct entry ids (re-sent rows are exact copies).

_DISTINCT_FEED = "(SELECT DISTINCT * FROM dog_registry)"

STREAM_OWNER_COUNTS_SQL = f"""
SELECT owner_id, count(*)::BIGINT AS rows, max(loaded_at) AS last_loaded_at
FROM {_DISTINCT_FEED} GROUP BY owner_id
"""

STREAM_PURE_BREED_SHARES_SQL = f"""
WITH c AS (
  SELECT snapshot_date, count(*) AS rows,
         count(*) FILTER (WHERE (breed1 = 'Labrador Retriever' AND breed1_mixed IS NULL AND breed2 IS NULL)
                             OR (breed2 = 'Labrador Retriever' AND breed2_mixed IS NULL AND breed1 IS NULL)) AS lab,
         count(*) FILTER (WHERE (breed1 = 'Chihuahua' AND breed1_mixed IS NULL AND breed2 IS NULL)
                             OR (breed2 = 'Chihuahua' AND breed2_mixed IS NULL AND breed1 IS NULL)) AS chi
  FROM {_DISTINCT_FEED} GROUP BY snapshot_date)
SELECT snapshot_date, rows::BIGINT AS rows, lab::BIGINT AS labrador_rows, chi::BIGINT AS chihuahua_rows,
       100.0::DOUBLE * lab / rows AS labrador_pct, 100.0::DOUBLE * chi / rows AS chihuahua_pct
FROM c
"""

STREAM_LATE_ROWS_SQL = f"""
WITH d AS (SELECT snapshot_date,
                  epoch_us(loaded_at) - epoch_us(snapshot_date::TIMESTAMP) AS us FROM {_DISTINCT_FEED})
SELECT snapshot_date, count(*) FILTER (WHERE us <= 30 * 86400000000)::BIGINT AS on_time_rows,
       count(*) FILTER (WHERE us > 30 * 86400000000)::BIGINT AS late_rows,
       max(floor(us / 86400000000))::INTEGER AS max_delay_days
FROM d GROUP BY snapshot_date
"""
