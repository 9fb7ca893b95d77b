"""The registry feed as a stream: ingest, running counts, late rows.

Every job reads a file stream of registry rows, drops re-sent rows (an
``entry_id`` already seen; re-sent rows are exact copies, so they carry
the same ``loaded_at``) and keeps its progress in a checkpoint folder, so
a stopped job restarts where it left off without losing or doubling rows.

By default every id is remembered, so rows may arrive in any order and at any
age.  A ``horizon`` bounds that state, at the price of rows that arrive later.  Running counts are
written in update mode through ``foreachBatch`` as a changelog: batch N's
changed groups go to ``<path>/batch_id=N`` (rewritten if the batch is
replayed), and the current state is the newest entry per group.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brindle.functions.predicates import sole_value

LATE_AFTER_DAYS = 30
MICROS_PER_DAY = 86_400_000_000


def registry_source(spark: SparkSession, folder: str, schema: T.StructType, *, file_glob: str | None = None,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream of registry Parquet files arriving in ``folder``."""
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(folder)


def drop_resent(stream: DataFrame, key: str = "entry_id", arrival: str = "loaded_at",
                horizon: str | None = None) -> DataFrame:
    """Drop rows whose key was already seen.

    Every key is kept, in the session's state store (RocksDB keeps it on disk).
    With a ``horizon`` a key is kept for that long after its arrival time, and
    rows that arrive later than that behind the newest one are lost.
    """
    if horizon is None:
        return stream.dropDuplicates([key])
    return stream.withWatermark(arrival, horizon).dropDuplicatesWithinWatermark([key])


def run_to_end(writer, checkpoint: str) -> None:
    """Run a stream over everything available now, then stop."""
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def ingest(stream: DataFrame, target: str, checkpoint: str, horizon: str | None = None) -> None:
    """Append each new entry id once to the Parquet table at ``target``.

    The file sink commits each micro-batch atomically in its metadata log,
    so a restart from ``checkpoint`` neither loses nor repeats a batch.
    """
    out = drop_resent(stream, horizon=horizon)
    run_to_end(out.writeStream.format("parquet").option("path", target).outputMode("append"), checkpoint)


def _changelog_writer(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(path, f"batch_id={batch_id}"))
    return write


def running_counts(stream: DataFrame, keys: list[str], aggs: list, path: str, checkpoint: str) -> None:
    """Maintain ``aggs`` per ``keys`` in streaming state and write the
    changed groups of every micro-batch to the changelog at ``path``."""
    counts = stream.groupBy(*keys).agg(*aggs)
    writer = counts.writeStream.outputMode("update").foreachBatch(_changelog_writer(path))
    run_to_end(writer, checkpoint)


def current_state(spark: SparkSession, path: str, keys: list[str], values: list[str]) -> DataFrame:
    """The newest changelog entry per group (a partial aggregation on keys)."""
    log = spark.read.parquet(path)
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def owner_counts(stream: DataFrame, path: str, checkpoint: str) -> None:
    """Distinct entry ids and latest arrival per owner (NULL owner is a group)."""
    dedup = drop_resent(stream)
    running_counts(dedup, ["owner_id"], [F.count(F.lit(1)).alias("rows"), F.max("loaded_at").alias("last_loaded_at")],
                   path, checkpoint)


PURE_BREEDS = ["Labrador Retriever", "Chihuahua"]


def pure_breed_counts(stream: DataFrame, path: str, checkpoint: str) -> None:
    """Rows and pure Labrador / Chihuahua rows per snapshot; late rows count."""
    dedup = drop_resent(stream)
    running_counts(dedup, ["snapshot_date"],
                   [F.count(F.lit(1)).alias("rows"),
                    F.count_if(sole_value(PURE_BREEDS[0])).alias("labrador_rows"),
                    F.count_if(sole_value(PURE_BREEDS[1])).alias("chihuahua_rows")],
                   path, checkpoint)


def delay_micros() -> F.Column:
    """Microseconds from snapshot_date 00:00 UTC to loaded_at (time zone independent)."""
    return F.unix_micros("loaded_at") - F.unix_date("snapshot_date").cast("bigint") * F.lit(MICROS_PER_DAY)


def late_row_counts(stream: DataFrame, path: str, checkpoint: str, late_after_days: int = LATE_AFTER_DAYS) -> None:
    """On-time and late rows per snapshot, and the largest whole-day delay."""
    dedup = drop_resent(stream)
    d = delay_micros()
    late = d > F.lit(late_after_days * MICROS_PER_DAY)
    running_counts(dedup, ["snapshot_date"],
                   [F.count_if(~late).alias("on_time_rows"), F.count_if(late).alias("late_rows"),
                    F.max(F.floor(d / F.lit(MICROS_PER_DAY))).cast("int").alias("max_delay_days")],
                   path, checkpoint)


def windowed_snapshot_counts(stream: DataFrame, target: str, checkpoint: str, *, delay: str = "30 days",
                             window: str = "7 days") -> None:
    """Counts per snapshot in windows of the arrival time.

    The watermark trails the newest arrival seen by ``delay``.  A window is
    written once the watermark passes its end; rows that arrive for a window
    already closed are dropped, so state stays bounded and results are final.
    The newest windows are written when later arrivals close them.
    """
    # Copies share their arrival time, so the same watermark lets their ids expire.
    dedup = stream.withWatermark("loaded_at", delay).dropDuplicates(["entry_id", "loaded_at"])
    counts = (dedup.groupBy(F.window("loaded_at", window), "snapshot_date")
              .agg(F.count(F.lit(1)).alias("rows")))
    out = counts.select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                        "snapshot_date", F.col("rows").cast("bigint"))
    run_to_end(out.writeStream.format("parquet").option("path", target).outputMode("append"), checkpoint)
