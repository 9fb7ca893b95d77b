"""Writing result tables.

Jobs write Parquet below the session's work root (see
:mod:`brindle.session`) and read the result back, which both evaluates
the plan once and cuts its lineage for later steps.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame


def write_table(df: DataFrame, path: str, *, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` (replacing it) and return it read back."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def materialize_table(df: DataFrame, path: str) -> DataFrame:
    """Evaluate the whole table once into a new Parquet folder; return it read back.

    Column names, order and types survive the round trip; the read-back
    table is selected in the original column order.
    """
    df.write.mode("errorifexists").parquet(path)
    back = df.sparkSession.read.schema(df.schema).parquet(path)
    return back.select(*df.columns)


def write_bucketed(df: DataFrame, path: str, key: str, buckets: int | None = None) -> DataFrame:
    """Write ``df`` below the new folder ``path`` in buckets of ``key`` and return it read back.

    Grouping such tables by the key, or joining them on it, needs no shuffle if they
    have the same number of buckets (the session's shuffle partitions by default).
    Spark finds the buckets through the session's catalog, where the table gets the
    folder's name."""
    spark = df.sparkSession
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    name = re.sub(r"\W", "_", os.path.basename(path))
    (df.repartition(buckets, key).write.bucketBy(buckets, key).sortBy(key)
     .option("path", path).format("parquet").saveAsTable(name))
    return spark.table(name)


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV files with a header below the new folder ``path``; text keeps its outer blanks."""
    (df.write.mode("errorifexists").option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
