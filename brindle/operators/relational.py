"""Projection, renaming, filtering and joins of registry rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def project_columns(df: DataFrame, names: list[str]) -> DataFrame:
    """Keep the named columns in the given order."""
    return df.select(*names)


def rename_column(df: DataFrame, old: str, new: str) -> DataFrame:
    """Rename one column in place; a missing column leaves the table unchanged."""
    return df.withColumnsRenamed({old: new})


def filter_predicate(df: DataFrame, predicate: Column) -> DataFrame:
    """Keep rows where the predicate is TRUE (NULL counts as not true)."""
    return df.where(predicate)


def drop_missing(df: DataFrame, column: str) -> DataFrame:
    """Drop rows whose ``column`` is NULL (or NaN for floating columns)."""
    return df.dropna(subset=[column])


def join_inner_using(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Inner equi-join on a shared column, which appears once and first.

    Catalyst picks the strategy: a broadcast when one side is small at run
    time (AQE), otherwise a sort-merge join with skew splitting.
    """
    return left.join(right, key, "inner")


def align_on_key(frames: list[DataFrame], key: str) -> DataFrame:
    """Left-join several per-row frames side by side on a unique row key."""
    out = frames[0]
    for other in frames[1:]:
        out = out.join(other, key, "left")
    return out


def snapshot_pairs(df: DataFrame, key: str, left_date: str, right_date: str,
                   columns: list[str], left_suffix: str, right_suffix: str) -> DataFrame:
    """Pair each key's rows in two snapshots with an inner join on ``key``.

    Output: key, then ``columns`` of the right snapshot with ``right_suffix``,
    then of the left one with ``left_suffix``.  Both filters reach the scan.
    """
    left = df.where(F.col("snapshot_date") == F.lit(left_date).cast("date")).select(
        key, *[F.col(c).alias(f"{c}_{left_suffix}") for c in columns])
    right = df.where(F.col("snapshot_date") == F.lit(right_date).cast("date")).select(
        key, *[F.col(c).alias(f"{c}_{right_suffix}") for c in columns])
    joined = join_inner_using(left, right, key)
    return joined.select(key, *[f"{c}_{right_suffix}" for c in columns],
                         *[f"{c}_{left_suffix}" for c in columns])
