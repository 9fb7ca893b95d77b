"""Category vocabularies and the codes built from them.

A vocabulary gives a column's distinct non-NULL values, in the order of the
column's own type (text by Unicode code point, no case folding or trimming),
the codes 0..m-1, and NULL the code m when the column has a NULL.  It is
a table ``(column_name, value, code)``, so encoding and decoding are
joins; the vocabulary is broadcast when its size, counted first, allows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brindle.sources.sinks import write_table

# Largest vocabulary (all columns together) that is broadcast to the
# encoding joins; beyond it the joins shuffle and AQE splits skewed keys.
BROADCAST_MAX_CODES = 2_000_000


# Up to this many distinct values are ranked by one task per column.
RANKED_AT_ONCE = 1_000_000


def _distinct_values(df: DataFrame, columns: list[str]) -> tuple[DataFrame, list[Column]]:
    """``(column_name, value, key_*)`` per distinct value, and the order within a column.

    Values of columns that hold no text are sorted by a key of their own type."""
    types = {c: df.schema[c].dataType.simpleString() for c in columns}
    keys = {kind: f"key_{k}" for k, kind in enumerate(sorted(set(types.values()) - {"string"}))}
    values = [
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"),
                 *[F.when(F.lit(types[c] == kind), F.col(c) if types[c] == kind else F.lit(None)).cast(kind).alias(key)
                   for kind, key in keys.items()])
        for c in columns]
    distinct = df.select(F.explode(F.array(*values)).alias("_p")).select("_p.*").distinct()
    return distinct, [F.col("value").isNull(), *map(F.col, keys.values()), F.col("value")]


def vocabulary(df: DataFrame, columns: list[str]) -> DataFrame:
    """Sorted codes per column: ``(column_name, value, code)``.

    The ranking window runs over distinct values only, one column per
    window partition; ``write_vocabulary`` has no such limit.
    """
    distinct, order = _distinct_values(df, columns)
    return _ranked(distinct, order)


def _ranked(distinct: DataFrame, order: list[Column]) -> DataFrame:
    w = Window.partitionBy("column_name").orderBy(*order)
    return distinct.select("column_name", "value", (F.row_number().over(w) - 1).cast("int").alias("code"))


def _ranked_by_ranges(distinct: DataFrame, order: list[Column], path: str) -> DataFrame:
    """The same codes from many tasks.

    Values are sorted over ranges and written with their place.  A code is the place
    in its range, plus the values of the column in the ranges before: one count per
    range and column."""
    ranged = distinct.repartitionByRange("column_name", *order).sortWithinPartitions("column_name", *order)
    placed = write_table(ranged.select("column_name", "value", F.monotonically_increasing_id().alias("place")), path)
    placed = placed.withColumn("range", F.shiftright("place", 33))
    counts = placed.groupBy("column_name", "range").agg(F.count("*").alias("n"), F.min("place").alias("first"))
    before = F.sum("n").over(Window.partitionBy("column_name").orderBy("range")) - F.col("n")
    starts = counts.select("column_name", "range", (before - F.col("first")).alias("shift"))
    return placed.join(F.broadcast(starts), ["column_name", "range"]).select(
        "column_name", "value", (F.col("place") + F.col("shift")).cast("int").alias("code"))


def write_vocabulary(df: DataFrame, columns: list[str], path: str) -> tuple[DataFrame, int]:
    """Write the vocabulary of ``columns`` as a table; returns it with its row count.

    The distinct values are written first, beside it, and counted.  Many of them are
    ranked over ranges, so no task sorts a whole column."""
    distinct, order = _distinct_values(df, columns)
    distinct = write_table(distinct, path + "_values")
    size = distinct.count()
    ranked = _ranked(distinct, order) if size <= RANKED_AT_ONCE else _ranked_by_ranges(distinct, order, path + "_places")
    return write_table(ranked, path), size


def _maybe_broadcast(vocab: DataFrame, size: int | None) -> DataFrame:
    return F.broadcast(vocab) if size is not None and size <= BROADCAST_MAX_CODES else vocab


def encode(df: DataFrame, vocab: DataFrame, columns: list[str], *, suffix: str = "_code",
           vocab_size: int | None = None) -> DataFrame:
    """Add ``<column><suffix>`` codes; a value absent from the vocabulary gets NULL.

    NULL matches the vocabulary's NULL entry (null-safe equality).
    ``vocab_size`` (rows of ``vocab``) enables the broadcast.
    """
    out = df
    for c in columns:
        v = vocab.where(F.col("column_name") == c).select(
            F.col("value").alias(f"_v_{c}"), F.col("code").alias(f"{c}{suffix}"))
        v = _maybe_broadcast(v, vocab_size)
        out = out.join(v, F.col(c).cast("string").eqNullSafe(F.col(f"_v_{c}")), "left").drop(f"_v_{c}")
    return out


def decode(df: DataFrame, vocab: DataFrame, mapping: list[tuple[str, str, str]], *,
           vocab_size: int | None = None) -> DataFrame:
    """Map codes back to values: ``mapping`` holds (code column, vocabulary
    column_name, output column).  Unknown or NULL codes decode to NULL."""
    out = df
    for code_col, name, out_col in mapping:
        v = vocab.where(F.col("column_name") == name).select(
            F.col("code").alias(f"_c_{out_col}"), F.col("value").alias(out_col))
        v = _maybe_broadcast(v, vocab_size)
        out = out.join(v, F.col(code_col) == F.col(f"_c_{out_col}"), "left").drop(f"_c_{out_col}")
    return out
