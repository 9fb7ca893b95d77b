"""Writing an intermediate table down once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brindle.session import new_output_path
from brindle.sources.sinks import materialize_table


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the session's shared folder and return it read back,
    so later steps neither compute it again nor depend on lost executors."""
    return materialize_table(df, new_output_path(df.sparkSession, name))


def broadcast_if_few(rows: DataFrame, limit: int = 2_000_000) -> DataFrame:
    """Have joins send a written table of a few numbers per row to every task, if it has
    at most ``limit`` rows; with more of them both sides are shuffled."""
    return F.broadcast(rows) if rows.count() <= limit else rows
