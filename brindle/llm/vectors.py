"""Vector columns as matrices, and chosen rows of a table in blocks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def all_finite(vector: Column) -> Column:
    """Whether there is a vector and each of its components is a finite number."""
    def finite(x: Column) -> Column:
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))

    return F.coalesce(F.forall(vector.cast("array<double>"), finite), F.lit(False))


def matrix(vectors: pa.Array | pa.ChunkedArray, dims: int) -> np.ndarray:
    """The rows of a list column without NULLs as the rows of a matrix."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), dims)


def in_blocks(rows: DataFrame, size: int) -> Iterator[tuple[int, pa.Table]]:
    """All rows, about ``size`` at a time, each block with vectors of one length.

    ``rows`` has a distinct integer ``row`` and the vector's length ``dims``.  The
    driver holds one block at a time, so its memory doesn't grow with the table."""
    for dims, n in sorted(tuple(r) for r in rows.groupBy("dims").count().collect()):
        blocks = -(-n // size)
        block = F.pmod(F.xxhash64("row"), F.lit(blocks))
        for k in range(blocks):
            yield dims, rows.where((F.col("dims") == dims) & (block == k)).toArrow()
