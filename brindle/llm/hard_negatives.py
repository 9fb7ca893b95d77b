"""Hard negatives for contrastive training.

A hard negative carries another label than its anchor but scores nearly as well
as one of the anchor's positives.  Scores are inner products of whole numbers, so
they are exact and ties are real.

Only pairs that can matter are written: for every anchor a task keeps its best
positives, then its best negatives below each of the anchor's positives.  These
pairs are shuffled by anchor and sorted by falling score.  One pass over them
opens a window at each positive and hands out the negatives that follow, so no
task ever holds all pairs of an anchor.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brindle.llm.storage import saved
from brindle.llm.vectors import all_finite, in_blocks, matrix

ANCHOR_BLOCK = 4096
# Scores that a task works out at once.
CELLS = 1 << 21
_LONG = np.iinfo(np.int64)
PAIRS = "anchor long, score long, negative boolean, key long"
COLUMNS = ["anchor_key", "positive_key", "rank", "negative_key", "positive_score", "negative_score"]


def scores(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Inner products, exact whatever their size."""
    largest = float(np.abs(anchors).max(initial=0)) * float(np.abs(rows).max(initial=0)) * max(1, anchors.shape[1])
    if largest < 2**46:  # a hundredfold is still exact in double precision
        return anchors.astype(np.float64) @ rows.astype(np.float64).T
    return anchors.astype(object) @ rows.astype(object).T


class _Anchors:
    """A block of anchors and, once known, the scores of their positives."""

    def __init__(self, block: pa.Table, dims: int):
        self.rows, self.labels = block["row"].to_numpy(), block["label"].to_numpy()
        self.vectors = matrix(block["vector"], dims)
        self.best: np.ndarray | None = None

    def pairs(self, batch: pa.RecordBatch, count: int, low: int, high: int) -> Iterator[pa.RecordBatch]:
        """Pairs of a batch's rows and the anchors that can be among the first ``count``."""
        order = np.lexsort((batch["row"].to_numpy(), batch["key"].to_numpy()))
        rows, keys, labels = (batch[x].to_numpy()[order] for x in ("row", "key", "label"))
        vectors = matrix(batch["vector"], self.vectors.shape[1])[order]
        for start in range(0, len(self.rows), step := max(1, CELLS // len(rows))):
            part = slice(start, start + step)
            found = scores(self.vectors[part], vectors)
            falling = np.argsort(-found, 1, kind="stable")
            found = np.take_along_axis(found, falling, 1)
            same = labels[falling] == self.labels[part, None]
            if self.best is None:
                fits = same & (rows[falling] != self.rows[part, None])
                chosen = fits & (np.cumsum(fits, 1) <= count)
            else:
                chosen = np.zeros(found.shape, bool)
                for best in self.best[part].T:
                    # No positive is None, which no score compares with.
                    known = np.array([x is not None for x in best])
                    limit = np.where(known, best, 0)[:, None]
                    fits = ~same & known[:, None] & (low * limit <= 100 * found) & (100 * found <= high * limit)
                    chosen |= fits & (np.cumsum(fits, 1) <= count)
            anchor, place = np.nonzero(chosen)
            kept = [min(max(int(x), _LONG.min), _LONG.max) for x in found[anchor, place]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(self.rows[part][anchor]), pa.array(kept, pa.int64()),
                 pa.array(np.full(len(anchor), self.best is not None)), pa.array(keys[falling[anchor, place]])],
                ["anchor", "score", "negative", "key"])


def _scored(rows: DataFrame, anchors: _Anchors, count: int, low: int, high: int) -> DataFrame:
    def paired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield from anchors.pairs(batch, count, low, high)

    return rows.select("row", "key", "label", "vector").mapInArrow(paired, PAIRS)


def _windows(names: dict[int, int], count: int, low: int, high: int):
    """Hand out negatives to the positives before them, over pairs that come sorted
    by anchor and falling score.  ``names`` has each anchor's key by its row."""
    def opened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchor, windows = None, []
        for batch in batches:
            out = []
            for row, score, negative, key in zip(*(c.to_pylist() for c in batch.columns)):
                if row != anchor:
                    anchor, windows = row, []
                if not negative:
                    windows.append([key, score, 0])
                    continue
                windows = [w for w in windows if w[2] < count and low * w[1] <= 100 * score]
                for window in windows:
                    if 100 * score <= high * window[1]:
                        window[2] += 1
                        out.append((names[anchor], window[0], window[2], key, window[1], score))
            columns = list(zip(*out)) or [()] * 6
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, [pa.int64(), pa.int64(), pa.int32()] + [pa.int64()] * 3)],
                COLUMNS)

    return opened


def hard_negatives(df: DataFrame, key: str, label: str, vector: str, anchors: Column, *, scale: float = 256,
                   positives: int = 5, negatives: int = 5, low: int = 80, high: int = 100) -> DataFrame:
    """For every row that ``anchors`` picks and each of its best ``positives`` rows of
    the same label, the best ``negatives`` rows of other labels whose score is
    between ``low`` and ``high`` percent of the positive's; ``high`` is 100 at most.

    Components are multiplied by ``scale`` and rounded down; a score is the inner
    product with the anchor.  Higher scores come first, ties by smaller ``key``.
    Returns ``anchor_key``, ``positive_key``, ``rank`` (from 1), ``negative_key``,
    ``positive_score`` and ``negative_score``.

    ``key`` and ``label`` hold integers.  Rows with a NULL in either, without a vector
    or with a component that is NULL or not finite take no part.  Only vectors of
    equal length are compared.  Rows with equal keys are rows of their own, also as
    anchors.  Numbers beyond 64 bits count as the largest that fit.  A positive
    without such negatives has no rows, nor has an empty table."""
    v, k, group = (F.col(f"`{c}`") for c in (vector, key, label))
    whole = F.transform(v, lambda x: F.floor(x.cast("double") * float(scale)).cast("long"))
    rows = saved(df.where(all_finite(v) & k.isNotNull() & group.isNotNull()).select(
        F.monotonically_increasing_id().alias("row"), F.size(v).alias("dims"), k.cast("long").alias("key"),
        group.cast("long").alias("label"), whole.alias("vector"), F.coalesce(anchors, F.lit(False)).alias("asks")), "scored-vectors")
    kind = ", ".join(f"{c} {'int' if c == 'rank' else 'long'}" for c in COLUMNS)
    falling = Window.partitionBy("anchor").orderBy(F.col("score").desc(), "key")
    found = []
    for dims, block in in_blocks(rows.where("asks").drop("asks"), ANCHOR_BLOCK):
        these, others = _Anchors(block, dims), rows.where(F.col("dims") == dims)
        best = _scored(others, these, positives, low, high).withColumn("place", F.row_number().over(falling))
        best = saved(best.where(F.col("place") <= positives), "positives")
        number = {row: n for n, row in enumerate(these.rows.tolist())}
        limits = np.full((len(number), positives), None, object)
        for row in best.select("anchor", "place", "score").collect():
            limits[number[row.anchor], row.place - 1] = row.score
        these.best = limits
        pairs = best.drop("place").union(_scored(others, these, negatives, low, high))
        in_order = pairs.repartition("anchor").sortWithinPartitions("anchor", F.desc("score"), "negative", "key")
        names = dict(zip(these.rows.tolist(), block["key"].to_pylist()))
        found.append(saved(in_order.mapInArrow(_windows(names, negatives, low, high), kind), "hard-negatives"))
    return reduce(DataFrame.union, found) if found else df.sparkSession.createDataFrame([], kind)
