"""Removing passages that occur earlier in the corpus.

A byte goes if a string of ``LENGTH`` bytes around it also starts earlier, in
a document with a smaller key or further ahead in the same one.  In suffix-array
terms: the longest previous factor at the string's start is at least that long.

Suffixes of the whole corpus are never sorted at once.  Every start belongs to
an anchor, the 32-byte string of least hash among those that its ``LENGTH`` bytes
hold, and equal strings have equal anchors.  So the suffix order is needed only
among starts whose anchors are equal.  Where all the text around two anchors is
equal the answer is known without sorting: all but the first are repeats.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brindle.llm.fingerprints import mixed_bits
from brindle.llm.storage import saved

LENGTH = 100
ANCHOR = 32
_CHOICES = LENGTH - ANCHOR + 1
_PIECE = 1 << 19
BLOCK = 1 << 13


def _hashes(data: bytes) -> np.ndarray:
    """A hash of the ``ANCHOR`` bytes from every position on."""
    eights = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    n = len(data) - ANCHOR + 1
    factors = mixed_bits(np.arange(1, 5, dtype=np.uint64)) | np.uint64(1)
    return mixed_bits(sum(eights[8 * k:8 * k + n] * factors[k] for k in range(4)))


def anchors(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each anchor of a text of ``LENGTH`` bytes or more: the first and last
    start that belong to it, its hash, and a hash of all the text they reach."""
    hashes, found = _hashes(data), []
    for offset in range(0, len(data) - LENGTH + 1, _PIECE):
        h = hashes[offset:offset + _PIECE + _CHOICES - 1]
        # The position in the low bits makes the leftmost of equal hashes win.
        least = (h & ~np.uint64(0xFFFFF)) | np.arange(len(h), dtype=np.uint64)
        for step in (1, 2, 4, 8, 16, 32, _CHOICES - 64):
            least = np.minimum(least[:-step], least[step:])
        found.append((least & np.uint64(0xFFFFF)).astype(np.int64) + offset)
    chosen = np.concatenate(found)
    first = np.flatnonzero(np.diff(chosen, prepend=-1))
    last = np.append(first[1:], len(chosen)) - 1
    around = mixed_bits((last - first).astype(np.uint64) * np.uint64(128) + (chosen[first] - first).astype(np.uint64))
    for k in range(0, 2 * LENGTH, ANCHOR):
        around = mixed_bits(around ^ hashes[np.minimum(first + k, last + LENGTH - ANCHOR)])
    return first, last, hashes[chosen[first]], around


def _anchor_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All anchors; ``known`` marks those whose surroundings an earlier text of
    the batch also has.  They need no anchor to be compared by, so theirs is
    replaced by a number of their own, which keeps frequent passages apart."""
    for batch in batches:
        rows = []
        for node, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            data = (text.as_py() or "").encode()
            if node is not None and len(data) >= LENGTH:
                first, last, anchor, around = anchors(data)
                rows.append((np.full(len(first), node), first, last, anchor.view(np.int64), around.view(np.int64)))
        if not rows:
            continue
        node, first, last, anchor, around = map(np.concatenate, zip(*rows))
        order = np.lexsort((first, node, around))
        known = np.zeros(len(order), bool)
        known[order[1:]] = around[order[1:]] == around[order[:-1]]
        own = mixed_bits(node.astype(np.uint64) ^ mixed_bits(first.astype(np.uint64))).view(np.int64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(node), pa.array(first.astype(np.int32)), pa.array(last.astype(np.int32)),
             pa.array(np.where(known, own, anchor)), pa.array(around), pa.array(known)],
            ["node", "first", "last", "anchor", "around", "known"])


def _surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut the text around each anchor out of its document."""
    for batch in batches:
        rows = []
        for node, text, places in zip(*[c.to_pylist() for c in batch.columns]):
            data = text.encode()
            rows += [(p["anchor"], node, p["first"], data[p["first"]:p["last"] + LENGTH]) for p in places]
        columns = list(zip(*rows)) or [()] * 4
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, [pa.int64(), pa.int64(), pa.int32(), pa.binary()])],
            ["anchor", "node", "first", "bytes"])


def repeated_starts(texts: list[bytes], seen: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts in ``texts``, which stand in corpus order, whose next ``LENGTH``
    bytes occur earlier: the text's number and the place in it.

    The starts are put into suffix order, equal strings by position, so a start
    has an earlier match of full length if the suffix before it has the same
    string.  ``seen`` holds hashes of strings in texts before these; the third
    result adds those found here."""
    counts = np.array([len(t) - LENGTH + 1 for t in texts])
    data = b"".join(texts)
    owner = np.repeat(np.arange(len(texts)), counts)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    starts = np.repeat(np.cumsum([0, *map(len, texts)])[:-1], counts) + place
    windows = np.ndarray(len(data) - LENGTH + 1, f"S{LENGTH}", data, strides=(1,))[starts]
    order = np.argsort(windows, kind="stable")
    repeated = np.zeros(len(order), bool)
    repeated[order[1:]] = windows[order[1:]] == windows[order[:-1]]
    hashes = _hashes(data)
    strings = np.zeros(len(starts), np.uint64)
    for k in (0, 32, 64, LENGTH - ANCHOR):
        strings = mixed_bits(strings ^ hashes[starts + k])
    repeated |= np.isin(strings, seen)
    return owner[repeated], place[repeated], np.union1d(seen, strings)


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated starts among texts that come ordered by anchor and position.

    Texts are taken in blocks.  An anchor that goes on in the next block hands
    the strings seen so far over to it."""
    seen, last_anchor = np.empty(0, np.uint64), None
    for batch in batches:
        for offset in range(0, batch.num_rows, BLOCK):
            block = batch.slice(offset, BLOCK)
            anchor = block.column(0).to_numpy()
            if anchor[0] != last_anchor:
                seen = np.empty(0, np.uint64)
            texts = block.column(3).to_pylist()
            order = np.lexsort((block.column(2).to_numpy(), block.column(1).to_numpy()))
            owner, place, strings = repeated_starts([texts[k] for k in order], seen)
            seen = strings
            last_anchor = anchor[-1]
            node, first = block.column(1).to_numpy()[order][owner], block.column(2).to_numpy()[order][owner] + place
            new = np.flatnonzero((np.diff(node, prepend=-1) != 0) | (np.diff(first, prepend=-2) != 1))
            ends = np.append(new[1:], len(node)) - 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(node[new]), pa.array(first[new].astype(np.int32)), pa.array(first[ends].astype(np.int32))],
                ["node", "first", "last"])


def repeated_passages(df: DataFrame, key: str, text: str) -> DataFrame:
    """Find the bytes to remove from every text.

    Returns ``key``, ``text`` and ``spans``: an array of (start, end) in UTF-8
    bytes, ordered, apart from each other, ``end`` exclusive.  Matches never run
    over the end of a text.  Texts under 100 bytes, empty and NULL ones have no
    spans.  ``key`` holds distinct integers."""
    texts = df.select(F.col(key).cast("long").alias("node"), F.col(text).alias("text"))
    found = texts.mapInArrow(_anchor_rows, "node long, first int, last int, anchor long, around long, known boolean")
    same_anchor = Window.partitionBy("anchor")
    in_order = same_anchor.orderBy("around", "node", "first")
    before = F.lag("around").over(in_order)
    marked = (
        found.withColumn("repeat", F.col("known") | F.coalesce(before == F.col("around"), F.lit(False)))
        .withColumn("apart", F.min("around").over(same_anchor) != F.max("around").over(same_anchor))
        .where("repeat OR apart").select("node", "first", "last", "anchor", "repeat"))
    marked = saved(marked, "repeated-anchors")

    places = marked.where("NOT repeat").groupBy("node").agg(F.collect_list(F.struct("first", "last", "anchor")).alias("places"))
    around = texts.join(places, "node").select("node", "text", "places").mapInArrow(
        _surroundings, "anchor long, node long, first int, bytes binary")
    compared = around.repartition("anchor").sortWithinPartitions("anchor", "node", "first").mapInArrow(
        _compared, "node long, first int, last int")
    starts = marked.where("repeat").select("node", "first", "last").union(compared)
    ranges = saved(starts.groupBy("node").agg(
        F.sort_array(F.collect_list(F.struct("first", (F.col("last") + LENGTH).alias("end")))).alias("ranges")), "repeats")

    spans = F.arrow_udf(_joined, "array<struct<start:int,end:int>>")
    return texts.join(ranges, "node", "left").select(
        F.col("node").alias(key), F.col("text").alias(text),
        F.coalesce(spans("ranges"), F.array().cast("array<struct<start:int,end:int>>")).alias("spans"))


def _joined(lists: pa.Array) -> pa.Array:
    """Join ranges that touch or overlap."""
    out = []
    for ranges in lists:
        spans: list[dict] = []
        for r in ranges.as_py() or []:
            if spans and r["first"] <= spans[-1]["end"]:
                spans[-1]["end"] = max(spans[-1]["end"], r["end"])
            else:
                spans.append({"start": r["first"], "end": r["end"]})
        out.append(spans)
    return pa.array(out, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))


def kept_bytes(text: str | None, spans: list[dict]) -> bytes:
    """The text's bytes outside the spans."""
    data, at, kept = (text or "").encode(), 0, []
    for span in spans:
        kept.append(data[at:span["start"]])
        at = span["end"]
    return b"".join([*kept, data[at:]])


def digest_of_rest(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """SHA-256 of what is left of each text, in hexadecimal."""
    return pa.array([hashlib.sha256(kept_bytes(t, s)).hexdigest() for t, s in zip(texts.to_pylist(), spans.to_pylist())])
