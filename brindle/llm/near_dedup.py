"""Near-duplicate groups by MinHash.

Texts become sets of word shingles.  Each set's hash minima are cut into
bands; sets with an equal band are candidates, confirmed on the full sets.
Groups are the connected components of the confirmed links.

Copies of one set stand for a single node, so they never meet in a bucket.
In a bucket of many sets the first is compared with each of the others.  Most
groups are joined by that.  What is still apart is compared in blocks of
bounded size, where only links that join something leave the task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brindle.llm.components import connected_components
from brindle.llm.fingerprints import mixed_bits
from brindle.llm.storage import broadcast_if_few, saved
from brindle.llm.text import ascii_lower, word_hashes
from brindle.session import work_tables

# A pair at similarity 0.8 shares no band once in 300,000 times; at 0.85 once
# in 100 million.
BANDS, ROWS = 32, 5
BLOCK = 512


def shingle_set(words: np.ndarray, length: int) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``length`` words; one for all words
    of a shorter text; none without words."""
    if not len(words):
        return words
    runs = max(1, len(words) - length + 1)
    hashes = np.full(runs, min(length, len(words)), np.uint64)
    for k in range(min(length, len(words))):
        hashes = mixed_bits(hashes ^ words[k:k + runs])
    return np.unique(hashes)


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """One key per band from the minima of universal hash functions."""
    numbers = mixed_bits(np.arange(1, 2 * BANDS * ROWS + 1, dtype=np.uint64))
    factors, shifts = numbers[:BANDS * ROWS, None] | np.uint64(1), numbers[BANDS * ROWS:, None]
    minima = np.full(BANDS * ROWS, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(shingles), 256):
        minima = np.minimum(minima, (shingles[None, start:start + 256] * factors + shifts).min(1))
    minima = minima.reshape(BANDS, ROWS)
    keys = np.arange(BANDS, dtype=np.uint64)
    for k in range(ROWS):
        keys = mixed_bits(keys ^ minima[:, k])
    return keys.view(np.int64)


def _per_text(batch: pa.RecordBatch, length: int) -> Iterator[tuple[int, np.ndarray]]:
    ends, flat = batch.column(1).offsets.to_numpy(), batch.column(1).values.to_numpy().view(np.uint64)
    for k, node in enumerate(batch.column(0).to_pylist()):
        yield node, shingle_set(flat[ends[k]:ends[k + 1]], length)


def signed_sets(texts: DataFrame, length: int) -> DataFrame:
    """``node``, ``n_shingles``, a hash of the whole set in two halves, and the
    band keys, from ``node`` and ``words`` (word hashes)."""
    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for node, s in _per_text(batch, length):
                other = mixed_bits(s + np.uint64(1))
                rows.append((node, len(s), int(s.sum(dtype=np.uint64).view(np.int64)),
                             int(other.sum(dtype=np.uint64).view(np.int64)), band_keys(s) if len(s) else None))
            columns = list(zip(*rows)) or [()] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, [pa.int64()] * 4 + [pa.list_(pa.int64())])],
                ["node", "n_shingles", "set_a", "set_b", "bands"])

    return texts.mapInArrow(signed, "node long, n_shingles long, set_a long, set_b long, bands array<long>")


def full_sets(texts: DataFrame, length: int) -> DataFrame:
    """``node`` and its ``shingles``, sorted."""
    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = list(_per_text(batch, length))
            yield pa.RecordBatch.from_arrays(
                [pa.array([n for n, _ in rows], pa.int64()),
                 pa.array([s.view(np.int64) for _, s in rows], pa.list_(pa.int64()))], ["node", "shingles"])

    return texts.mapInArrow(listed, "node long, shingles array<long>")


def alike(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets have a similarity of ``percent`` or more."""
    if 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
        return False
    common = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * common >= percent * (len(a) + len(b) - common)


def _joining_links(nodes: list[int], groups: list[int], sets: list[np.ndarray], left: int, percent: int) -> list[tuple]:
    """Links that join different groups: of the first ``left`` sets with each
    other and with the rest, or of all with each other if that is everything."""
    head = {g: g for g in groups}

    def top(g: int) -> int:
        while head[g] != g:
            head[g] = head[head[g]]
            g = head[g]
        return g

    sizes = np.array([len(s) for s in sets])
    owners = np.repeat(np.arange(len(sets)), sizes)
    shingles, place = np.unique(np.concatenate(sets), return_inverse=True)
    by_shingle = np.argsort(place, kind="stable")
    starts = np.searchsorted(place[by_shingle], np.arange(len(shingles) + 1))
    ends, found = np.cumsum(sizes), []
    for k in range(left):
        if len({top(g) for g in head}) == 1:
            break
        own = place[ends[k] - sizes[k]:ends[k]]
        holders = np.concatenate([owners[by_shingle[starts[s]:starts[s + 1]]] for s in own])
        common = np.bincount(holders, minlength=len(sets))
        for j in np.flatnonzero(100 * common >= percent * (sizes + sizes[k] - common)):
            if top(groups[j]) != top(groups[k]):
                head[top(groups[j])] = top(groups[k])
                found.append((nodes[k], nodes[j]))
    return found


def _links_left(buckets: DataFrame, groups: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between members of a bucket that the comparison with its first
    member has not joined."""
    grouped = buckets.join(groups.withColumnRenamed("component", "g"), "node", "left").withColumn(
        "g", F.coalesce("g", "node"))
    apart = grouped.groupBy("band").agg(
        F.count("*").alias("members"), F.min("g").alias("low"), F.max("g").alias("high"),
    ).where((F.col("members") > 2) & (F.col("low") != F.col("high"))).select("band", "members")
    blocks = F.ceil(F.col("members") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("node"), blocks).cast("int")
    pairs_of_blocks = (
        grouped.join(apart, "band")
        .select("band", "node", "g", own.alias("own"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
        .select("band", "node", "g", "own", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
        .join(sets, "node")
    )

    def compared(key: tuple, table: pa.Table) -> pa.Table:
        i = key[1].as_py()
        order = np.argsort(np.array(table["own"]) != i, kind="stable")
        table = table.take(pa.array(order))
        left = int((np.array(table["own"]) == i).sum())
        lists = [np.asarray(x.values).view(np.uint64) for x in table["shingles"]]
        links = _joining_links(table["node"].to_pylist(), table["g"].to_pylist(), lists, left, percent)
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    return pairs_of_blocks.groupBy("band", "i", "j").applyInArrow(compared, "a long, b long")


def near_duplicates(df: DataFrame, key: str, text: str, *, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of texts linked by a shingle similarity of ``percent`` or more.

    Returns one row per input row: the integer ``key``, ``n_shingles`` and
    ``component_id``, the least key that links lead to, the row's own included.
    Words are compared without regard to the case of A to Z.  Texts with fewer
    words than a shingle count as one shingle; NULL and empty texts have none
    and are linked with nothing.  An empty table gives no rows."""
    with work_tables(df.sparkSession) as made:
        return made.only(saved(_grouped(df, key, text, shingle_words, percent), "near-duplicates"))


def _grouped(df: DataFrame, key: str, text: str, shingle_words: int, percent: int) -> DataFrame:
    def texts(rows: DataFrame) -> DataFrame:
        return rows.select(F.col(key).cast("long").alias("node"), word_hashes(ascii_lower(F.col(text))).alias("words"))

    signed = saved(signed_sets(texts(df), shingle_words), "signatures")
    same_set = ["set_a", "set_b", "n_shingles"]
    firsts = saved(
        signed.where("n_shingles > 0 AND node IS NOT NULL").groupBy(same_set).agg(F.min(F.struct("node", "bands")).alias("first"))
        .select(*same_set, "first.node", "first.bands"), "distinct-sets")

    in_bands = firsts.select("node", "n_shingles", F.explode("bands").alias("band"))
    shared = in_bands.groupBy("band").agg(
        F.min(F.struct("node", "n_shingles")).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    buckets = saved(in_bands.join(shared, "band"), "buckets")
    sizes_fit = 100 * F.least("n_shingles", "first.n_shingles") >= percent * F.greatest("n_shingles", "first.n_shingles")
    candidates = buckets.where((F.col("node") != F.col("first.node")) & sizes_fit).select(
        F.col("first.node").alias("a"), F.col("node").alias("b")).distinct()

    wanted = broadcast_if_few(saved(buckets.select(F.col("node").alias("wanted")).distinct(), "compared"))
    chosen = df.select(key, text).join(wanted, F.col(key) == F.col("wanted"), "left_semi")
    sets = saved(full_sets(texts(chosen), shingle_words).dropDuplicates(["node"]), "shingle-sets")
    common = F.size(F.array_intersect("in_a", "in_b"))
    links = (
        candidates.join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("in_b")), "b")
        .join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("in_a")), "a")
        .where(100 * common >= percent * (F.size("in_a") + F.size("in_b") - common)).select("a", "b")
    )
    groups = connected_components(links)
    more = _links_left(buckets.select("band", "node"), groups, sets, percent)
    groups = connected_components(groups.select(F.col("node").alias("a"), F.col("component").alias("b")).union(more))

    firsts = firsts.join(groups, "node", "left").select(*same_set, F.coalesce("component", "node").alias("component_id"))
    return signed.join(firsts, same_set, "left").select(
        F.col("node").alias(key), "n_shingles", F.coalesce("component_id", "node").alias("component_id"))
