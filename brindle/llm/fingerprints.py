"""Document fingerprints by consistent weighted sampling.

A text is a set of words weighted by how often they occur.  Each of the
fingerprint's samples draws, from random numbers that depend only on the word
and the sample's number, one (word, weight level) pair.  Two texts draw the
same pair with a probability equal to their generalised Jaccard similarity:
the sum of smaller weights over the sum of larger ones.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brindle.llm.text import ascii_lower, word_hashes

SAMPLES = 64
_BYTES = 4  # per sample


def mixed_bits(x: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@cache
def gamma_table() -> np.ndarray:
    """The gamma(2, 1) distribution as 65,536 equally likely values.

    Its distribution function is 1 - (1 + x) exp(-x), inverted here by
    interpolation; a random 16-bit number then picks a value."""
    x = np.concatenate([np.linspace(0, 1, 200_001), np.linspace(1, 30, 400_001)[1:]])
    chances = (np.arange(1 << 16) + 0.5) / (1 << 16)
    return np.interp(chances, 1 - (1 + x) * np.exp(-x), x).astype(np.float32)


def draws(words: np.ndarray, counts: np.ndarray, samples: int) -> tuple[np.ndarray, np.ndarray]:
    """For each weighted word and sample: its rank (the lowest wins) and the
    32-bit name of what it draws.

    One hash of word and sample gives the three random numbers of consistent
    weighted sampling: two gamma numbers and a uniform one."""
    streams = mixed_bits(np.arange(1, samples + 1, dtype=np.uint64))
    r_table, log_counts = gamma_table(), np.log(counts.astype(np.float32))
    scale_table = np.log(r_table)
    ranks = np.empty((len(words), samples), np.float32)
    names = np.empty((len(words), samples), np.uint32)
    for start in range(0, len(words), 256):  # blocks that stay in the processor's cache
        block = slice(start, start + 256)
        bits = mixed_bits(words[block, None] ^ streams)
        parts = bits.view(np.uint16).reshape(*bits.shape, 4)
        r = r_table[parts[..., 0]]
        shift = parts[..., 2] * np.float32(2.0**-16)
        level = np.floor(log_counts[block, None] / r + shift)
        ranks[block] = scale_table[parts[..., 1]] - r * (level - shift + np.float32(1))
        names[block] = (bits >> np.uint64(32)).astype(np.uint32) + level.astype(np.uint32) * np.uint32(0x9E3779B1)
    return ranks, names


def signatures(flat: np.ndarray, ends: np.ndarray, samples: int) -> list[np.ndarray | None]:
    """One signature per text; ``flat`` holds all their word hashes and ``ends``
    where each text's words end.  Texts without a word have none.  Words that
    several texts share draw once for all of them."""
    found: list[np.ndarray | None] = [None] * len(ends)
    if not len(flat):
        return found
    texts = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
    words, word = np.unique(flat, return_inverse=True)
    in_text, counts = np.unique(texts * len(words) + word, return_counts=True)
    owners, word = np.divmod(in_text, len(words))
    weighted, place = np.unique(word * (len(flat) + 1) + counts, return_inverse=True)
    word, count = np.divmod(weighted, len(flat) + 1)
    ranks, names = draws(words[word], count, samples)
    columns = np.arange(samples)
    starts = np.flatnonzero(np.diff(owners, prepend=-1))
    for start, end in zip(starts, np.append(starts[1:], len(owners))):
        rows = place[start:end]
        found[owners[start]] = names[rows[ranks[rows].argmin(0)], columns]
    return found


def fingerprints(*texts: Column, samples: int = SAMPLES) -> Column:
    """Fingerprints of one or more texts of a row, as an array of binaries.

    Each has four bytes per sample.  Equal texts have equal
    fingerprints; A to Z count as a to z.  NULL texts and those without a word
    have an empty one.  Texts of one row share most of the work if they share
    most words."""
    batch_words = 1 << 18

    @F.arrow_udf(T.ArrayType(T.BinaryType()))
    def sampled(*columns: pa.Array) -> pa.Array:
        offsets = [c.offsets.to_numpy().astype(np.int64) for c in columns]
        values = [c.values.to_numpy().view(np.uint64) for c in columns]
        rows, start, out = len(columns[0]), 0, []
        while start < rows:  # as many rows at a time as memory should hold
            stop = max(start + 1, int(np.searchsorted(offsets[0], offsets[0][start] + batch_words, "right")) - 1)
            parts = [v[o[start]:o[stop]] for v, o in zip(values, offsets)]
            ends = np.cumsum(np.concatenate([np.diff(o[start:stop + 1]) for o in offsets]))
            found = signatures(np.concatenate(parts), ends, samples)
            written = [b"" if x is None else x.tobytes() for x in found]
            out += zip(*[written[k:k + stop - start] for k in range(0, len(written), stop - start)])
            start = stop
        return pa.array([list(x) for x in out], pa.list_(pa.binary()))

    return sampled(*[word_hashes(ascii_lower(text)) for text in texts])


def likeness(left: Column, right: Column, samples: int = SAMPLES) -> Column:
    """Share of equal samples, the estimate of the texts' similarity.

    Two empty fingerprints are alike (1), an empty and a full one aren't (0)."""
    places = F.sequence(F.lit(0), F.lit(samples - 1))

    def sample(x: Column, k: Column) -> Column:
        return F.substring(x, k * _BYTES + 1, F.lit(_BYTES))

    same = F.size(F.filter(places, lambda k: sample(left, k) == sample(right, k))) / F.lit(float(samples))
    return F.when(left == right, 1.0).when((F.length(left) == 0) | (F.length(right) == 0), 0.0).otherwise(same)
