"""Finding secrets: known forms, and strings that look random.

Known forms are assignments to a password-like name, cloud access keys and
long hexadecimal runs.  Beyond them every long unbroken string is tested for
randomness in the encoding it seems to have: are its characters evenly used,
do high and low ones alternate by chance, are neighbours uncorrelated?  How
often prose passes the same tests at the same length is counted over all words of
the table, and the threshold keeps the share of false finds below a set rate.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brindle.llm.text import in_parts

KINDS = ["assign", "access", "hex", "random"]
ASSIGNMENT = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
# Unbroken strings; the look-behind keeps the search from starting inside one.
UNBROKEN = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}")

ALPHABETS = [
    "0123456789",
    "0123456789abcdef",
    "0123456789ABCDEF",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz",
    "+/-_0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz",
]
_PLACES = [{c: k for k, c in enumerate(a)} for a in ALPHABETS]
_SETS = [frozenset(a) for a in ALPHABETS]
# Lengths from which prose and candidates are compared with each other.
LENGTHS = (20, 26, 32, 40, 64)
BINS = 80
# Strings of prose that are scored at once, and bytes of text whose prose is joined at once.
BLOCK, PART = 1 << 13, 1 << 20

# For every byte: the alphabets that hold it, as bits, and its place in each.
_HELD = np.array([sum((chr(b) in a) << k for k, a in enumerate(ALPHABETS)) for b in range(256)], np.uint8)
_CODES = np.array([[p.get(chr(b), 0) for b in range(256)] for p in _PLACES], np.float32)
_LETTER = np.array([chr(b).isalpha() and b < 128 for b in range(256)])


def _tail(z: float) -> float:
    """Chance that a normal number is larger than ``z``."""
    return max(0.5 * math.erfc(z / math.sqrt(2)), 1e-300)


def evidence(token: str) -> float:
    """Evidence against randomness, Fisher's sum over three tests; random
    strings score around 6, prose far higher."""
    used = set(token)
    places = next((p for p, s in zip(_PLACES, _SETS) if used <= s), _PLACES[-1])
    codes, size, n = [places.get(c, 0) for c in token], len(places), len(token)
    # Chi-squared test for even use, by its cube-root normal approximation.
    uneven = size / n * sum(c * c for c in Counter(codes).values()) - n
    spread = 2 / (9 * (size - 1))
    even = _tail(((uneven / (size - 1)) ** (1 / 3) - 1 + spread) / math.sqrt(spread))
    # Runs of codes in the alphabet's upper and lower half.
    high = [2 * c >= size for c in codes]
    above = sum(high)
    below, runs = n - above, 1 + sum(a != b for a, b in zip(high, high[1:]))
    expected = 1 + 2 * above * below / n
    variance = (expected - 1) * (expected - 2) / (n - 1)
    chance = 2 * _tail(abs(runs - expected) / math.sqrt(variance)) if variance > 0 else 1e-12
    # Correlation of neighbours.
    mean = sum(codes) / n
    around = [c - mean for c in codes]
    power = sum(x * x for x in around)
    serial = 2 * _tail(abs(sum(a * b for a, b in zip(around, around[1:]))) / power * math.sqrt(n)) if power else 1e-12
    return -2 * (math.log(even) + math.log(min(1, chance)) + math.log(min(1, serial)))


def _tails(z: np.ndarray) -> np.ndarray:
    return np.maximum([0.5 * math.erfc(x) for x in (z / math.sqrt(2)).tolist()], 1e-300)


def evidence_of_all(strings: np.ndarray) -> np.ndarray:
    """``evidence`` of every row of a matrix of ASCII codes."""
    held = np.bitwise_and.reduce(_HELD[strings], axis=1)
    out, n = np.empty(len(strings)), strings.shape[1]
    for bits in np.unique(held):
        rows = np.flatnonzero(held == bits)
        alphabet = (int(bits) & -int(bits)).bit_length() - 1  # the first that holds all, else the last
        codes, size = _CODES[alphabet][strings[rows]], len(ALPHABETS[alphabet])
        cells = codes.astype(np.int64) + size * np.arange(len(rows))[:, None]
        counts = np.bincount(cells.ravel(), minlength=size * len(rows)).reshape(-1, size)
        uneven = size / n * np.einsum("ij,ij->i", counts, counts) - n
        spread = 2 / (9 * (size - 1))
        even = _tails(((uneven / (size - 1)) ** (1 / 3) - 1 + spread) / math.sqrt(spread))
        high = 2 * codes >= size
        above = high.sum(1)
        runs = 1 + (high[:, 1:] != high[:, :-1]).sum(1)
        expected = 1 + 2 * above * (n - above) / n
        variance = (expected - 1) * (expected - 2) / (n - 1)
        varied = variance > 0
        chance = np.where(varied, 2 * _tails(np.abs(runs - expected) / np.sqrt(np.where(varied, variance, 1))), 1e-12)
        # Sums of whole numbers, exact in single precision.
        total, power = codes.sum(1).astype(float), np.einsum("ij,ij->i", codes, codes).astype(float)
        mean = total / n
        power -= total * mean
        serial = np.einsum("ij,ij->i", codes[:, 1:], codes[:, :-1]) - mean * (2 * total - codes[:, 0] - codes[:, -1]) + (n - 1) * mean ** 2
        same = (codes == codes[:, :1]).all(1)
        serial = np.where(same, 1e-12, 2 * _tails(np.abs(serial) / np.where(same, 1, power) * math.sqrt(n)))
        out[rows] = -2 * (np.log(even) + np.log(np.minimum(1, chance)) + np.log(np.minimum(1, serial)))
    return out


def length_class(n: int) -> int:
    return sum(n >= x for x in LENGTHS) - 1


def _bin(score: float) -> int:
    return min(BINS - 1, int(score))


def known_forms(text: str, strings: list[re.Match]) -> list[tuple[int, int, int]]:
    """Start, kind and end of each known form; ``strings`` are the unbroken ones."""
    found, lowered = [], text.lower()
    if any(word in lowered for word in ("passw", "secret", "token", "api")):
        found += [(m.start(), 0, m.end()) for m in ASSIGNMENT.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS_KEY.finditer(text) if len(m[0]) >= 20]
    for s in strings:
        found += [(m.start(), 2, m.end()) for m in HEX.finditer(text, s.start(), s.end()) if m.end() - m.start() >= 24]
    return found


def prose_counts(texts: list[str]) -> np.ndarray:
    """How many strings of prose have which evidence, per length class.

    The words of a text outside its unbroken strings are written together and cut
    into strings without gaps, once per length; the last one ends with the text."""
    joined = [np.frombuffer(UNBROKEN.sub(" ", t).encode("ascii", "replace"), np.uint8) for t in texts]
    joined = [letters[_LETTER[letters]] for letters in joined]
    ends = np.cumsum([0, *map(len, joined)])
    data, counts = np.concatenate([np.empty(0, np.uint8), *joined]), np.zeros((len(LENGTHS), BINS), np.int64)
    for k, length in enumerate(LENGTHS):
        starts = [np.append(np.arange(a, b - length, length), b - length) for a, b in zip(ends, ends[1:]) if b - a >= length]
        starts = np.concatenate([np.empty(0, np.int64), *starts])
        for at in range(0, len(starts), BLOCK):
            scores = evidence_of_all(data[starts[at:at + BLOCK, None] + np.arange(length)])
            counts[k] += np.bincount(np.minimum(scores.astype(np.int64), BINS - 1), minlength=BINS)
    return counts


def scan(text: str) -> list[tuple[int, int, int, int, int]]:
    """Start, kind, end, length class and bin of evidence of each span, in order; the
    last two are -1 for known forms."""
    strings = list(UNBROKEN.finditer(text))
    spans = [(start, kind, end, -1, -1) for start, kind, end in known_forms(text, strings)]
    spans += [(s.start(), 3, s.end(), length_class(len(s[0])), _bin(evidence(s[0]))) for s in strings]
    return sorted(spans, key=lambda s: s[:2])


def _counts_of_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Evidence of prose and of unbroken strings, over all texts of a task."""
    counts = np.zeros((2, len(LENGTHS), BINS), np.int64)
    for part in (part for batch in batches for part in in_parts(batch.column(0), PART)):
        texts = [t for t in part.to_pylist() if t]
        counts[0] += prose_counts(texts)
        for text in texts:
            for s in UNBROKEN.finditer(text):
                counts[1, length_class(len(s[0])), _bin(evidence(s[0]))] += 1
    cells = np.nonzero(counts)
    yield pa.RecordBatch.from_arrays(
        [pa.array(x.astype(np.int32)) for x in cells] + [pa.array(counts[cells])], ["candidate", "length_class", "bin", "n"])


def thresholds(candidates: dict[tuple[int, int], int], prose: dict[tuple[int, int], int], rate: float) -> list[int]:
    """The highest accepted bin of evidence per length class, -1 for none.

    A candidate's p-value is the share of prose of its length class with no more
    evidence.  Benjamini and Hochberg's rule over all candidates sets the limit."""
    values = {}
    for c in range(len(LENGTHS)):
        total, seen = sum(n for (k, _), n in prose.items() if k == c), 0
        for b in range(BINS):
            seen += prose.get((c, b), 0)
            values[c, b] = (1 + seen) / (1 + total)
    ordered = sorted(candidates, key=lambda x: (values[x], x))
    total, seen, limit = sum(candidates.values()), 0, -1.0
    for k, cell in enumerate(ordered):
        seen += candidates[cell]
        if (k + 1 == len(ordered) or values[ordered[k + 1]] > values[cell]) and values[cell] <= rate * seen / total:
            limit = values[cell]
    return [max((b for b in range(BINS) if values[c, b] <= limit), default=-1) for c in range(len(LENGTHS))]


def with_secrets(df: DataFrame, text: str, *, false_finds: float = 0.05) -> DataFrame:
    """Add ``secrets``: an array of (start, kind, end) in code points, by start.

    ``kind`` is a place in ``KINDS``, ``end`` is exclusive; finds of different
    kinds may overlap.  At most about ``false_finds`` of the random strings
    found are prose.  What prose looks like is learned from the table's own words in
    Latin letters, so a table without such words yields known forms only.  NULL and
    empty texts hold no secret.  An input column named ``secrets`` is replaced."""
    texts = F.col(f"`{text}`")
    counted = df.select(texts).mapInArrow(_counts_of_task, "candidate int, length_class int, bin int, n long")
    counts: list[dict[tuple[int, int], int]] = [{}, {}]
    for candidate, *cell, n in counted.groupBy("candidate", "length_class", "bin").agg(F.sum("n")).collect():
        counts[candidate][tuple(cell)] = n
    limits = thresholds(counts[1], counts[0], false_finds)

    @F.arrow_udf("array<struct<start:int,kind:int,end:int>>")
    def found(values: pa.Array) -> pa.Array:
        rows = [[dict(start=start, kind=kind, end=end) for start, kind, end, size, score in scan(value.as_py() or "")
                 if score < 0 or score <= limits[size]] for value in values]
        return pa.array(rows, pa.list_(pa.struct([(n, pa.int32()) for n in ("start", "kind", "end")])))

    return df.withColumn("secrets", found(texts))


def without_secrets(text: Column, secrets: Column, mark: str = "<secret>") -> Column:
    """The text with every find replaced by ``mark``, overlapping ones by one."""
    start = F.struct(F.lit("").alias("done"), F.lit(0).alias("at"))

    def step(state: Column, s: Column) -> Column:
        before = F.substring(text, state["at"] + 1, F.greatest(s["start"] - state["at"], F.lit(0)))
        new = F.when(s["start"] >= state["at"], F.concat(before, F.lit(mark))).otherwise(F.lit(""))
        return F.struct(F.concat(state["done"], new).alias("done"), F.greatest(state["at"], s["end"]).alias("at"))

    cut = F.aggregate(secrets, start, step, lambda state: F.concat(
        state["done"], F.substring(text, state["at"] + 1, F.char_length(text))))
    return F.when(F.size(secrets) > 0, cut).otherwise(text)
