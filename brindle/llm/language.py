"""Language identification from character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brindle.llm import ftrl

FEATURES = 1 << 13
UNKNOWN = "und"


@cache
def _letters() -> np.ndarray:
    """For each code below 65,536 itself if it is a letter, otherwise a blank."""
    return np.array([k if chr(k).isalpha() else 32 for k in range(1 << 16)], np.uint32)


def ngram_counts(text: str) -> np.ndarray | None:
    """How often each hashed run of one to three characters occurs, whatever the
    case; anything but a letter counts as a blank.  None without a letter."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    rare = codes >= 1 << 16
    codes = np.where(rare, codes, _letters()[codes & 0xFFFF])
    codes[rare] = [k if chr(k).isalpha() else 32 for k in codes[rare].tolist()]
    if not (codes != 32).any():
        return None
    codes = np.concatenate([[32], codes, [32]]).astype(np.uint32)
    ones = codes * np.uint32(0x9E3779B1)
    twos = (ones[:-1] ^ codes[1:]) * np.uint32(0x85EBCA6B)
    threes = (twos[:-1] ^ codes[2:]) * np.uint32(0xC2B2AE35)
    return np.bincount(np.concatenate([ones, twos, threes]) >> np.uint32(19), minlength=FEATURES)


def weighted(counts: np.ndarray, rarity: np.ndarray) -> ftrl.Features:
    """TF-IDF values of length one."""
    at = np.flatnonzero(counts)
    values = np.log1p(counts[at]) * rarity[at]
    return at, values / max(float(np.sqrt(values @ values)), 1e-9)


def document_frequencies(texts: DataFrame) -> tuple[int, np.ndarray]:
    """Over all rows of the single column: texts with a letter, and how many of
    them hold each feature."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(FEATURES + 1, np.int64)
        for batch in batches:
            for text in batch.column(0):
                counts = ngram_counts(text.as_py() or "")
                if counts is not None:
                    total[:FEATURES] += counts > 0
                    total[FEATURES] += 1
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(FEATURES + 1)), pa.array(total)], ["feature", "n"])

    found = np.zeros(FEATURES + 1)
    for feature, n in texts.mapInArrow(counted, "feature long, n long").groupBy("feature").agg(F.sum("n")).collect():
        found[feature] = n
    return int(found[FEATURES]), found[:FEATURES]


class LanguageModel:
    """A trained classifier with its feature weights; None before any training text."""

    def __init__(self, classifier: ftrl.TextClassifier | None, rarity: np.ndarray):
        self.classifier, self.rarity = classifier, rarity

    def predict(self, text: str | None) -> tuple[str, float]:
        counts = ngram_counts(text or "")
        if counts is None or self.classifier is None:
            return UNKNOWN, 0.0
        chances = self.classifier.probabilities(weighted(counts, self.rarity))
        best = int(chances.argmax())
        return self.classifier.classes[best], float(chances[best])


def fit_languages(df: DataFrame, key: str, text: str, language: str, *, max_texts: int = 2000) -> LanguageModel:
    """Learn the values of ``language`` from the rows that have one.

    Feature frequencies cover all these rows.  The classifier itself is fitted
    on at most ``max_texts`` of them, picked by a hash of ``key``."""
    known = df.where(F.col(language).isNotNull() & F.col(text).isNotNull())
    texts, frequencies = document_frequencies(known.select(text))
    rarity = np.log((1 + texts) / (1 + frequencies)) + 1
    picked = known.select(key).orderBy(F.xxhash64(key), key).limit(max_texts)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(k, c, ngram_counts(t)) for k, t, c in zip(*[x.to_pylist() for x in batch.columns])]
            rows = [(k, c, np.flatnonzero(x), x[x > 0]) for k, c, x in rows if x is not None]
            columns = list(zip(*rows)) or [()] * 4
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, t) for x, t in zip(columns, [pa.int64(), pa.string(), pa.list_(pa.int64()), pa.list_(pa.int64())])],
                ["key", "language", "at", "n"])

    sample = known.select(F.col(key).cast("long").alias(key), text, language).join(F.broadcast(picked), key)
    rows = sorted(sample.mapInArrow(features, "key long, language string, at array<long>, n array<long>").collect())
    if not rows:
        return LanguageModel(None, rarity)
    vectors = []
    for row in rows:
        counts = np.zeros(FEATURES, np.int64)
        counts[row.at] = row.n
        vectors.append(weighted(counts, rarity))
    return LanguageModel(ftrl.fit(vectors, [row.language for row in rows], FEATURES), rarity)


def predicted_language(text: Column, model: LanguageModel) -> Column:
    """A struct of ``language`` and ``score`` (0 to 1); ``und`` and 0 for NULL
    texts and those without a letter."""
    @F.arrow_udf("struct<language:string,score:double>")
    def predicted(texts: pa.Array) -> pa.Array:
        found = [model.predict(text.as_py()) for text in texts]
        return pa.array([{"language": a, "score": b} for a, b in found],
                        pa.struct([("language", pa.string()), ("score", pa.float64())]))

    return predicted(text)
