"""Repeatable hash of a key, used for splits and sampling.

``h(seed, k)`` is the first eight hex digits of ``md5('<seed>:<k>')`` read
as an unsigned 32-bit number.  It depends only on the key, so a split
made from it does not change with partitioning, row order or retries,
and any SQL engine with md5 can reproduce it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPLIT_BUCKETS = 10000


def key_hash(key: Column | str, seed: str = "42") -> Column:
    """Unsigned 32-bit hash of ``seed + ':' + key`` as a bigint."""
    k = F.col(key) if isinstance(key, str) else key
    text = F.concat(F.lit(f"{seed}:"), k.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def split_bucket(key: Column | str, seed: str = "42") -> Column:
    """Bucket 0..9999 of the key's hash."""
    return key_hash(key, seed) % F.lit(SPLIT_BUCKETS)


def side_by_weight(key: Column | str, train_fraction: float = 0.8, seed: str = "42") -> Column:
    """'train' when the key's bucket falls below ``train_fraction``, else 'test'."""
    cut = int(round(train_fraction * SPLIT_BUCKETS))
    return F.when(split_bucket(key, seed) < F.lit(cut), F.lit("train")).otherwise(F.lit("test"))
