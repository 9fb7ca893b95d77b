"""Registry counts that anyone may read: no figure is about fewer than five owners."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brindle import session
from brindle.sources import sinks, tables

# From the finest grouping on, the last of these is dropped in each round.
ATTRIBUTES = ["owner_age_band", "district", "breed1"]
FEWEST_OWNERS = 5


def released_groups(registry: DataFrame, path: str) -> DataFrame:
    """Row and owner counts per snapshot, as fine as ``FEWEST_OWNERS`` allows.

    Round 1 groups a snapshot's entries by all ``ATTRIBUTES``.  Groups with too few
    distinct owners are left for the next round, which groups by one attribute less;
    the last puts all that is left together.  What is too small even then is withheld.
    NULL is a value like any other, but NULL owners don't count as owners.

    Entries are counted per group and owner first, so later rounds read far fewer rows."""
    entries = registry.select("entry_id", "snapshot_date", *ATTRIBUTES, "owner_id").dropDuplicates(["entry_id"])
    left = sinks.write_table(
        entries.groupBy("snapshot_date", *ATTRIBUTES, "owner_id").agg(F.count("*").alias("rows")), os.path.join(path, "owners"))
    released = []
    for number in range(1, len(ATTRIBUTES) + 2):
        kept = ATTRIBUTES[:len(ATTRIBUTES) + 1 - number]
        keys = ["snapshot_date", *kept]
        groups = sinks.write_table(
            left.groupBy(*keys).agg(F.sum("rows").alias("rows"), F.count_distinct("owner_id").alias("owners")),
            os.path.join(path, f"round-{number}"))
        released.append(groups.where(F.col("owners") >= FEWEST_OWNERS).select(
            "snapshot_date", F.lit(number).alias("round"),
            *[F.col(c) if c in kept else F.lit(None).cast(registry.schema[c].dataType).alias(c) for c in ATTRIBUTES],
            "rows", "owners"))
        small = groups.where(F.col("owners") < FEWEST_OWNERS).select(*[F.col(c).alias(f"small_{c}") for c in keys])
        same = [F.col(c).eqNullSafe(F.col(f"small_{c}")) for c in keys]
        left = left.join(small, same, "left_semi")
    out = released[0]
    for groups in released[1:]:
        out = out.unionByName(groups)
    return out


def public_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """The released groups, also written as CSV files with a header."""
    path = session.new_output_path(spark, "registry_release")
    groups = sinks.write_table(released_groups(tables.registry(spark, data_dir), path), os.path.join(path, "groups"))
    sinks.write_csv(groups, os.path.join(path, "csv"))
    return groups


PUBLIC_RELEASE_SQL = """
WITH e AS (SELECT DISTINCT ON (entry_id) * FROM dog_registry),
a AS (SELECT *, count(DISTINCT owner_id) OVER (PARTITION BY snapshot_date, owner_age_band, district, breed1) AS n1 FROM e),
b AS (SELECT *, count(DISTINCT owner_id) OVER (PARTITION BY snapshot_date, owner_age_band, district) AS n2 FROM a WHERE n1 < 5),
c AS (SELECT *, count(DISTINCT owner_id) OVER (PARTITION BY snapshot_date, owner_age_band) AS n3 FROM b WHERE n2 < 5),
d AS (SELECT *, count(DISTINCT owner_id) OVER (PARTITION BY snapshot_date) AS n4 FROM c WHERE n3 < 5)
SELECT snapshot_date, 1 AS round, owner_age_band, district, breed1, count(*) AS rows, count(DISTINCT owner_id) AS owners
FROM a WHERE n1 >= 5 GROUP BY ALL
UNION ALL SELECT snapshot_date, 2, owner_age_band, district, NULL, count(*), count(DISTINCT owner_id) FROM b WHERE n2 >= 5 GROUP BY ALL
UNION ALL SELECT snapshot_date, 3, owner_age_band, NULL, NULL, count(*), count(DISTINCT owner_id) FROM c WHERE n3 >= 5 GROUP BY ALL
UNION ALL SELECT snapshot_date, 4, NULL, NULL, NULL, count(*), count(DISTINCT owner_id) FROM d WHERE n4 >= 5 GROUP BY ALL
"""
