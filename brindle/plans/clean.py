"""The registry as one clean table: breeds, sex and birth year in a single spelling."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brindle import session
from brindle.functions.text import tidy_and_key, trimmed
from brindle.sources import sinks, tables

BREEDS = ["breed1", "breed2"]
# The spelling table goes to every task up to this many bytes of text.
BROADCAST_BYTES = 64 << 20


def breed_spellings(registry: DataFrame) -> DataFrame:
    """Every breed spelling (``spelling``) and what replaces it (``standard``).

    Spellings that differ only in white space, case, accents or Unicode form are one
    breed.  Its most frequent tidy spelling stands for all, counted over both columns
    and each entry once; on ties the first in code-point order.  Blank text is
    replaced by NULL."""
    entries = registry.select("entry_id", *BREEDS).dropDuplicates(["entry_id"])
    counts = (entries.select(F.explode(F.array(*BREEDS)).alias("spelling")).where("spelling IS NOT NULL")
              .groupBy("spelling").agg(F.count("*").alias("seen")))
    keyed = counts.withColumn("text", tidy_and_key(F.col("spelling"))).select("spelling", "seen", "text.*")
    tidy = keyed.groupBy("key", "tidy").agg(F.sum("seen").alias("seen"))
    commonest = tidy.groupBy("key").agg(F.min_by("tidy", F.struct(-F.col("seen"), "tidy")).alias("standard"))
    return keyed.join(commonest, "key").select("spelling", F.nullif("standard", F.lit("")).alias("standard"))


def standardized(registry: DataFrame, path: str) -> DataFrame:
    """Write the clean registry below ``path``, every entry once, beside its table of
    breed spellings.

    dog_sex becomes 'm', 'f' or NULL, and birth_year a number if it is four digits."""
    spellings = sinks.write_table(breed_spellings(registry), os.path.join(path, "breed_spellings"))
    size = spellings.agg(F.sum(F.octet_length("spelling") + F.coalesce(F.octet_length("standard"), F.lit(0)) + 32)).first()[0]
    if (size or 0) <= BROADCAST_BYTES:
        spellings = F.broadcast(spellings)
    rows = registry.dropDuplicates(["entry_id"])
    for breed in BREEDS:
        found = spellings.select(F.col("spelling").alias(breed), F.col("standard").alias(f"{breed}_standard"))
        rows = rows.join(found, breed, "left")
    sex, year = F.lower(trimmed(F.col("dog_sex"))), trimmed(F.col("birth_year").cast("string"))
    changed = {
        "breed1": F.col("breed1_standard"), "breed2": F.col("breed2_standard"), "dog_sex": F.when(sex.isin("m", "f"), sex),
        "birth_year": F.when(year.rlike(r"^[0-9]{4}\z"), year.try_cast("int")).cast("int")}
    clean = rows.select(*[changed[c].alias(c) if c in changed else F.col(c) for c in registry.columns])
    return sinks.write_table(clean, os.path.join(path, "registry"))


def standardized_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every registry entry once, with breeds, sex and birth year in a single spelling."""
    registry = tables.registry(spark, data_dir).select(tables.REGISTRY_COLUMNS)
    return standardized(registry, session.new_output_path(spark, "registry_standardized"))
