"""Row validation, de-duplication and the current-row merge."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Owner age bands accepted by the registry schema, in order.
AGE_BANDS = ["11-20", "21-30", "31-40", "41-50", "51-60", "61-70", "71-80", "81-90", "91-100"]


def first_failure(rules: list[tuple[str, Column]]) -> Column:
    """Name of the first rule whose failure condition is TRUE, else NULL."""
    out = None
    for name, failed in rules:
        cond = F.coalesce(failed, F.lit(False))
        out = F.when(cond, F.lit(name)) if out is None else out.when(cond, F.lit(name))
    return out


def registry_rules() -> list[tuple[str, Column]]:
    """Failure conditions of the registry's basic rules, in check order."""
    year = F.col("birth_year")
    year_ok = (year.rlike(r"^[0-9]{4}\z")
               & (year.try_cast("int") >= 1990)
               & (year.try_cast("int") <= F.year("snapshot_date")))
    return [
        ("owner_missing", F.col("owner_id").isNull()),
        ("sex_invalid", ~F.coalesce(F.col("dog_sex").isin("m", "f"), F.lit(False))),
        ("birth_year_invalid", ~F.coalesce(year_ok, F.lit(False))),
        ("breed_missing", F.col("breed1").isNull() & F.col("breed2").isNull()),
        ("age_band_invalid", F.col("owner_age_band").isNotNull() & ~F.col("owner_age_band").isin(AGE_BANDS)),
    ]


def cereal_rules(features: list[str]) -> list[tuple[str, Column]]:
    """Failure conditions for rows a rating model can use, in check order."""
    missing = F.lit(False)
    for c in features:
        missing = missing | F.col(c).isNull()
    return [
        ("feature_missing", missing),
        ("rating_missing", F.col("rating").isNull()),
        ("type_invalid", ~F.coalesce(F.col("type").isin("C", "H"), F.lit(False))),
        ("shelf_invalid", ~F.coalesce(F.col("shelf").isin(1, 2, 3), F.lit(False))),
    ]


def tag_rows(df: DataFrame, rules: list[tuple[str, Column]]) -> DataFrame:
    """Add ``reason`` (first failing rule or NULL) and ``valid``."""
    return df.withColumn("reason", first_failure(rules)).withColumn("valid", F.col("reason").isNull())


def distinct_rows(df: DataFrame) -> DataFrame:
    """Each distinct row once; NULL equals NULL.  The aggregation removes
    copies inside each map task before the shuffle."""
    return df.distinct()


def latest_per_key(df: DataFrame, key: str, order: list[str], *, date_col: str = "snapshot_date") -> DataFrame:
    """One row per key: the row greatest by ``order`` (later columns break
    ties), plus the key's earliest ``date_col`` and its distinct dates.

    A single group-by with ``max(struct)``: partial aggregation keeps only
    one candidate per key and map task, so a key with very many rows costs
    no more than any other.
    """
    rest = [c for c in df.columns if c not in order and c != key]
    reduced = df.groupBy(key).agg(
        F.max(F.struct(*order, *rest)).alias("_latest"),
        F.min(date_col).alias("first_snapshot"),
        F.array_sort(F.collect_set(date_col)).alias("snapshot_dates"))
    return reduced.select(key, *[F.col(f"_latest.{c}").alias(c) for c in order + rest],
                          "first_snapshot", "snapshot_dates")


def merge_latest(current: DataFrame, incoming: DataFrame, key: str, order: list[str]) -> DataFrame:
    """Merge two outputs of :func:`latest_per_key`; merging the same input
    again gives the same table."""
    both = current.unionByName(incoming)
    value_cols = [c for c in both.columns if c not in (key, "first_snapshot", "snapshot_dates")]
    rest = [c for c in value_cols if c not in order]
    merged = both.groupBy(key).agg(
        F.max(F.struct(*order, *rest)).alias("_latest"),
        F.min("first_snapshot").alias("first_snapshot"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("snapshot_dates")))).alias("snapshot_dates"))
    return merged.select(key, *[F.col(f"_latest.{c}").alias(c) for c in order + rest],
                         "first_snapshot", "snapshot_dates")
