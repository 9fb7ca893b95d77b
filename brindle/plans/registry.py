"""Registry profiling jobs: owner group sizes, pure-breed shares, counts.

The dog registry has one row per dog and yearly snapshot, exact re-sent
copies included.  Owners are accounts that hold many dogs; one shelter
account can hold a large share of all rows, so every owner-level step
uses the skew-safe operators of :mod:`brindle.operators.aggregates`.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brindle import session
from brindle.functions.predicates import sole_value
from brindle.functions.text import spelling_key, text_key
from brindle.operators import aggregates as agg
from brindle.operators import relational as rel
from brindle.operators.encoding import BROADCAST_MAX_CODES
from brindle.operators.quantiles import weighted_quantiles_small
from brindle.sources import sinks, tables

# Breeds whose pure-breed share the registry profile reports.
PROFILE_BREEDS = ["Labrador Retriever", "Chihuahua"]


def profile_rows(rows: DataFrame, work_path: str, *, owner_col: str = "owner_id",
                 year_col: str = "birth_year") -> DataFrame:
    """The registry profile of any table with the registry's columns.

    Renames ``year_col`` to ``gj``, attaches ``dogs_per_owner`` to each row
    with an owner, writes those enriched rows to ``work_path`` and computes
    from them: rows_owned, the row-weighted summary of dogs_per_owner
    (min, exact quartiles, max, mean, sample stddev) and the pure-breed
    counts, each share taken over all input rows.
    """
    counts = rows.agg(F.count(F.lit(1)).alias("t"), F.count(owner_col).alias("o")).first()
    total = counts["t"]
    renamed = rel.rename_column(rows, year_col, "gj")
    enriched = agg.attach_group_count(renamed, owner_col, "dogs_per_owner", n_rows=counts["o"])
    kept = sinks.write_table(enriched, work_path)
    n = F.col("dogs_per_owner")
    stats = kept.agg(
        F.count(F.lit(1)).cast("bigint").alias("rows_owned"),
        F.min(n).cast("bigint").alias("n_min"), F.max(n).cast("bigint").alias("n_max"),
        F.avg(n.cast("double")).alias("n_mean"), F.stddev_samp(n.cast("double")).alias("n_stddev"),
        *[F.count_if(sole_value(v)).cast("bigint").alias(f"_pure{i}") for i, v in enumerate(PROFILE_BREEDS)])
    # Row-weighted quartiles of n: rank the distinct sizes, each weighted by
    # its number of rows (at most sqrt(2 * rows) distinct sizes exist).
    sizes = kept.groupBy("dogs_per_owner").agg(F.count(F.lit(1)).alias("_rows"))
    q = weighted_quantiles_small(sizes, "dogs_per_owner", "_rows", [0.25, 0.5, 0.75]).first()
    out = stats.select(
        F.lit(total).cast("bigint").alias("rows_total"), "*",
        *[F.lit(q[f"q{i}"]).cast("bigint").alias(name) for i, name in enumerate(("n_p25", "n_p50", "n_p75"))])
    return out.select(
        "rows_total", "rows_owned", "n_min", "n_p25", "n_p50", "n_p75", "n_max", "n_mean", "n_stddev",
        F.col("_pure0").alias("labrador_rows"), agg.percent(F.col("_pure0"), F.col("rows_total")).alias("labrador_pct"),
        F.col("_pure1").alias("chihuahua_rows"), agg.percent(F.col("_pure1"), F.col("rows_total")).alias("chihuahua_pct"))


def profile_by_choice(rows: DataFrame, group_columns: list[str], breeds: list[str]) -> DataFrame:
    """Group sizes and pure-breed shares for chosen columns and breeds.

    One row per group column and breed.  Rows without a value in the column are
    left out of all but ``rows_total``.  ``n_mean`` and ``n_max`` summarise, row by
    row, how many rows share the row's value; they follow from the group sizes,
    so nothing is joined back to the rows."""
    parts = []
    for column in group_columns:
        per_value = rows.groupBy(column).agg(
            F.count(F.lit(1)).alias("n"), *[F.count_if(sole_value(b)).alias(f"pure{i}") for i, b in enumerate(breeds)])
        kept = F.col(column).isNotNull()
        summary = per_value.agg(
            F.coalesce(F.sum("n"), F.lit(0)).alias("rows_total"),
            F.coalesce(F.sum(F.when(kept, F.col("n"))), F.lit(0)).alias("rows_kept"),
            F.sum(F.when(kept, F.col("n").cast("double") * F.col("n"))).alias("squares"),
            F.max(F.when(kept, F.col("n"))).alias("n_max"),
            F.array(*[F.struct(F.lit(b).alias("breed"), F.coalesce(F.sum(F.when(kept, F.col(f"pure{i}"))), F.lit(0)).alias("pure"))
                      for i, b in enumerate(breeds)]).alias("found"))
        parts.append(summary.withColumn("found", F.explode("found")).select(
            F.lit(column).alias("group_column"), F.col("found.breed").alias("breed"), "rows_total", "rows_kept",
            F.try_divide("squares", "rows_kept").alias("n_mean"), "n_max", F.col("found.pure").alias("pure_rows"),
            F.try_divide(100.0 * F.col("found.pure"), F.col("rows_total")).alias("pct")))
    return reduce(DataFrame.union, parts)


def registry_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attach dogs per owner, summarise it, report Labrador and Chihuahua shares."""
    return profile_rows(tables.registry(spark, data_dir), session.new_output_path(spark, "registry_enriched"))


def owner_counts_attached(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each registry row with an owner, with that owner's total row count."""
    df = tables.registry(spark, data_dir)
    out = agg.attach_group_count(df.select("entry_id", "owner_id", "snapshot_date"), "owner_id", "dogs_per_owner")
    return out.select("entry_id", "owner_id", "snapshot_date", "dogs_per_owner")


def pure_breed_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pure Labrador / Chihuahua rows among rows with an owner, as a share of all rows."""
    df = tables.registry(spark, data_dir)
    return agg.share_of_total(df, PROFILE_BREEDS, F.col("owner_id").isNotNull())


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct owners, dogs and age-band classes."""
    df = tables.registry(spark, data_dir)
    return df.agg(F.count_distinct("owner_id").cast("bigint").alias("owners"),
                  F.count_distinct("dog_id").cast("bigint").alias("dogs"),
                  F.count_distinct("owner_age_band").cast("bigint").alias("classes"))


def distinct_counts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog++ distinct owners and dogs (relative error about 2 %)."""
    df = tables.registry(spark, data_dir)
    return df.agg(F.approx_count_distinct("owner_id", 0.02).cast("bigint").alias("owners"),
                  F.approx_count_distinct("dog_id", 0.02).cast("bigint").alias("dogs"))


def rows_per_owner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per owner, NULL owner as one group."""
    return agg.group_count(tables.registry(spark, data_dir), "owner_id", "rows").select(
        "owner_id", F.col("rows").cast("bigint"))


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """All rows, rows with an owner, labelled rows and distinct entry ids."""
    df = tables.registry(spark, data_dir)
    return df.agg(F.count(F.lit(1)).cast("bigint").alias("rows"),
                  F.count("owner_id").cast("bigint").alias("owned_rows"),
                  F.count("owner_age_band").cast("bigint").alias("labelled_rows"),
                  F.count_distinct("entry_id").cast("bigint").alias("distinct_rows"))


def owner_size_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many owners have exactly n rows."""
    return agg.group_size_histogram(tables.registry(spark, data_dir), "owner_id")


def all_breed_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pure-breed rows and share for every breed value that occurs."""
    return agg.breed_shares(tables.registry(spark, data_dir))


def profile_by(df: DataFrame, group_col: str) -> DataFrame:
    """The registry profile per value of ``group_col`` (NULL is a group).

    The per-owner sizes are only needed as sums over owners (sum n^2 / sum n
    and max n), so they come from a (group, owner) group-by instead of a
    join back to the rows.
    """
    per_group = df.groupBy(group_col).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows_total"),
        F.count("owner_id").cast("bigint").alias("rows_owned"),
        *[F.count_if(F.col("owner_id").isNotNull() & sole_value(v)).alias(f"_pure{i}")
          for i, v in enumerate(PROFILE_BREEDS)])
    sizes = (df.where(F.col("owner_id").isNotNull()).groupBy(group_col, "owner_id")
             .agg(F.count(F.lit(1)).alias("c"))
             .groupBy(group_col)
             .agg(F.try_divide(F.sum(F.col("c") * F.col("c")).cast("double"), F.sum("c").cast("double")).alias("n_mean"),
                  F.max("c").cast("bigint").alias("n_max")))
    out = per_group.join(sizes, per_group[group_col].eqNullSafe(sizes[group_col]), "left").drop(sizes[group_col])
    return out.select(
        group_col, "rows_total", "rows_owned", "n_mean", "n_max",
        agg.percent(F.col("_pure0"), F.col("rows_total")).alias("labrador_pct"),
        agg.percent(F.col("_pure1"), F.col("rows_total")).alias("chihuahua_pct"))


def profile_by_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The registry profile per yearly snapshot."""
    return profile_by(tables.registry(spark, data_dir), "snapshot_date")


def profile_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """The registry profile per city district, NULL district as its own group."""
    return profile_by(tables.registry(spark, data_dir), "district")


def selected_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """owner_id, breed1, breed2 and dog_sex of every row."""
    return rel.project_columns(tables.registry(spark, data_dir), ["owner_id", "breed1", "breed2", "dog_sex"])


def renamed_birth_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """The registry with birth_year renamed gj."""
    return rel.rename_column(tables.registry(spark, data_dir), "birth_year", "gj")


def labrador_or_district_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of an unmixed first-slot Labrador, or of district 3 owners aged 31-40."""
    pred = (((F.col("breed1") == "Labrador Retriever") & F.col("breed1_mixed").isNull())
            | ((F.col("district") == 3) & (F.col("owner_age_band") == "31-40")))
    return rel.filter_predicate(tables.registry(spark, data_dir), pred)


def pure_labradors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that are purely Labrador Retriever."""
    return rel.filter_predicate(tables.registry(spark, data_dir), sole_value("Labrador Retriever"))


def labelled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with an owner age band."""
    return rel.drop_missing(tables.registry(spark, data_dir), "owner_age_band")


def first_and_last_snapshot_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each dog's 2024 row paired with its 2019 row."""
    return rel.snapshot_pairs(tables.registry(spark, data_dir), "dog_id", "2024-03-07", "2019-03-07",
                              ["entry_id", "owner_id", "district"], "2024", "2019")


def first_arrivals(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The first n rows by arrival time, then entry id (a top-n, not a sort)."""
    return tables.registry(spark, data_dir).orderBy("loaded_at", "entry_id").limit(n)


# ------------------------------------------------------------------ SQL
# Reference SQL for the jobs above, written for DuckDB over views named
# after the tables; the tests compare each job with its statement.

def _pure_sql(value: str) -> str:
    return (f"((breed1 = '{value}' AND breed1_mixed IS NULL AND breed2 IS NULL) OR "
            f"(breed2 = '{value}' AND breed2_mixed IS NULL AND breed1 IS NULL))")


PURE_LABRADOR_SQL = _pure_sql("Labrador Retriever")
PURE_CHIHUAHUA_SQL = _pure_sql("Chihuahua")

REGISTRY_PROFILE_SQL = f"""
WITH counts AS (SELECT owner_id, count(*) AS n FROM dog_registry WHERE owner_id IS NOT NULL GROUP BY owner_id),
kept AS (SELECT r.*, c.n FROM dog_registry r JOIN counts c ON r.owner_id = c.owner_id),
sizes AS (SELECT n, count(*) AS c FROM kept GROUP BY n),
ranked AS (SELECT n, sum(c) OVER (ORDER BY n) AS cum, sum(c) OVER () AS tot FROM sizes),
q AS (SELECT min(CASE WHEN cum >= ceil(0.25 * tot) THEN n END) AS p25,
             min(CASE WHEN cum >= ceil(0.5 * tot) THEN n END) AS p50,
             min(CASE WHEN cum >= ceil(0.75 * tot) THEN n END) AS p75 FROM ranked),
s AS (SELECT count(*) AS rows_owned, min(n) AS n_min, max(n) AS n_max, avg(n) AS n_mean, stddev_samp(n) AS n_stddev,
             count(*) FILTER (WHERE {PURE_LABRADOR_SQL}) AS lab, count(*) FILTER (WHERE {PURE_CHIHUAHUA_SQL}) AS chi
      FROM kept),
t AS (SELECT count(*) AS rows_total FROM dog_registry)
SELECT t.rows_total::BIGINT AS rows_total, s.rows_owned::BIGINT AS rows_owned, s.n_min::BIGINT AS n_min,
       q.p25::BIGINT AS n_p25, q.p50::BIGINT AS n_p50, q.p75::BIGINT AS n_p75, s.n_max::BIGINT AS n_max,
       s.n_mean::DOUBLE AS n_mean, s.n_stddev::DOUBLE AS n_stddev,
       s.lab::BIGINT AS labrador_rows, 100.0::DOUBLE * s.lab / NULLIF(t.rows_total, 0) AS labrador_pct,
       s.chi::BIGINT AS chihuahua_rows, 100.0::DOUBLE * s.chi / NULLIF(t.rows_total, 0) AS chihuahua_pct
FROM t, s, q
"""

ATTACH_GROUP_COUNT_SQL = """
SELECT r.entry_id, r.owner_id, r.snapshot_date, c.n::BIGINT AS dogs_per_owner
FROM dog_registry r
JOIN (SELECT owner_id, count(*) AS n FROM dog_registry WHERE owner_id IS NOT NULL GROUP BY owner_id) c
  ON r.owner_id = c.owner_id
"""

SHARE_OF_TOTAL_SQL = f"""
WITH t AS (SELECT count(*) AS total FROM dog_registry),
m AS (SELECT count(*) FILTER (WHERE {PURE_LABRADOR_SQL}) AS lab, count(*) FILTER (WHERE {PURE_CHIHUAHUA_SQL}) AS chi
      FROM dog_registry WHERE owner_id IS NOT NULL)
SELECT 'Labrador Retriever' AS value, m.lab::BIGINT AS matches, t.total::BIGINT AS total,
       100.0::DOUBLE * m.lab / NULLIF(t.total, 0) AS pct FROM t, m
UNION ALL
SELECT 'Chihuahua', m.chi::BIGINT, t.total::BIGINT, 100.0::DOUBLE * m.chi / NULLIF(t.total, 0) FROM t, m
"""

DISTINCT_COUNTS_SQL = """
SELECT count(DISTINCT owner_id)::BIGINT AS owners, count(DISTINCT dog_id)::BIGINT AS dogs,
       count(DISTINCT owner_age_band)::BIGINT AS classes
FROM dog_registry
"""

ROWS_PER_OWNER_SQL = "SELECT owner_id, count(*)::BIGINT AS rows FROM dog_registry GROUP BY owner_id"

ROW_COUNTS_SQL = """
SELECT count(*)::BIGINT AS rows, count(owner_id)::BIGINT AS owned_rows, count(owner_age_band)::BIGINT AS labelled_rows,
       count(DISTINCT entry_id)::BIGINT AS distinct_rows
FROM dog_registry
"""

OWNER_SIZE_HISTOGRAM_SQL = """
SELECT n::BIGINT AS n, count(*)::BIGINT AS owners, (n * count(*))::BIGINT AS rows
FROM (SELECT owner_id, count(*) AS n FROM dog_registry WHERE owner_id IS NOT NULL GROUP BY owner_id)
GROUP BY n
"""

ALL_BREED_SHARES_SQL = """
WITH v AS (SELECT DISTINCT breed FROM (SELECT breed1 AS breed FROM dog_registry UNION ALL
                                       SELECT breed2 FROM dog_registry) WHERE breed IS NOT NULL),
p AS (SELECT CASE WHEN breed1 IS NOT NULL AND breed1_mixed IS NULL AND breed2 IS NULL THEN breed1
                  WHEN breed2 IS NOT NULL AND breed2_mixed IS NULL AND breed1 IS NULL THEN breed2 END AS breed
      FROM dog_registry),
c AS (SELECT breed, count(*) AS pure_rows FROM p WHERE breed IS NOT NULL GROUP BY breed),
t AS (SELECT count(*) AS total FROM dog_registry)
SELECT v.breed, coalesce(c.pure_rows, 0)::BIGINT AS pure_rows, t.total::BIGINT AS total,
       100.0::DOUBLE * coalesce(c.pure_rows, 0) / NULLIF(t.total, 0) AS pct
FROM v LEFT JOIN c ON v.breed = c.breed, t
"""

PROFILE_BY_SNAPSHOT_SQL = f"""
WITH s AS (SELECT snapshot_date, count(*) AS rows_total, count(owner_id) AS rows_owned,
                  count(*) FILTER (WHERE owner_id IS NOT NULL AND {PURE_LABRADOR_SQL}) AS lab,
                  count(*) FILTER (WHERE owner_id IS NOT NULL AND {PURE_CHIHUAHUA_SQL}) AS chi
           FROM dog_registry GROUP BY snapshot_date),
g AS (SELECT snapshot_date, owner_id, count(*) AS c FROM dog_registry WHERE owner_id IS NOT NULL GROUP BY 1, 2),
m AS (SELECT snapshot_date, sum(c * c)::DOUBLE / sum(c) AS n_mean, max(c) AS n_max FROM g GROUP BY 1)
SELECT s.snapshot_date, s.rows_total::BIGINT AS rows_total, s.rows_owned::BIGINT AS rows_owned, m.n_mean,
       m.n_max::BIGINT AS n_max, 100.0::DOUBLE * s.lab / NULLIF(s.rows_total, 0) AS labrador_pct,
       100.0::DOUBLE * s.chi / NULLIF(s.rows_total, 0) AS chihuahua_pct
FROM s LEFT JOIN m ON s.snapshot_date = m.snapshot_date
"""

PROFILE_BY_DISTRICT_SQL = PROFILE_BY_SNAPSHOT_SQL.replace("snapshot_date", "district").replace(
    "ON s.district = m.district", "ON s.district IS NOT DISTINCT FROM m.district")

SELECTED_COLUMNS_SQL = "SELECT owner_id, breed1, breed2, dog_sex FROM dog_registry"

RENAMED_BIRTH_YEAR_SQL = """
SELECT entry_id, snapshot_date, loaded_at, dog_id, owner_id, owner_age_band, district, breed1, breed1_mixed,
       breed2, breed2_mixed, birth_year AS gj, dog_sex, coat_color
FROM dog_registry
"""

LABRADOR_OR_DISTRICT_SQL = """
SELECT * FROM dog_registry
WHERE (breed1 = 'Labrador Retriever' AND breed1_mixed IS NULL) OR (district = 3 AND owner_age_band = '31-40')
"""

PURE_LABRADORS_SQL = f"SELECT * FROM dog_registry WHERE {PURE_LABRADOR_SQL}"

LABELLED_ROWS_SQL = "SELECT * FROM dog_registry WHERE owner_age_band IS NOT NULL"

SNAPSHOT_PAIRS_SQL = """
SELECT a.dog_id, b.entry_id AS entry_id_2019, b.owner_id AS owner_id_2019, b.district AS district_2019,
       a.entry_id AS entry_id_2024, a.owner_id AS owner_id_2024, a.district AS district_2024
FROM (SELECT * FROM dog_registry WHERE snapshot_date = DATE '2024-03-07') a
JOIN (SELECT * FROM dog_registry WHERE snapshot_date = DATE '2019-03-07') b ON a.dog_id = b.dog_id
"""

FIRST_ARRIVALS_SQL = "SELECT * FROM dog_registry ORDER BY loaded_at, entry_id LIMIT 20"


def breed_spelling_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Breed spellings that differ only in case, blanks, accents or Unicode form.

    Rows are counted per exact spelling (either slot) by a partial
    aggregation; the spelling key is computed once per distinct spelling and
    joined back.  Output per key with more than one spelling or not: key,
    spellings, rows, the most frequent spelling and all spellings in order.
    """
    df = tables.registry(spark, data_dir)
    per_spelling = (df.select(F.explode(F.array("breed1", "breed2")).alias("spelling"))
                    .where(F.col("spelling").isNotNull())
                    .groupBy("spelling").agg(F.count(F.lit(1)).alias("rows")))
    keyed = per_spelling.withColumn("key", spelling_key(F.col("spelling")))
    return keyed.groupBy("key").agg(
        F.count(F.lit(1)).cast("int").alias("spellings"),
        F.sum("rows").cast("bigint").alias("rows"),
        F.max_by("spelling", F.struct(F.col("rows"), F.col("spelling"))).alias("most_common"),
        F.array_sort(F.collect_list("spelling")).alias("variants"))


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dog and snapshot after its first: did owner, district or age band change?

    Copies are removed first, so each dog's window holds at most one row per
    snapshot (the registry has one row per dog and snapshot), which bounds
    every window partition by the number of snapshots.  Changes compare with
    NULL-safe equality.
    """
    df = tables.registry(spark, data_dir).select("dog_id", "snapshot_date", "owner_id", "district",
                                                  "owner_age_band").distinct()
    w = Window.partitionBy("dog_id").orderBy("snapshot_date")
    lagged = df.select("*", *[F.lag(c).over(w).alias(f"_prev_{c}") for c in
                              ("snapshot_date", "owner_id", "district", "owner_age_band")])
    out = lagged.where(F.col("_prev_snapshot_date").isNotNull()).select(
        "dog_id", "snapshot_date", F.col("_prev_snapshot_date").alias("previous_snapshot"),
        (~F.col("owner_id").eqNullSafe(F.col("_prev_owner_id"))).alias("owner_changed"),
        (~F.col("district").eqNullSafe(F.col("_prev_district"))).alias("district_changed"),
        (~F.col("owner_age_band").eqNullSafe(F.col("_prev_owner_age_band"))).alias("age_band_changed"))
    return out


LATE_AFTER_DAYS = 30


def late_row_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-snapshot profile over all rows and over rows that arrived on time.

    A row is late when it arrived more than 30 days after its snapshot date
    (00:00 UTC).  One aggregation over the rows plus one over (snapshot,
    owner) groups gives both variants side by side.
    """
    df = tables.registry(spark, data_dir)
    delay = F.unix_micros("loaded_at") - F.unix_date("snapshot_date").cast("bigint") * F.lit(86_400_000_000)
    df = df.withColumn("_on_time", delay <= F.lit(LATE_AFTER_DAYS * 86_400_000_000))
    owned = F.col("owner_id").isNotNull()
    per = df.groupBy("snapshot_date").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows_all"),
        F.count_if("_on_time").cast("bigint").alias("rows_on_time"),
        *[F.count_if(owned & sole_value(v)).alias(f"_a{i}") for i, v in enumerate(PROFILE_BREEDS)],
        *[F.count_if(owned & F.col("_on_time") & sole_value(v)).alias(f"_o{i}") for i, v in enumerate(PROFILE_BREEDS)])
    groups = (df.where(owned).groupBy("snapshot_date", "owner_id")
              .agg(F.count(F.lit(1)).alias("c"), F.count_if("_on_time").alias("co"))
              .groupBy("snapshot_date")
              .agg(F.try_divide(F.sum(F.col("c") * F.col("c")).cast("double"), F.sum("c").cast("double")).alias("n_mean_all"),
                   F.try_divide(F.sum(F.col("co") * F.col("co")).cast("double"), F.sum("co").cast("double")).alias("n_mean_on_time")))
    out = per.join(groups, "snapshot_date", "left")
    return out.select(
        "snapshot_date", "rows_all", "rows_on_time", (F.col("rows_all") - F.col("rows_on_time")).alias("late_rows"),
        "n_mean_all", "n_mean_on_time",
        agg.percent(F.col("_a0"), F.col("rows_all")).alias("labrador_pct_all"),
        agg.percent(F.col("_o0"), F.col("rows_on_time")).alias("labrador_pct_on_time"),
        agg.percent(F.col("_a1"), F.col("rows_all")).alias("chihuahua_pct_all"),
        agg.percent(F.col("_o1"), F.col("rows_on_time")).alias("chihuahua_pct_on_time"))


SNAPSHOT_CHANGES_SQL = """
WITH d AS (SELECT DISTINCT dog_id, snapshot_date, owner_id, district, owner_age_band FROM dog_registry),
l AS (SELECT *, lag(snapshot_date) OVER w AS p_date, lag(owner_id) OVER w AS p_owner, lag(district) OVER w AS p_district,
             lag(owner_age_band) OVER w AS p_band
      FROM d WINDOW w AS (PARTITION BY dog_id ORDER BY snapshot_date))
SELECT dog_id, snapshot_date, p_date AS previous_snapshot, owner_id IS DISTINCT FROM p_owner AS owner_changed,
       district IS DISTINCT FROM p_district AS district_changed, owner_age_band IS DISTINCT FROM p_band AS age_band_changed
FROM l WHERE p_date IS NOT NULL
"""

LATE_ROW_IMPACT_SQL = f"""
WITH r AS (SELECT *, epoch_us(loaded_at) - epoch_us(snapshot_date::TIMESTAMP) <= 30 * 86400000000 AS on_time
           FROM dog_registry),
s AS (SELECT snapshot_date, count(*) AS rows_all, count(*) FILTER (WHERE on_time) AS rows_on_time,
             count(*) FILTER (WHERE owner_id IS NOT NULL AND {PURE_LABRADOR_SQL}) AS la,
             count(*) FILTER (WHERE owner_id IS NOT NULL AND on_time AND {PURE_LABRADOR_SQL}) AS lo,
             count(*) FILTER (WHERE owner_id IS NOT NULL AND {PURE_CHIHUAHUA_SQL}) AS ca,
             count(*) FILTER (WHERE owner_id IS NOT NULL AND on_time AND {PURE_CHIHUAHUA_SQL}) AS co
      FROM r GROUP BY snapshot_date),
g AS (SELECT snapshot_date, owner_id, count(*) AS c, count(*) FILTER (WHERE on_time) AS ct
      FROM r WHERE owner_id IS NOT NULL GROUP BY 1, 2),
m AS (SELECT snapshot_date, sum(c * c)::DOUBLE / NULLIF(sum(c), 0) AS n_mean_all,
             sum(ct * ct)::DOUBLE / NULLIF(sum(ct), 0) AS n_mean_on_time FROM g GROUP BY 1)
SELECT s.snapshot_date, s.rows_all::BIGINT AS rows_all, s.rows_on_time::BIGINT AS rows_on_time,
       (s.rows_all - s.rows_on_time)::BIGINT AS late_rows, m.n_mean_all, m.n_mean_on_time,
       100.0::DOUBLE * la / NULLIF(rows_all, 0) AS labrador_pct_all,
       100.0::DOUBLE * lo / NULLIF(rows_on_time, 0) AS labrador_pct_on_time,
       100.0::DOUBLE * ca / NULLIF(rows_all, 0) AS chihuahua_pct_all,
       100.0::DOUBLE * co / NULLIF(rows_on_time, 0) AS chihuahua_pct_on_time
FROM s LEFT JOIN m ON s.snapshot_date = m.snapshot_date
"""


def pure_breed_shares_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pure-breed shares with breeds compared exactly and by spelling key.

    The spelling key ignores case, blanks, accents and Unicode form.  Keys
    are computed once per distinct spelling and joined back (broadcast when
    the counted number of spellings allows).  Same denominator as the
    profile: all rows; numerators count rows with an owner.
    """
    df = tables.registry(spark, data_dir)
    spellings = (df.select(F.explode(F.array("breed1", "breed2")).alias("spelling"))
                 .where(F.col("spelling").isNotNull()).distinct())
    keys = sinks.write_table(spellings.withColumn("key", spelling_key(F.col("spelling"))),
                             session.new_output_path(spark, "breed_spelling_keys"))
    n_keys = keys.count()
    small = n_keys <= BROADCAST_MAX_CODES
    k1 = keys.select(F.col("spelling").alias("_s1"), F.col("key").alias("_k1"))
    k2 = keys.select(F.col("spelling").alias("_s2"), F.col("key").alias("_k2"))
    rows = (df.join(F.broadcast(k1) if small else k1, F.col("breed1") == F.col("_s1"), "left")
            .join(F.broadcast(k2) if small else k2, F.col("breed2") == F.col("_s2"), "left"))
    owned = F.col("owner_id").isNotNull()

    def by_key(value_key: str):
        first = (F.col("_k1") == F.lit(value_key)) & F.col("breed1_mixed").isNull() & F.col("breed2").isNull()
        second = (F.col("_k2") == F.lit(value_key)) & F.col("breed2_mixed").isNull() & F.col("breed1").isNull()
        return F.coalesce(first, F.lit(False)) | F.coalesce(second, F.lit(False))

    counts = rows.agg(F.count(F.lit(1)).cast("bigint").alias("total"),
                      *[F.count_if(owned & sole_value(v)).cast("bigint").alias(f"_e{i}") for i, v in enumerate(PROFILE_BREEDS)],
                      *[F.count_if(owned & by_key(text_key(v))).cast("bigint").alias(f"_k{i}") for i, v in enumerate(PROFILE_BREEDS)])
    entries = [F.struct(F.lit(v).alias("value"), F.col(f"_e{i}").alias("exact_rows"), F.col(f"_k{i}").alias("key_rows"))
               for i, v in enumerate(PROFILE_BREEDS)]
    out = counts.select(F.explode(F.array(*entries)).alias("e"), "total").select("e.*", "total")
    return out.select("value", "exact_rows", "key_rows", "total",
                      agg.percent(F.col("exact_rows"), F.col("total")).alias("exact_pct"),
                      agg.percent(F.col("key_rows"), F.col("total")).alias("key_pct"))
