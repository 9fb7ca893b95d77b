"""The registry over time: how long dogs stay, and who kept them where.

Snapshots are the table's distinct ``snapshot_date`` values.  A row that
arrived late counts for its own snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brindle import session
from brindle.operators import aggregates as agg
from brindle.sources import sinks, tables


def retention(registry: DataFrame) -> DataFrame:
    """Dogs of each intake snapshot that are present in every later one.

    A dog belongs to the snapshot it first appears in and counts once per
    snapshot.  Snapshots that no dog of a cohort is in show 0.
    """
    dogs = registry.groupBy("dog_id").agg(F.collect_set("snapshot_date").alias("seen"))
    counts = (dogs.select(F.array_min("seen").alias("cohort"), F.explode("seen").alias("snapshot_date"))
              .groupBy("cohort", "snapshot_date").count())
    cohorts = counts.groupBy("cohort").agg(
        F.map_from_entries(F.collect_list(F.struct("snapshot_date", "count"))).alias("present"))
    # One row per cohort, so a single task holds them all easily.
    snapshots = F.array_distinct(F.flatten(F.collect_list(F.map_keys("present")).over(Window.partitionBy())))
    rows = cohorts.withColumn("snapshots", snapshots).select(
        "cohort", "present", F.explode(F.filter("snapshots", lambda s: s >= F.col("cohort"))).alias("snapshot_date"))
    return rows.select(
        "cohort", "snapshot_date",
        F.col("present")[F.col("cohort")].alias("cohort_dogs"),
        F.coalesce(F.col("present")[F.col("snapshot_date")], F.lit(0).cast("bigint")).alias("present_dogs"),
    ).withColumn("pct", agg.percent(F.col("present_dogs"), F.col("cohort_dogs")))


def retention_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many dogs of each intake year are still registered in later snapshots."""
    return retention(tables.registry(spark, data_dir))


RETENTION_SQL = """
WITH d AS (SELECT DISTINCT dog_id, snapshot_date FROM dog_registry),
c AS (SELECT dog_id, min(snapshot_date) AS cohort FROM d GROUP BY dog_id),
size AS (SELECT cohort, count(*) AS cohort_dogs FROM c GROUP BY cohort),
present AS (SELECT cohort, snapshot_date, count(*) AS n FROM d JOIN c USING (dog_id) GROUP BY ALL)
SELECT size.cohort, s.snapshot_date, cohort_dogs, coalesce(n, 0)::BIGINT AS present_dogs,
       100.0::DOUBLE * coalesce(n, 0) / cohort_dogs AS pct
FROM size JOIN (SELECT DISTINCT snapshot_date FROM d) s ON s.snapshot_date >= size.cohort
LEFT JOIN present p ON p.cohort = size.cohort AND p.snapshot_date = s.snapshot_date
"""


def owner_periods(registry: DataFrame) -> DataFrame:
    """One row per dog and unbroken run of snapshots with the same owner and district.

    Of a dog's rows in one snapshot the last to arrive counts.  ``valid_to``
    is the snapshot after the run, NULL while the run goes on.  A snapshot
    without the dog ends its run.
    """
    everything = Window.partitionBy().orderBy("snapshot_date")
    # At most one row per calendar day, so it may be sorted in one task and broadcast.
    snapshots = registry.select("snapshot_date").distinct().select(
        "snapshot_date", F.row_number().over(everything).alias("number"),
        F.lead("snapshot_date").over(everything).alias("following"))
    states = (registry.groupBy("dog_id", "snapshot_date")
              .agg(F.max_by(F.struct("owner_id", "district"), F.struct("loaded_at", "entry_id")).alias("state"))
              .join(F.broadcast(snapshots), "snapshot_date"))
    of_dog = Window.partitionBy("dog_id").orderBy("number")
    goes_on = (F.lag("number").over(of_dog) + 1 == F.col("number")) & F.lag("state").over(of_dog).eqNullSafe(F.col("state"))
    runs = (states.withColumn("starts", F.when(goes_on, 0).otherwise(1))
            .withColumn("run", F.sum("starts").over(of_dog)))
    return runs.groupBy("dog_id", "run").agg(
        F.first("state").alias("state"), F.min("snapshot_date").alias("valid_from"),
        F.max_by("following", "number").alias("valid_to"), F.count("*").cast("int").alias("snapshots"),
    ).select("dog_id", "state.owner_id", "state.district", "valid_from", "valid_to", "snapshots")


def owner_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who kept each dog, in which district, from when until when; written as a table."""
    periods = owner_periods(tables.registry(spark, data_dir))
    return sinks.write_table(periods, session.new_output_path(spark, "owner_history"))


OWNER_HISTORY_SQL = """
WITH s AS (SELECT snapshot_date, row_number() OVER w AS number, lead(snapshot_date) OVER w AS following
           FROM (SELECT DISTINCT snapshot_date FROM dog_registry) WINDOW w AS (ORDER BY snapshot_date)),
r AS (SELECT * FROM dog_registry
      QUALIFY row_number() OVER (PARTITION BY dog_id, snapshot_date ORDER BY loaded_at DESC, entry_id DESC) = 1),
g AS (SELECT dog_id, owner_id, district, snapshot_date, number, following,
             number - row_number() OVER (PARTITION BY dog_id, owner_id, district ORDER BY number) AS island
      FROM r JOIN s USING (snapshot_date))
SELECT dog_id, owner_id, district, min(snapshot_date) AS valid_from, arg_max({'date': following}, number).date AS valid_to,
       count(*)::INT AS snapshots
FROM g GROUP BY dog_id, owner_id, district, island
"""

# Columns that may tell something about the owner's age.
PREDICTORS = ["breed1", "breed1_mixed", "breed2", "breed2_mixed", "birth_year", "dog_sex", "coat_color", "district"]


def association(df: DataFrame, columns: list[str], label: str) -> DataFrame:
    """Chi-squared statistic and Cramer's V of each column against ``label``.

    NULL is a category like any other.  Only value counts are compared, so
    columns with many values cost no more than one count per value and label.
    """
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns]))
    counts = (df.select(F.col(label).alias("label"), pairs.alias("pair")).select("label", "pair.*")
              .groupBy("column_name", "value", "label").agg(F.count("*").alias("seen")))

    def total(*by: str):
        return F.sum("seen").over(Window.partitionBy("column_name", *by))

    cells = counts.withColumn("n", total()).withColumn("expected", total("value") * total("label") / F.col("n"))
    off = F.col("seen") - F.col("expected")
    found = cells.groupBy("column_name").agg(
        F.sum("seen").alias("rows"),
        F.count_distinct(F.struct("value")).alias("categories"),
        F.count_distinct("label").alias("labels"),
        # Pairs that never occur add what is expected of them: the rest of all rows.
        (F.sum(off * off / F.col("expected")) + F.sum("seen") - F.sum("expected")).alias("chi2"))
    fewer = F.least("categories", "labels") - 1
    return found.select(
        "column_name", "rows", "categories", F.greatest("chi2", F.lit(0.0)).alias("chi2"),
        ((F.col("categories") - 1) * (F.col("labels") - 1)).alias("dof"),
        F.when(fewer > 0, F.sqrt(F.greatest("chi2", F.lit(0.0)) / (F.col("rows") * fewer))).alias("cramers_v"))


def age_band_predictors(spark: SparkSession, data_dir: str) -> DataFrame:
    """How strongly each registry column is tied to the owner's age band."""
    labelled = tables.registry(spark, data_dir).where("owner_age_band IS NOT NULL")
    entries = labelled.select("entry_id", "owner_age_band", *PREDICTORS).dropDuplicates(["entry_id"])
    return association(entries, PREDICTORS, "owner_age_band")


AGE_BAND_PREDICTORS_SQL = f"""
WITH e AS (SELECT DISTINCT ON (entry_id) * FROM dog_registry WHERE owner_age_band IS NOT NULL),
p AS (SELECT owner_age_band AS band, unnest([{", ".join(f"{{'c': '{c}', 'v': {c}::VARCHAR}}" for c in PREDICTORS)}]) AS x FROM e),
o AS (SELECT x.c AS c, x.v AS v, band, count(*) AS seen FROM p GROUP BY ALL),
vals AS (SELECT c, v, sum(seen) AS nv FROM o GROUP BY ALL),
bands AS (SELECT c, band, sum(seen) AS nb FROM o GROUP BY ALL),
n AS (SELECT c, sum(nv)::BIGINT AS n, count(*) AS r FROM vals GROUP BY c),
k AS (SELECT c, count(*) AS k FROM bands GROUP BY c),
x AS (SELECT vals.c AS c, sum(power(coalesce(seen, 0) - nv * nb / n::DOUBLE, 2) / (nv * nb / n::DOUBLE)) AS chi2
      FROM vals JOIN bands USING (c) JOIN n USING (c)
      LEFT JOIN o ON o.c = vals.c AND o.v IS NOT DISTINCT FROM vals.v AND o.band = bands.band GROUP BY vals.c)
SELECT c AS column_name, n AS rows, r AS categories, chi2, (r - 1) * (k - 1) AS dof,
       CASE WHEN least(r, k) > 1 THEN sqrt(chi2 / (n * (least(r, k) - 1))) END AS cramers_v
FROM x JOIN n USING (c) JOIN k USING (c)
"""
