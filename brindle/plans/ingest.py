"""Loading registry and cereal CSV exports, and the registry's table jobs:
validation with quarantine, de-duplication, partitioned export, the
materialised copy and the current-row table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brindle import session
from brindle.operators import quality
from brindle.plans import registry as registry_plans
from brindle.sources import csv_text, sinks, tables

# Registry CSV columns that hold whole numbers.
REGISTRY_INTEGER_COLUMNS = ["entry_id", "owner_id", "district", "birth_year"]


def registry_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_table(spark, data_dir, "registry_csv_lines")


def cereal_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_table(spark, data_dir, "cereal_csv_lines")


def registry_csv_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registry export files read with their header; every column text."""
    return csv_text.scan_strings(registry_lines(spark, data_dir))


def registry_csv_na_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registry export files with missing-value tokens as NULL, integers as bigint."""
    return csv_text.scan_na_tokens(registry_lines(spark, data_dir))


def cereal_csv_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cereal batch files with each column's type inferred over all files."""
    return csv_text.scan_inferred(cereal_lines(spark, data_dir))


def tag_registry_lines(lines: DataFrame) -> DataFrame:
    """Typed registry records with a ``reason`` for malformed lines.

    Reasons, first match wins: 'field_count' (not exactly as many fields as
    the header), 'not_integer' (a non-NULL id, district or birth year that
    is not an optionally signed integer), 'entry_missing' (no entry id).
    """
    parsed = csv_text.parse_lines(lines)
    cols = [c for c in parsed.columns if c not in ("file_name", "line_no", "_line", "_fields")]
    cleaned = csv_text.null_tokens(parsed, cols)
    not_int = F.lit(False)
    for c in REGISTRY_INTEGER_COLUMNS:
        ok = F.col(c).rlike(csv_text.INTEGER_PATTERN) & F.col(c).try_cast("bigint").isNotNull()
        not_int = not_int | (F.col(c).isNotNull() & ~ok)
    reason = quality.first_failure([
        ("field_count", F.col("_fields") != F.lit(len(cols))),
        ("not_integer", not_int),
        ("entry_missing", F.col("entry_id").isNull()),
    ])
    typed = {c: F.when(F.col("reason").isNull(), F.col(c).try_cast("bigint")) for c in REGISTRY_INTEGER_COLUMNS}
    return cleaned.withColumn("reason", reason).withColumns(typed)


def ingest_registry_csv(lines: DataFrame, path: str) -> DataFrame:
    """Write good lines as a typed table and bad lines to quarantine in one pass.

    Both land below ``path`` in partitions ``status=good`` and
    ``status=bad``; a quarantined row keeps file_name, line_no, the raw
    line and its reason.  Returns one row per data line: file_name,
    line_no, entry_id (NULL for bad lines) and reason.
    """
    tagged = tag_registry_lines(lines)
    cols = [c for c in tagged.columns if c not in ("file_name", "line_no", "_line", "_fields", "reason")]
    out = tagged.select(
        "file_name", "line_no",
        *[F.when(F.col("reason").isNull(), F.col(c)).alias(c) for c in cols],
        F.when(F.col("reason").isNotNull(), F.col("_line")).alias("line"),
        "reason",
        F.when(F.col("reason").isNull(), F.lit("good")).otherwise(F.lit("bad")).alias("status"))
    back = sinks.write_table(out, path, partition_by=["status"])
    return back.select("file_name", F.col("line_no").cast("int"), F.col("entry_id").cast("bigint"), "reason")


def registry_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registry CSV files into a typed table, malformed lines quarantined."""
    return ingest_registry_csv(registry_lines(spark, data_dir), session.new_output_path(spark, "registry_ingest"))


def registry_profile_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The registry profile over the CSV exports read as text (owner id as text)."""
    rows = registry_csv_strings(spark, data_dir).drop("file_name")
    return registry_plans.profile_rows(rows, session.new_output_path(spark, "registry_csv_enriched"))


def profile_csv_folder(spark: SparkSession, path: str, group_columns: list[str], breeds: list[str]) -> DataFrame:
    """The registry profile of a folder of CSV files, for chosen columns and breeds."""
    return registry_plans.profile_by_choice(csv_text.read_csv_files(spark, path), group_columns, breeds)


def registry_profile_from_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the registry's CSV exports as files and profile their folder."""
    folder = session.new_output_path(spark, "registry_csv_files")
    lines = tables.read_table(spark, data_dir, "registry_csv_lines").select("file_name", "line_no", "line")
    (lines.repartition("file_name").sortWithinPartitions("file_name", "line_no").drop("line_no")
     .write.partitionBy("file_name").text(folder))
    return profile_csv_folder(spark, folder, ["owner_id", "district"], ["Labrador Retriever", "Mops", "Beagle"])


def materialized_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """The registry evaluated once into a new Parquet folder and read back."""
    return sinks.materialize_table(tables.registry(spark, data_dir), session.new_output_path(spark, "registry_copy"))


def deduplicated_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct registry row once, written as a table."""
    out = quality.distinct_rows(tables.registry(spark, data_dir))
    return sinks.write_table(out, session.new_output_path(spark, "registry_distinct"))


def export_by_snapshot(df: DataFrame, path: str) -> DataFrame:
    """Write distinct rows partitioned by snapshot_date (a re-run
    replaces the whole table) and report rows, dogs and arrival span per partition."""
    distinct = quality.distinct_rows(df)
    sinks.write_table(distinct, path, partition_by=["snapshot_date"])
    back = df.sparkSession.read.schema(df.schema).parquet(path)
    return back.groupBy("snapshot_date").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_distinct("dog_id").cast("bigint").alias("dogs"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"))


def registry_export_by_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """De-duplicated registry as a snapshot-partitioned Parquet folder."""
    path = session.stable_output_path(spark, "registry_by_snapshot", data_dir)
    return export_by_snapshot(tables.registry(spark, data_dir), path)


def validate_and_split(df: DataFrame, rules, path: str) -> DataFrame:
    """Tag rows with the first failing rule and write valid rows (all
    columns) and failing rows (with their reason) in one pass, below
    ``path`` as ``valid=true`` and ``valid=false``."""
    tagged = quality.tag_rows(df, rules)
    return sinks.write_table(tagged, path, partition_by=["valid"])


def validated_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registry rows checked against the schema's basic rules."""
    df = tables.registry(spark, data_dir)
    back = validate_and_split(df, quality.registry_rules(), session.new_output_path(spark, "registry_checked"))
    return back.select("entry_id", "snapshot_date", F.col("valid").cast("boolean"), "reason")


def validated_cereals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cereal rows checked for the values a rating model needs."""
    df = tables.cereals(spark, data_dir)
    back = validate_and_split(df, quality.cereal_rules(tables.CEREAL_FEATURES_12),
                              session.new_output_path(spark, "cereal_checked"))
    return back.select("product_id", F.col("valid").cast("boolean"), "reason")


CURRENT_ORDER = ["snapshot_date", "loaded_at", "entry_id"]


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _latest_version(spark: SparkSession, path: str) -> int | None:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    best = None
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if name.startswith("v=") and fs.exists(st.getPath().suffix("/_SUCCESS")):
            v = int(name[2:])
            best = v if best is None or v > best else best
    return best


def upsert_current(df: DataFrame, path: str) -> DataFrame:
    """Merge registry rows into the current table at ``path`` (one row per dog).

    The table is a series of versions ``path/v=N``; each upsert reads the
    newest complete version, merges the incoming rows' latest row per dog
    into it and writes version N+1.  The greatest snapshot_date wins, then
    loaded_at, then entry_id, so a late row of an older snapshot never
    replaces a newer one, and re-running the same input changes nothing.
    """
    spark = df.sparkSession
    incoming = quality.latest_per_key(df, "dog_id", CURRENT_ORDER)
    version = _latest_version(spark, path)
    if version is None:
        merged, nxt = incoming, 0
    else:
        current = spark.read.parquet(f"{path}/v={version}")
        merged, nxt = quality.merge_latest(current, incoming.select(*current.columns), "dog_id", CURRENT_ORDER), version + 1
    merged.write.mode("errorifexists").parquet(f"{path}/v={nxt}")
    return spark.read.parquet(f"{path}/v={nxt}")


def current_view(table: DataFrame, columns: list[str]) -> DataFrame:
    """The current table in registry column order with first_snapshot and snapshots."""
    return table.select("dog_id", *[c for c in columns if c != "dog_id"], "first_snapshot",
                        F.size("snapshot_dates").cast("int").alias("snapshots"))


def registry_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest row per dog across the yearly snapshots, as an upserted table."""
    path = session.stable_output_path(spark, "registry_current", data_dir)
    table = upsert_current(tables.registry(spark, data_dir), path)
    return current_view(table, tables.REGISTRY_COLUMNS)


# ------------------------------------------------------------------ SQL
# Reference SQL for DuckDB over views named after the tables.

MATERIALIZED_REGISTRY_SQL = "SELECT * FROM dog_registry"

DEDUPLICATED_REGISTRY_SQL = "SELECT DISTINCT * FROM dog_registry"

EXPORT_BY_SNAPSHOT_SQL = """
SELECT snapshot_date, count(*)::BIGINT AS rows, count(DISTINCT dog_id)::BIGINT AS dogs,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM (SELECT DISTINCT * FROM dog_registry) GROUP BY snapshot_date
"""

VALIDATED_REGISTRY_SQL = """
WITH t AS (
  SELECT entry_id, snapshot_date,
    CASE WHEN owner_id IS NULL THEN 'owner_missing'
         WHEN dog_sex IS NULL OR dog_sex NOT IN ('m', 'f') THEN 'sex_invalid'
         WHEN birth_year IS NULL OR NOT regexp_full_match(birth_year, '[0-9]{4}')
              OR TRY_CAST(birth_year AS INTEGER) < 1990
              OR TRY_CAST(birth_year AS INTEGER) > year(snapshot_date) THEN 'birth_year_invalid'
         WHEN breed1 IS NULL AND breed2 IS NULL THEN 'breed_missing'
         WHEN owner_age_band IS NOT NULL AND owner_age_band NOT IN
              ('11-20', '21-30', '31-40', '41-50', '51-60', '61-70', '71-80', '81-90', '91-100') THEN 'age_band_invalid'
    END AS reason
  FROM dog_registry)
SELECT entry_id, snapshot_date, reason IS NULL AS valid, reason FROM t
"""

VALIDATED_CEREALS_SQL = """
WITH t AS (
  SELECT product_id,
    CASE WHEN calories IS NULL OR protein IS NULL OR fat IS NULL OR sodium IS NULL OR fiber IS NULL OR carbo IS NULL
              OR sugars IS NULL OR potass IS NULL OR vitamins IS NULL OR shelf IS NULL OR weight IS NULL
              OR cups IS NULL THEN 'feature_missing'
         WHEN rating IS NULL THEN 'rating_missing'
         WHEN type IS NULL OR type NOT IN ('C', 'H') THEN 'type_invalid'
         WHEN shelf NOT IN (1, 2, 3) THEN 'shelf_invalid'
    END AS reason
  FROM cereal_products)
SELECT product_id, reason IS NULL AS valid, reason FROM t
"""

REGISTRY_CURRENT_SQL = """
WITH d AS (SELECT DISTINCT * FROM dog_registry),
g AS (SELECT dog_id, min(snapshot_date) AS first_snapshot, count(DISTINCT snapshot_date)::INTEGER AS snapshots
      FROM d GROUP BY dog_id),
r AS (SELECT *, row_number() OVER (PARTITION BY dog_id ORDER BY snapshot_date DESC, loaded_at DESC, entry_id DESC) AS rn
      FROM d)
SELECT r.dog_id, r.entry_id, r.snapshot_date, r.loaded_at, r.owner_id, r.owner_age_band, r.district, r.breed1,
       r.breed1_mixed, r.breed2, r.breed2_mixed, r.birth_year, r.dog_sex, r.coat_color, g.first_snapshot, g.snapshots
FROM r JOIN g ON r.dog_id = g.dog_id WHERE r.rn = 1
"""
