"""CSV files given as text lines.

An export file arrives as lines ``(file_name, line_no, line)``: line 1 is
the header, fields are comma separated, double quotes enclose a field and
a doubled quote inside is one quote, and a trailing carriage return ends
the line.  Parsing is Spark's own CSV parser (``from_csv``) applied per
line, so it runs in parallel over any number of files and lines.  For
files on disk, :func:`read_csv_files` uses ``spark.read.csv`` directly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CSV_OPTIONS = {"sep": ",", "quote": '"', "escape": '"', "mode": "PERMISSIVE"}

# Text tokens that mean "missing" in exported CSV files (the defaults of
# common dataframe readers), compared exactly.
NA_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
]

INTEGER_PATTERN = r"^[+-]?[0-9]+$"
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _clean(line: Column) -> Column:
    return F.regexp_replace(line, "\r$", "")


def field_count(line: Column) -> Column:
    """Number of fields on a CSV line: commas outside quoted fields, plus one.

    A doubled quote ends one quoted part and starts the next."""
    unquoted = F.regexp_replace(line, r'"[^"]*"', "")
    return F.size(F.split(unquoted, ",", -1))


def header_columns(lines: DataFrame) -> list[str]:
    """Column names from the files' header lines (line 1 of each file).

    Every file must carry the same header; at most two distinct header
    lines are fetched to check that.
    """
    heads = (lines.where(F.col("line_no") == 1).select(_clean(F.col("line")).alias("h"))
             .distinct().limit(2).collect())
    if not heads:
        raise ValueError("no header line (line_no 1) found")
    if len(heads) > 1:
        raise ValueError(f"files have different headers: {heads[0]['h']!r} and {heads[1]['h']!r}")
    text = heads[0]["h"]
    spark = lines.sparkSession
    fields = spark.createDataFrame([(text,)], "h string").select(field_count(F.col("h"))).first()[0]
    schema = ", ".join(f"`c{i}` string" for i in range(fields))
    row = spark.createDataFrame([(text,)], "h string").select(
        F.from_csv("h", schema, CSV_OPTIONS).alias("s")).first()["s"]
    return [(v or "").strip() for v in row]


def parse_lines(lines: DataFrame, columns: list[str] | None = None, *,
                keep: tuple[str, ...] = ("file_name",)) -> DataFrame:
    """Parse data lines (every line after line 1) into string columns.

    An empty field, quoted or not, is NULL; other text is kept as written.
    Missing trailing fields are NULL.  ``_fields`` holds the line's field
    count and ``_line`` the line without its carriage return, for checks.
    """
    cols = columns or header_columns(lines)
    schema = ", ".join(f"`{c}` string" for c in cols)
    data = lines.where(F.col("line_no") > 1).withColumn("_line", _clean(F.col("line")))
    parsed = data.select(*keep, "line_no", "_line",
                         field_count(F.col("_line")).alias("_fields"),
                         F.from_csv(F.col("_line"), schema, CSV_OPTIONS).alias("_rec"))
    return parsed.select(*keep, "line_no", "_line", "_fields", *[F.col("_rec")[c].alias(c) for c in cols])


def null_tokens(df: DataFrame, columns: list[str], tokens: list[str] = NA_TOKENS) -> DataFrame:
    """Turn exact matches of any missing-value token into NULL."""
    return df.withColumns({c: F.when(~F.col(c).isin(tokens), F.col(c)) for c in columns})


def integer_columns(df: DataFrame, columns: list[str]) -> list[str]:
    """Columns whose non-NULL values are all optionally signed decimal
    integers that fit a bigint (one aggregation pass)."""
    checks = [F.coalesce(F.bool_and(F.when(F.col(c).isNotNull(), F.col(c).rlike(INTEGER_PATTERN)
                                           & F.col(c).try_cast("bigint").isNotNull())),
                         F.lit(True)).alias(c) for c in columns]
    row = df.agg(*checks).first()
    return [c for c in columns if row[c]]


def inferred_types(df: DataFrame, columns: list[str]) -> dict[str, str]:
    """Narrowest of int, bigint, double and string per column, judged over
    all non-NULL values in one aggregation pass."""
    aggs = []
    for c in columns:
        x = F.col(c)
        present = x.isNotNull()
        is_int = x.rlike(INTEGER_PATTERN)
        aggs += [F.coalesce(F.bool_and(F.when(present, is_int & x.try_cast("int").isNotNull())),
                            F.lit(True)).alias(f"{c}__i"),
                 F.coalesce(F.bool_and(F.when(present, is_int & x.try_cast("bigint").isNotNull())),
                            F.lit(True)).alias(f"{c}__l"),
                 F.coalesce(F.bool_and(F.when(present, x.rlike(DECIMAL_PATTERN))), F.lit(True)).alias(f"{c}__d"),
                 F.count(x).alias(f"{c}__n")]
    row = df.agg(*aggs).first()
    out = {}
    for c in columns:
        if row[f"{c}__n"] == 0:
            out[c] = "string"
        elif row[f"{c}__i"]:
            out[c] = "int"
        elif row[f"{c}__l"]:
            out[c] = "bigint"
        elif row[f"{c}__d"]:
            out[c] = "double"
        else:
            out[c] = "string"
    return out


def scan_strings(lines: DataFrame) -> DataFrame:
    """Every data line of every file as string columns, with file_name first."""
    parsed = parse_lines(lines)
    cols = [c for c in parsed.columns if c not in ("line_no", "_line", "_fields")]
    return parsed.select(*cols)


def scan_na_tokens(lines: DataFrame, tokens: list[str] = NA_TOKENS) -> DataFrame:
    """Data lines with missing-value tokens as NULL; all-integer columns become bigint."""
    parsed = parse_lines(lines)
    cols = [c for c in parsed.columns if c not in ("file_name", "line_no", "_line", "_fields")]
    cleaned = null_tokens(parsed, cols, tokens)
    ints = set(integer_columns(cleaned, cols))
    return cleaned.select("file_name", *[F.col(c).try_cast("bigint").alias(c) if c in ints else F.col(c) for c in cols])


def scan_inferred(lines: DataFrame, *, keep: tuple[str, ...] = ()) -> DataFrame:
    """Data lines with each column's type inferred over all files together."""
    parsed = parse_lines(lines)
    cols = [c for c in parsed.columns if c not in ("file_name", "line_no", "_line", "_fields")]
    types = inferred_types(parsed, cols)
    return parsed.select(*keep, *[F.col(c).try_cast(types[c]).alias(c) if types[c] != "string" else F.col(c)
                                  for c in cols])


def read_csv_files(spark: SparkSession, paths: str | list[str], *, infer: bool = False,
                   schema: T.StructType | str | None = None) -> DataFrame:
    """Read CSV files on disk with a header line.

    Without ``infer`` every column is a string and an empty field is NULL;
    with it Spark infers the types in an extra pass; a ``schema`` skips that pass.
    """
    reader = spark.read.options(header=True, **{k: v for k, v in CSV_OPTIONS.items() if k != "mode"})
    if schema is not None:
        reader = reader.schema(schema)
    elif infer:
        reader = reader.option("inferSchema", True)
    return reader.csv(paths)
