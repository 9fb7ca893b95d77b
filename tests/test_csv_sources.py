"""CSV text parsing: quoting, empty fields, missing-value tokens, types, quarantine."""

import os
import tempfile

from pyspark.sql import functions as F

from brindle.plans import ingest
from brindle.sources import csv_text, tables
from compare import rows_of

HEADER = "k,a,b"
# Made-up CSV lines for the test: CRLF endings, quoted commas and quotes,
# empty and quoted-empty fields, tokens, a short line and a long line.
LINES = [
    HEADER + "\r",
    '1,"x, y",NA\r',
    '2,"say ""hi""",\r',
    '3,"",null\r',
    "-4,-1,  spaced \r",
    "5,7\r",
    "6,1.5,b,extra\r",
]


def lines_df(spark, lines, name="f1.csv"):
    return spark.createDataFrame([(i, name, i + 1, t) for i, t in enumerate(lines)],
                                 "line_id long, file_name string, line_no int, line string")


def test_strings_keep_text_and_null_empty(spark):
    got = csv_text.scan_strings(lines_df(spark, LINES)).collect()
    by_k = {r["k"]: r for r in got}
    assert by_k["1"]["a"] == "x, y" and by_k["1"]["b"] == "NA"
    assert by_k["2"]["a"] == 'say "hi"' and by_k["2"]["b"] is None
    assert by_k["3"]["a"] is None and by_k["3"]["b"] == "null"
    assert by_k["-4"]["b"] == "  spaced "
    assert by_k["5"]["a"] == "7" and by_k["5"]["b"] is None
    assert len(got) == 6


def test_na_tokens_and_integer_typing(spark):
    out = csv_text.scan_na_tokens(lines_df(spark, LINES))
    types = dict(out.dtypes)
    assert types["k"] == "bigint"
    assert types["a"] == "string"
    rows = {r["k"]: r for r in out.collect()}
    assert rows[1]["b"] is None and rows[3]["b"] is None
    assert rows[-4]["a"] == "-1"


def test_inferred_types_narrowest(spark):
    lines = ["i,l,d,s\r", "1,3000000000,1,x\r", "-2,4,2.5,\r", ",5,1e3,y\r"]
    out = csv_text.scan_inferred(lines_df(spark, lines))
    assert dict(out.dtypes) == {"i": "int", "l": "bigint", "d": "double", "s": "string"}
    vals = sorted((r["i"] if r["i"] is not None else 99, r["d"]) for r in out.collect())
    assert vals == [(-2, 2.5), (1, 1.0), (99, 1000.0)]


def test_field_count_ignores_quoted_commas(spark):
    df = spark.createDataFrame([('a,"b,c",d',), ('"x""y,z",1',), ("",)], "line string")
    got = [r[0] for r in df.select(csv_text.field_count(F.col("line"))).collect()]
    assert got == [3, 2, 1]


def test_quarantine_reasons(spark):
    header = ",".join(tables.REGISTRY_CSV_COLUMNS)
    good = "1,2,11-20,3,Pudel,,,,2015,m,black"
    lines = [header, good, "2,x,11-20,3,Pudel,,,,2015,m,black", "3,2,11-20", "NA,2,11-20,3,Pudel,,,,2015,m,black"]
    tmp = tempfile.mkdtemp(prefix="quarantine-")
    out = ingest.ingest_registry_csv(lines_df(spark, lines), os.path.join(tmp, "t"))
    got = sorted((r["line_no"], r["entry_id"], r["reason"]) for r in out.collect())
    assert got == [(2, 1, None), (3, None, "not_integer"), (4, None, "field_count"), (5, None, "entry_missing")]
    bad = spark.read.parquet(os.path.join(tmp, "t")).where("status = 'bad'")
    assert bad.where(F.col("line").isNull()).count() == 0


def test_line_parse_matches_spark_csv_reader(spark, sf0001):
    """The line-table parser equals Spark's file reader on the same files."""
    lines = tables.read_table(spark, sf0001, "registry_csv_lines")
    ours = csv_text.scan_strings(lines)
    folder = tempfile.mkdtemp(prefix="csvfiles-")
    for name, group in lines.toPandas().sort_values(["file_name", "line_no"]).groupby("file_name"):
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as fh:
            fh.write("\n".join(group["line"]))
    theirs = csv_text.read_csv_files(spark, folder).withColumn("file_name", F.regexp_extract(
        F.input_file_name(), r"([^/]+)$", 1))
    theirs = theirs.select(*ours.columns)
    # Spark's reader keeps short lines' missing fields as NULL and ends lines at \r\n.
    a = sorted(rows_of(ours.toPandas()), key=repr)
    b = sorted(rows_of(theirs.toPandas()), key=repr)
    assert a == b


def test_fields_of_a_very_long_quoted_value(spark):
    long = '"' + 'a,""b"",' * 12_500 + '"'
    df = spark.createDataFrame([(f"1,{long},2",), ('"",x',)], "line string")
    assert [r[0] for r in df.select(csv_text.field_count(F.col("line"))).collect()] == [3, 2]


def test_header_with_a_quoted_comma(spark):
    lines = spark.createDataFrame([(1, 'id,"name, first",x')], "line_no int, line string")
    assert csv_text.header_columns(lines) == ["id", "name, first", "x"]


def test_profile_of_a_csv_folder_equals_the_parsed_lines(spark, sf0001):
    rows = ingest.registry_csv_strings(spark, sf0001).toPandas()
    got = ingest.registry_profile_from_path(spark, sf0001).collect()
    assert len(got) == 6
    for r in got:
        kept = rows[rows[r["group_column"]].notna()]
        n = kept.groupby(r["group_column"])["entry_id"].transform("size")
        first = (kept["breed1"] == r["breed"]) & kept["breed1_mixed"].isna() & kept["breed2"].isna()
        second = (kept["breed2"] == r["breed"]) & kept["breed2_mixed"].isna() & kept["breed1"].isna()
        assert (r["rows_total"], r["rows_kept"], r["n_max"]) == (len(rows), len(kept), n.max())
        assert r["pure_rows"] == (first | second).sum() and abs(r["n_mean"] - n.mean()) < 1e-9
        assert abs(r["pct"] - 100 * r["pure_rows"] / len(rows)) < 1e-9
