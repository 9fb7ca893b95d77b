"""CSV jobs against independent readers and solvers on rebuilt export files."""

import hashlib
import io
import math

import numpy as np
import pandas as pd

from brindle.plans import cereal, ingest
from brindle.sources import tables


def files_of(spark, data_dir, name):
    pdf = tables.read_table(spark, data_dir, name).toPandas().sort_values(["file_name", "line_no"])
    return {f: "\n".join(g["line"]) for f, g in pdf.groupby("file_name")}


def test_na_tokens_match_pandas_reader(spark, sf0001):
    frames = []
    for name, text in files_of(spark, sf0001, "registry_csv_lines").items():
        df = pd.read_csv(io.StringIO(text), dtype=str, keep_default_na=True, lineterminator="\n")
        df = df.apply(lambda c: c.str.rstrip("\r") if c.dtype == object else c)
        df.insert(0, "file_name", name)
        frames.append(df)
    want = pd.concat(frames)
    got = ingest.registry_csv_na_tokens(spark, sf0001).toPandas()
    assert len(got) == len(want)

    def norm(frame):
        out = []
        for rec in frame.itertuples(index=False):
            out.append(tuple(None if (v is None or v is pd.NA or (isinstance(v, float) and math.isnan(v)))
                             else str(int(v)) if isinstance(v, (int, np.integer, float)) else str(v) for v in rec))
        return sorted(out, key=repr)

    assert norm(got[want.columns]) == norm(want)


def test_csv_regression_matches_numpy(spark, sf0001):
    rows = ingest.cereal_csv_inferred(spark, sf0001)
    lines = tables.read_table(spark, sf0001, "cereal_csv_lines")
    from brindle.sources import csv_text
    parsed = csv_text.scan_inferred(lines, keep=("file_name", "line_no")).toPandas()
    feats = cereal.F11
    use = parsed.dropna(subset=feats + ["rating"])
    h = [int(hashlib.md5(f"42:{f}:{n}".encode()).hexdigest()[:8], 16) % 10000 for f, n in zip(use["file_name"], use["line_no"])]
    use = use.assign(train=np.array(h) < 8000)
    tr, te = use[use.train], use[~use.train]
    a = np.column_stack([np.ones(len(tr)), tr[feats].to_numpy(float)])
    coef = np.linalg.lstsq(a, tr["rating"].to_numpy(float), rcond=None)[0]
    pred = lambda d: coef[0] + d[feats].to_numpy(float) @ coef[1:]
    rmse = lambda d: float(np.sqrt(np.mean((d["rating"].to_numpy(float) - pred(d)) ** 2)))
    r = cereal.rating_regression_from_csv(spark, sf0001).first()
    assert r["train_rows"] == len(tr) and r["test_rows"] == len(te)
    assert abs(r["train_rmse"] - rmse(tr)) < 1e-6 and abs(r["test_rmse"] - rmse(te)) < 1e-6
    assert rows.count() == len(parsed)


def test_profile_from_csv_matches_sql_on_text_columns(spark, sf0001):
    import duckdb

    from brindle.plans import registry
    from compare import assert_same

    frames = []
    for name, text in files_of(spark, sf0001, "registry_csv_lines").items():
        df = pd.read_csv(io.StringIO(text), dtype=str, keep_default_na=False, na_values=[""], lineterminator="\n")
        frames.append(df.apply(lambda c: c.str.rstrip("\r") if c.dtype == object else c))
    text_rows = pd.concat(frames).replace({"": None})
    con = duckdb.connect()
    con.register("dog_registry", text_rows)
    assert_same(ingest.registry_profile_from_csv(spark, sf0001), con, registry.REGISTRY_PROFILE_SQL, digits=8)


def test_quarantine_matches_python_csv_module(spark, sf0001):
    import csv
    import os
    import re
    import tempfile

    from brindle.sources.csv_text import NA_TOKENS

    lines = tables.read_table(spark, sf0001, "registry_csv_lines").toPandas()
    int_cols = [1, 3, 8]
    want = {}
    for rec in lines.itertuples(index=False):
        if rec.line_no == 1:
            continue
        fields = next(csv.reader([rec.line.rstrip("\r")]))
        vals = [None if f in NA_TOKENS else f for f in fields]
        if len(fields) != 11:
            want[(rec.file_name, rec.line_no)] = (None, "field_count")
            continue
        bad = any(v is not None and not re.fullmatch(r"[+-]?[0-9]+", v) for v in [vals[0]] + [vals[i] for i in int_cols])
        if bad:
            want[(rec.file_name, rec.line_no)] = (None, "not_integer")
        elif vals[0] is None:
            want[(rec.file_name, rec.line_no)] = (None, "entry_missing")
        else:
            want[(rec.file_name, rec.line_no)] = (int(vals[0]), None)
    out = ingest.ingest_registry_csv(tables.read_table(spark, sf0001, "registry_csv_lines"),
                                     os.path.join(tempfile.mkdtemp(prefix="ingest-"), "t"))
    got = {(r["file_name"], r["line_no"]): (r["entry_id"], r["reason"]) for r in out.collect()}
    assert got == want
