"""Compare a Spark result with a DuckDB statement as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["dog_registry", "registry_csv_lines", "cereal_products", "cereal_csv_lines", "cereal_scenarios",
          "mlp_weights"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int = 9):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    if isinstance(v, (np.integer, int)):
        return int(v)
    if isinstance(v, (np.floating, float, decimal.Decimal)):
        f = float(v)
        if math.isnan(f):
            return None
        if f.is_integer() and abs(f) < 2 ** 53:
            return int(f)
        return float(f"{f:.{digits}g}")
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    return v


def rows_of(pdf: pd.DataFrame, digits: int = 9) -> list[tuple]:
    out = []
    for rec in pdf.itertuples(index=False, name=None):
        out.append(tuple(_norm(v, digits) for v in rec))
    return out


def _key(row):
    return tuple((0, "") if v is None else (1, repr(v)) for v in row)


def assert_same(spark_df, con, sql: str, digits: int = 9, ordered: bool = False) -> None:
    got_pdf = spark_df.toPandas()
    want_pdf = con.execute(sql).df()
    assert list(got_pdf.columns) == list(want_pdf.columns), (list(got_pdf.columns), list(want_pdf.columns))
    got, want = rows_of(got_pdf, digits), rows_of(want_pdf, digits)
    assert len(got) == len(want), (len(got), len(want))
    if not ordered:
        got, want = sorted(got, key=_key), sorted(want, key=_key)
    bad = [(g, w) for g, w in zip(got, want) if g != w]
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[:3]}"
