"""Clean registry, filled age bands, the newest-snapshot test and the public release."""

import unicodedata
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F
from brindle.plans import classifier, clean, release
from brindle.sources import tables
from compare import assert_same, duck

FOLDERS = pytest.mark.parametrize("folder", ["sf0.001", "odd"])


@FOLDERS
@pytest.mark.parametrize("job,sql", [(release.public_release, release.PUBLIC_RELEASE_SQL)])
def test_jobs_match_sql(spark, data_root, folder, job, sql):
    assert_same(job(spark, f"{data_root}/{folder}"), duck(f"{data_root}/{folder}"), sql)


def test_release_files_hold_no_ids(spark, sf0001, tmp_path):
    groups = release.released_groups(tables.registry(spark, sf0001), str(tmp_path / "work"))
    assert not {"entry_id", "dog_id", "owner_id"} & set(groups.columns) and groups.where("owners < 5").isEmpty()
    none = release.released_groups(tables.registry(spark, sf0001).limit(0), str(tmp_path / "empty"))
    assert none.count() == 0


@FOLDERS
def test_clean_registry(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    rows = duckdb.sql(f"SELECT DISTINCT ON (entry_id) entry_id, breed1, breed2, dog_sex, birth_year FROM '{path}/dog_registry.parquet'").fetchall()

    def tidy(text):
        return unicodedata.normalize("NFC", " ".join(text.split()))

    def key(text):
        return "".join(c for c in unicodedata.normalize("NFD", tidy(text).lower()) if unicodedata.category(c) != "Mn")

    seen = defaultdict(Counter)
    for _, *breeds, _, _ in rows:
        for breed in breeds:
            if breed is not None:
                seen[key(breed)][tidy(breed)] += 1
    best = {k: min(c, key=lambda s: (-c[s], s)) or None for k, c in seen.items()}
    wanted = {}
    for entry, one, two, sex, year in rows:
        sex, year = (sex or "").strip().lower(), (year or "").strip()
        wanted[entry] = (one and best[key(one)], two and best[key(two)], sex if sex in ("m", "f") else None,
                         int(year) if len(year) == 4 and year.isascii() and year.isdigit() else None)
    got = clean.standardized_registry(spark, path)
    assert got.columns == tables.REGISTRY_COLUMNS and got.count() == len(rows)
    assert {r.entry_id: (r.breed1, r.breed2, r.dog_sex, r.birth_year) for r in got.collect()} == wanted


def test_cleaning_twice_changes_nothing(spark, tmp_path):
    # Made-up spellings: white space of all kinds, both Unicode forms, a tie, blank text.
    breeds = [" Épagneul  Breton\t", "Épagneul Breton", "epagneul breton", "Zwerg", "ZWERG", " ", None]
    rows = [(k, b, None, " M", " 2011\n") for k, b in enumerate(breeds)] + [(4, "ZWERG", None, " M", " 2011\n")] * 5
    df = spark.createDataFrame(rows, "entry_id long, breed1 string, breed2 string, dog_sex string, birth_year string")
    once = clean.standardized(df, str(tmp_path / "a"))
    assert [r.breed1 for r in once.orderBy("entry_id").collect()] == ["Épagneul Breton"] * 3 + ["ZWERG"] * 2 + [None] * 2
    assert {(r.dog_sex, r.birth_year) for r in once.collect()} == {("m", 2011)}
    twice = clean.standardized(once, str(tmp_path / "b"))
    assert once.exceptAll(twice).isEmpty() and twice.exceptAll(once).isEmpty()
