"""Registry jobs without reference SQL, against brute-force pandas versions."""

import unicodedata

import pandas as pd

from brindle.plans import registry


def test_spelling_clusters_brute_force(spark, sf0001):
    pdf = pd.read_parquet(f"{sf0001}/dog_registry.parquet", columns=["breed1", "breed2"])
    spellings = pd.concat([pdf["breed1"], pdf["breed2"]]).dropna()

    def key(s):
        bare = "".join(c for c in unicodedata.normalize("NFKD", s) if not unicodedata.combining(c))
        return " ".join(bare.casefold().split())

    counts = spellings.value_counts()
    want = {}
    for s, n in counts.items():
        k = key(s)
        spell, rows = want.get(k, (set(), 0))
        want[k] = (spell | {s}, rows + int(n))
    got = {r["key"]: (set(r["variants"]), r["rows"], r["spellings"])
           for r in registry.breed_spelling_clusters(spark, sf0001).collect()}
    assert set(got) == set(want)
    for k, (spell, rows) in want.items():
        assert got[k][0] == spell and got[k][1] == rows and got[k][2] == len(spell)


def test_pure_shares_by_key_brute_force(spark, sf0001):
    from brindle.functions.text import text_key

    pdf = pd.read_parquet(f"{sf0001}/dog_registry.parquet")
    owned = pdf[pdf["owner_id"].notna()]
    got = {r["value"]: r for r in registry.pure_breed_shares_by_key(spark, sf0001).collect()}
    for v in ("Labrador Retriever", "Chihuahua"):
        k = text_key(v)
        b1 = owned["breed1"].map(lambda s: text_key(s) if s is not None else None)
        b2 = owned["breed2"].map(lambda s: text_key(s) if s is not None else None)
        first = (b1 == k) & owned["breed1_mixed"].isna() & owned["breed2"].isna()
        second = (b2 == k) & owned["breed2_mixed"].isna() & owned["breed1"].isna()
        exact = ((owned["breed1"] == v) & owned["breed1_mixed"].isna() & owned["breed2"].isna()) | (
            (owned["breed2"] == v) & owned["breed2_mixed"].isna() & owned["breed1"].isna())
        assert got[v]["key_rows"] == int((first | second).sum())
        assert got[v]["exact_rows"] == int(exact.sum())
        assert got[v]["total"] == len(pdf) and got[v]["key_rows"] >= got[v]["exact_rows"]
