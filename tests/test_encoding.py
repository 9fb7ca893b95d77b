"""Vocabularies: code-point order, NULL last, unseen values, decoding."""

from brindle.operators import encoding


def test_vocabulary_order_and_null(spark):
    df = spark.createDataFrame([("Z",), ("a",), ("b",), ("Ä",), (None,), ("a",), ("Chihuahua ",), ("Chihuahua",)],
                               "c string")
    v = sorted((r["code"], r["value"]) for r in encoding.vocabulary(df, ["c"]).collect())
    assert [x[1] for x in v] == ["Chihuahua", "Chihuahua ", "Z", "a", "b", "Ä", None]
    assert [x[0] for x in v] == list(range(7))


def test_encode_decode_round_trip_and_unseen(spark):
    train = spark.createDataFrame([("x",), ("y",), (None,)], "c string")
    vocab = encoding.vocabulary(train, ["c"])
    rows = spark.createDataFrame([(1, "y"), (2, None), (3, "new")], "id long, c string")
    coded = encoding.encode(rows, vocab, ["c"], vocab_size=3)
    codes = {r["id"]: r["c_code"] for r in coded.collect()}
    assert codes == {1: 1, 2: 2, 3: None}
    back = encoding.decode(coded.select("id", "c_code"), vocab, [("c_code", "c", "c")], vocab_size=3)
    assert {r["id"]: r["c"] for r in back.collect()} == {1: "y", 2: None, 3: None}


def test_spelling_key_groups_variants(spark):
    from brindle.functions.text import spelling_key
    from pyspark.sql import functions as F
    # made-up spellings for the test, with an NFD accent and odd blanks
    vals = ["Epagneul Breton", "épagneul  breton ", "Épagneul Breton", "Chihuahua", " chihuahua", "Boxer"]
    df = spark.createDataFrame([(v,) for v in vals], "s string")
    keys = {r["s"]: r["k"] for r in df.select("s", spelling_key(F.col("s")).alias("k")).collect()}
    assert keys["Epagneul Breton"] == keys["épagneul  breton "] == keys["Épagneul Breton"] == "epagneul breton"
    assert keys["Chihuahua"] == keys[" chihuahua"] != keys["Boxer"]


def test_values_are_sorted_in_their_own_type(spark):
    df = spark.createDataFrame([(9, -1.5, "9"), (10, 2.0, "10"), (None, 10.0, "b")], "i int, d double, s string")
    got = {(r.column_name, r.value): r.code for r in encoding.vocabulary(df, ["i", "d", "s"]).collect()}
    assert [got["i", "9"], got["i", "10"], got["i", None]] == [0, 1, 2]
    assert [got["d", "-1.5"], got["d", "2.0"], got["d", "10.0"]] == [0, 1, 2] and [got["s", "10"], got["s", "9"]] == [0, 1]


def test_ranks_from_ranges_equal_ranks_from_one_task(spark, tmp_path, monkeypatch):
    df = spark.range(200_000).selectExpr(
        "id * 7919 % 200003 AS number", "sha1(CAST(id % 50000 AS STRING)) AS text", "IF(id % 3 = 0, NULL, 'x') AS few")
    columns = ["number", "text", "few"]
    vocab, size = encoding.write_vocabulary(df, columns, str(tmp_path / "one"))
    monkeypatch.setattr(encoding, "RANKED_AT_ONCE", 1000)
    ranged, same = encoding.write_vocabulary(df, columns, str(tmp_path / "ranges"))
    assert size == same == 250_002
    assert vocab.count() == size and vocab.exceptAll(ranged).isEmpty()
