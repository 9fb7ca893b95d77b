"""The corpus pipeline on small made-up documents."""

import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from brindle import session
from brindle.llm import mixing, pieces

WORDS = "alder birch cedar dogwood elm fir ginkgo hazel ivy juniper kapok larch maple nutmeg oak pine".split()


def prose(seed, n):
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


@pytest.fixture
def folder(spark, tmp_path):
    """Good texts, junk, a copy and an invented password, from three sources."""
    rows = [(k, prose(k, 80), "en", f"s{k % 3}") for k in range(60)]
    rows += [(100 + k, "# $ | " * 30, "en", "s0") for k in range(20)]
    rows += [(200, rows[1][1], "en", "s1"), (201, prose(9, 60) + " password = hunter2222", "en", "s2"), (202, None, None, None)]
    documents = spark.createDataFrame([(*r, len(r[1] or "")) for r in rows], "doc_id long, text string, lang string, source string, n_chars long")
    documents.write.parquet(str(tmp_path / "documents.parquet"))
    labels = documents.select("doc_id", F.col("doc_id").between(100, 199).cast("int").alias("toxic"))
    labels.select("doc_id", (1 - F.col("toxic")).alias("quality"), "toxic").write.parquet(str(tmp_path / "labels.parquet"))
    return str(tmp_path)


def test_run_leaves_only_its_result(spark, folder):
    tables = os.path.join(session.work_root(spark), "tables").removeprefix("file:")
    before = set(os.listdir(tables)) if os.path.exists(tables) else set()
    got = corpus_pipeline.run(spark, folder).collect()
    new = set(os.listdir(tables)) - before
    assert len(new) == 1 and new.pop().startswith("pieces-")
    model = pieces.PieceModel(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    texts = {r.doc_id: model.decode(np.array(r.piece_ids)) for r in got}
    assert not set(texts) & {*range(100, 120), 200, 202}
    assert 201 not in texts or texts[201].endswith(" <secret>")
    assert all(texts[k] == prose(k, 80) for k in texts if k < 60)
    assert max(Counter(r.doc_id for r in got).values()) <= 3


def test_mix_cuts_through_equal_rows(spark):
    # Rows without an id, most of them equal, as in tables merged without ids.
    rows = [(None, "a", 10)] * 500 + [(None, None, 7 + k % 2) for k in range(500)]
    df = spark.createDataFrame(rows, "id long, source string, size long").repartition(4)
    got = mixing.mixed(df, F.col("id"), F.col("source"), F.col("size"), weights=[1, 3]).collect()
    assert len(got) == 1000
    for source in ("a", None):
        mine = [r for r in got if r.record.source == source]
        assert len(mine) == 500 and abs(sum(r.size * r.copies for r in mine) - mine[0].target) <= 5


def test_mix_moves_no_records(spark):
    df = spark.range(1000).selectExpr("id", "CAST(id % 3 AS STRING) AS source", "repeat('x', 50) AS text")
    mix = mixing.mixed(df, F.col("id"), F.col("source"), F.lit(1), weights=[5, 2, 1])
    plan = mix._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
