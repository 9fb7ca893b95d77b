"""From raw documents to token ids, in five stages.

Each stage takes (spark, docs, data_dir) and returns a DataFrame.  ``run``
writes each stage's result to the session's shared folder and reads it back as
the next one's input.  All stages but the last return the columns of
``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brindle.llm import mixing, near_dedup, pieces, quality, secrets
from brindle.llm.queries import PIECE_MODEL, SOURCE_WEIGHTS
from brindle.llm.storage import broadcast_if_few, saved
from brindle.llm.text import word_count
from brindle.session import work_tables
from brindle.sources.tables import read_table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject, empty ones included."""
    rules = quality.fit_rules(docs, read_table(spark, data_dir, "labels"), key="doc_id", text="text", quality="quality")
    return quality.judged(docs.select(COLUMNS), "text", rules).where("kept").select(COLUMNS)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document of least id in every group of near duplicates.

    Texts count as near duplicates from 80 % of common five-word shingles on.
    Only the texts decide: rows without an id or with a repeated one are documents
    like any other.  Ids come before NULL, and of equal ones the first row stays."""
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row")
    with work_tables(spark) as made:
        ids = docs.agg(F.count("*"), F.count_distinct("doc_id")).first()
        if ids[0] == ids[1]:
            rows = docs.select(COLUMNS).withColumn("row", F.col("doc_id"))
        else:  # Numbers given anew on each read could differ, so they are written down.
            rows = saved(docs.select(COLUMNS).withColumn("row", F.monotonically_increasing_id()), "numbered-documents")
        groups = near_dedup.near_duplicates(rows, "row", "text").select("row", "component_id")
        kept = rows.select("row", "doc_id").join(groups, "row").groupBy("component_id").agg(F.min(order).alias("first"))
        firsts = broadcast_if_few(saved(kept.select("first.row"), "kept-documents"))
        return made.only(rows.join(firsts, "row", "left_semi").select(COLUMNS))


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace every secret by a mark; all documents stay."""
    found = secrets.with_secrets(docs.select(COLUMNS), "text")
    found = found.withColumn("text", secrets.without_secrets(F.col("text"), F.col("secrets")))
    return found.withColumn("n_chars", F.char_length("text").cast("long")).select(COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Bring the sources to their target shares: each document comes as often as
    the mix takes it, up to three times, or not at all."""
    mix = mixing.mixed(docs.select(COLUMNS), F.col("doc_id"), F.col("source"), word_count(F.col("text")), weights=SOURCE_WEIGHTS)
    copies = F.explode(F.array_repeat(F.lit(0), F.col("copies")))
    return mix.select("record.*", copies.alias("copy")).select(COLUMNS)


def to_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode every document as piece ids."""
    model = pieces.PieceModel(os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL))
    return docs.select("doc_id", "source", pieces.piece_ids(F.col("text"), model).alias("piece_ids"))


STAGES = [
    ("quality rules", keep_good_texts),
    ("near duplicates", keep_one_of_each_group),
    ("secrets", mask_secrets),
    ("source mix", mix_sources),
    ("pieces", to_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the folder's ``documents`` table.

    Each stage's tables are removed once the next one's result is written, so only the
    last result stays."""
    docs = read_table(spark, data_dir, "documents")
    with work_tables(spark) as made:
        for name, stage in STAGES:
            docs = made.only(saved(stage(spark, docs, data_dir), name.replace(" ", "-")))
    return docs
