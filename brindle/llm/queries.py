"""The corpus operators applied to a data folder's ``documents`` table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brindle.llm import language, licenses, mixing, near_dedup, neighbors, pieces, quality, repeats, secrets, shards
from brindle.llm.text import word_count
from brindle.sources.tables import read_table

SHARDS = 8
SOURCE_WEIGHTS = [5, 2, 1]
PIECE_MODEL = "piece_bpe_32k.model"


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in eight shuffled shards of equal row counts."""
    documents = read_table(spark, data_dir, "documents")
    text = F.col("record.text")
    return shards.shuffled_shards(documents, SHARDS).select(
        F.col("record.doc_id").alias("doc_id"),
        (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a 5:2:1 mix of the sources takes from every document."""
    documents = read_table(spark, data_dir, "documents")
    mix = mixing.mixed(documents, F.col("doc_id"), F.col("source"), word_count(F.col("text")), weights=SOURCE_WEIGHTS)
    return mix.select(F.col("record.doc_id").alias("doc_id"), "size", "source_size", "target",
                      (F.col("size") * F.col("copies")).alias("taken"))


def documents_by_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of every document and whether the quality rules keep it."""
    documents = read_table(spark, data_dir, "documents")
    rules = quality.fit_rules(documents, read_table(spark, data_dir, "labels"), key="doc_id", text="text", quality="quality")
    judged = quality.judged(documents, "text", rules)
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "rule")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles."""
    groups = near_dedup.near_duplicates(read_table(spark, data_dir, "documents"), "doc_id", "text", shingle_words=3, percent=85)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def documents_as_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece ids of every document, and whether they decode to its text."""
    model = pieces.PieceModel(os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL))
    documents = read_table(spark, data_dir, "documents")
    encoded = documents.select("doc_id", "text", pieces.piece_ids(F.col("text"), model).alias("piece_ids"))
    back = pieces.piece_text(F.col("piece_ids"), model)
    return encoded.select("doc_id", F.size("piece_ids").alias("n_pieces"), "piece_ids",
                          (back == F.coalesce("text", F.lit(""))).alias("decodes"))


def documents_with_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets per document: counts of the known forms and all spans."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = secrets.with_secrets(documents, "text")
    names = F.array(*map(F.lit, secrets.KINDS))
    known = F.filter("secrets", lambda s: s["kind"] < 3)

    def count(kind: int):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")

    def written(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")

    return found.select(
        "doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
        F.sha2(written(known), 256).alias("base_sha256"), written(F.col("secrets")).alias("spans"))


def documents_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    documents = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language.fit_languages(documents.where(~held_out), "doc_id", "text", "lang")
    found = documents.select("doc_id", held_out.alias("held_out"), language.predicted_language(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.language").alias("lang_pred"), F.col("found.score").alias("score"))


def documents_with_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licence notices of every document."""
    documents = read_table(spark, data_dir, "documents")
    model = licenses.fit_licenses(documents, "doc_id", "text")
    found = documents.select("doc_id", licenses.license_notices(F.col("text"), model).alias("notices"))
    return found.select("doc_id", F.array_distinct("notices.family").alias("families"), "notices")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What removing earlier passages of 100 bytes takes from every document."""
    found = repeats.repeated_passages(read_table(spark, data_dir, "documents"), "doc_id", "text")
    removed = F.aggregate("spans", F.lit(0), lambda n, s: n + s["end"] - s["start"])
    digest = F.arrow_udf(repeats.digest_of_rest, "string")
    return found.select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        removed.cast("long").alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
        digest("text", "spans").alias("kept_sha256"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    found = neighbors.nearest(read_table(spark, data_dir, "embeddings"), "vec_id", "embedding", F.col("vec_id") % 100 == 0)
    return found.select(F.col("query_key").alias("query_id"), "rank", F.col("key").alias("vec_id"), F.col("distance").alias("score"))
