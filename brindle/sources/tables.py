"""Reading the input tables by name from a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

REGISTRY_COLUMNS = [
    "entry_id", "snapshot_date", "loaded_at", "dog_id", "owner_id", "owner_age_band",
    "district", "breed1", "breed1_mixed", "breed2", "breed2_mixed", "birth_year",
    "dog_sex", "coat_color",
]

# Registry CSV export header, in file order.
REGISTRY_CSV_COLUMNS = [
    "entry_id", "owner_id", "owner_age_band", "district", "breed1", "breed1_mixed",
    "breed2", "breed2_mixed", "birth_year", "dog_sex", "coat_color",
]

# Cereal nutrition columns in catalogue order (the twelve model features).
CEREAL_FEATURES_12 = [
    "calories", "protein", "fat", "sodium", "fiber", "carbo", "sugars", "potass",
    "vitamins", "shelf", "weight", "cups",
]
# The eleven features of the final rating model: the twelve without shelf.
CEREAL_FEATURES_11 = [c for c in CEREAL_FEATURES_12 if c != "shelf"]


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))


def registry(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "dog_registry")


def cereals(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cereal_products")
