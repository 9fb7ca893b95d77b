"""The rating model in use: trained on the CSV batches, applied to the catalogue."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from brindle import session
from brindle.operators import regression as reg
from brindle.plans import feed, ingest
from brindle.sources import tables
from brindle.streaming.cereal_scoring import score_arrivals


def catalogue_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the rating model on all CSV batches, save it, and score the cereal
    catalogue as a stream.  Every product comes out once."""
    folder = session.new_output_path(spark, "cereal_scoring")
    model, target, checkpoint = (os.path.join(folder, part) for part in ("model", "scores", "checkpoint"))
    training = reg.usable_rows(ingest.cereal_csv_inferred(spark, data_dir), tables.CEREAL_FEATURES_11)
    reg.save_linear(training, tables.CEREAL_FEATURES_11, model)
    score_arrivals(feed.table_stream(spark, data_dir, "cereal_products"), model, target, checkpoint)
    return spark.read.parquet(target)
