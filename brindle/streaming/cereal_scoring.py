"""Scoring products with a saved rating model as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame

from brindle.operators import regression as reg
from brindle.streaming import registry_feed as feed


def score_arrivals(products: DataFrame, model_path: str, target: str, checkpoint: str) -> None:
    """Append every new product's prediction to the Parquet table at ``target``.

    ``products`` is a stream with ``product_id``, ``rating`` and the model's features.  The
    model is loaded from ``model_path`` at each start, so a retrained one takes effect
    with the next start and for products that arrive from then on.  A restart from
    ``checkpoint`` neither skips a product nor scores it again, also if it is re-sent.
    The prediction is never clamped, and NULL if a feature is."""
    model = reg.load_linear(model_path)
    new = feed.drop_resent(products.select("product_id", "rating", *model.features), key="product_id")
    scored = new.select("product_id", "rating", model.prediction().alias("prediction"))
    feed.run_to_end(scored.writeStream.format("parquet").option("path", target).outputMode("append"), checkpoint)
