"""Projections of events into keyed records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keyed_product_fields(events: DataFrame) -> DataFrame:
    """``seq, os``, the nested product category and name, and a literal 1 for keyed counting."""
    return events.select(
        "seq",
        "os",
        F.col("product.category").alias("category"),
        F.col("product.name").alias("product"),
        F.lit(1).cast("int").alias("one"),
    )
