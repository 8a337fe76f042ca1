"""Top-N products per event type, category and window."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.config import TOP_N


def top_products(counts: DataFrame, n: int = TOP_N) -> DataFrame:
    """Keep the ``n`` most counted products per ``(event, category, start_ms)``.

    Ties are broken by product name in binary order.  ``row_number`` with a
    ``<= n`` filter lets Spark insert a ``WindowGroupLimit`` before the shuffle,
    so each task forwards at most ``n`` rows per group.
    """
    w = Window.partitionBy("event", "category", "start_ms").orderBy(F.desc("cnt"), F.asc("product"))
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= n)
        .select("event", "category", "product", "cnt", "start_ms", "end_ms", F.col("rank").cast("int"))
    )
