"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.llm.storage import stored


def _both_ways(links: DataFrame) -> DataFrame:
    return links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _large_star(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node around it."""
    around = _both_ways(links)
    least = around.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    return around.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("least"))
    moved = down.join(least, "a").filter("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.unionByName(least.select("a", F.col("least").alias("b"))).distinct()


def component_roots(links: DataFrame) -> DataFrame:
    """Map every linked node (``node``) to the smallest node of its component (``root``).

    ``links`` has the columns ``a`` and ``b``. The number of passes grows with the
    logarithm of the longest chain. No task holds a component.
    """
    current = stored(links.filter("a != b").distinct())
    state = None
    while True:
        digest = current.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if digest == state:
            return current.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = digest
        current = stored(_small_star(_large_star(current)))
