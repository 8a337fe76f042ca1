"""Key-value hashes (``hash_key -> field -> value``), last write winning per field.

Jobs write *totals or values, never increments*, so replaying a micro-batch
rewrites the same values.  Rows are handed to a client with an ``hset``
method, one connection per partition; ``hash_content`` states what the hash
holds after a sequence of writes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpulse.functions.shipping import ship_by_value
from clickpulse.operators.dedup import latest_by_id


def hash_rows(df: DataFrame, hash_key: str, field: Column, value: Column) -> DataFrame:
    """Rows ``hash_key, field, value`` of one hash, all as text."""
    return df.select(
        F.lit(hash_key).alias("hash_key"), field.cast("string").alias("field"), value.cast("string").alias("value")
    )


def write_with_client(rows: DataFrame, make_client: Callable[[], object]) -> None:
    """``HSET`` every row through a client built once per partition."""

    def write_partition(part: Iterable) -> None:
        client = make_client()
        try:
            for r in part:
                client.hset(r["hash_key"], r["field"], r["value"])
        finally:
            close = getattr(client, "close", None)
            if close:
                close()

    rows.foreachPartition(write_partition)


def hash_content(writes: DataFrame, order_col: str) -> DataFrame:
    """Hash content after applying ``writes`` (``hash_key, field, value, <order_col>``) in order."""
    keyed = writes.withColumn("_key", F.struct("hash_key", "field"))
    return latest_by_id(keyed.select("_key", "value", order_col), "_key", order_col).select(
        "_key.hash_key", "_key.field", "value"
    )

ship_by_value(__name__)
