"""Appending rows to a relational table over JDBC, in batches, without duplicates on retry."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def append_batch(df: DataFrame, url: str, table: str, batch_rows: int = 50, properties: dict | None = None) -> None:
    """Append ``df`` with batched positional inserts of ``batch_rows`` rows per round trip."""
    props = {"batchsize": str(batch_rows), **(properties or {})}
    df.write.mode("append").jdbc(url, table, properties=props)


def only_new_rows(batch: DataFrame, existing_keys: DataFrame, key: str) -> DataFrame:
    """Rows of ``batch`` whose ``key`` is not yet stored, so a retried batch inserts nothing twice."""
    return batch.join(existing_keys.select(key), key, "left_anti")


def stored_keys(table: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Keys of ``table`` between the batch's lowest and highest, so that the scan skips the rest; none for an empty batch."""
    low, high = batch.agg(F.min(key), F.max(key)).first()
    return table.select(key).filter(F.col(key).between(F.lit(low), F.lit(high)))


def idempotent_jdbc_writer(
    url: str, table: str, key: str = "seq", batch_rows: int = 50, properties: dict | None = None
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that appends only rows whose key the table does not hold yet.

    The stored keys are read with a range predicate on the batch's key bounds,
    which the database evaluates, so the check reads only the batch's range.
    """
    props = dict(properties or {})

    def write(batch: DataFrame, batch_id: int) -> None:
        bounds = batch.agg(F.min(key).alias("lo"), F.max(key).alias("hi")).first()
        if bounds is None or bounds["lo"] is None:
            return
        stored = batch.sparkSession.read.jdbc(
            url, f"(SELECT {key} FROM {table} WHERE {key} BETWEEN {bounds['lo']} AND {bounds['hi']}) k",
            properties=props,
        )
        append_batch(only_new_rows(batch, stored, key), url, table, batch_rows, props)

    return write
