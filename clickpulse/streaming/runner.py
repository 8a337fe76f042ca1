"""Running streaming queries and reading back what their sinks hold.

Aggregates in ``update`` mode emit the new *total* of every key that changed
in a micro-batch.  ``latest_totals_writer`` appends those totals to a table
with the batch id as version; reading the table back keeps the latest version
per key, so a replayed batch rewrites the same totals and never double counts.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickpulse.operators.dedup import latest_by_id


def run_available(
    stream: DataFrame,
    checkpoint: str,
    output_mode: str = "append",
    path: str | None = None,
    foreach_batch: Callable[[DataFrame, int], None] | None = None,
    fmt: str = "parquet",
) -> StreamingQuery:
    """Process everything available now, then stop; progress is kept in ``checkpoint``.

    Starting again with the same checkpoint resumes after the last processed
    input, so stops between runs neither repeat nor miss input.
    """
    writer = stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    if foreach_batch is not None:
        writer = writer.foreachBatch(foreach_batch)
    else:
        writer = writer.format(fmt).option("path", path)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def latest_totals_writer(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function appending a batch's rows with the batch id as ``_version``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("_version", F.lit(batch_id).cast("long")).write.mode("append").parquet(path)

    return write


def read_latest_totals(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """Per key, the row of the latest batch that wrote it."""
    rows = spark.read.parquet(path).withColumn("_key", F.struct(*keys))
    latest = latest_by_id(rows.drop(*keys), "_key", "_version")
    return latest.select("_key.*", *[c for c in latest.columns if c not in ("_key", "_version")])


def run_with_restarts(
    start: Callable[[], StreamingQuery], restarts: int = 2, delay_seconds: float = 5.0
) -> StreamingQuery:
    """Start a query and start it again after a failure, at most ``restarts`` times, ``delay_seconds`` apart.

    ``start`` must use the same checkpoint folder on every call, so each restart
    resumes input position and state where the failed run left them.
    """
    attempt = 0
    while True:
        query = start()
        try:
            query.awaitTermination()
            return query
        except Exception:
            if attempt >= restarts:
                raise
            attempt += 1
            time.sleep(delay_seconds)
