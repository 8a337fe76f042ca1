"""Messages and active devices per event and minute of the queue's own clock, while they arrive.

The record's timestamp decides, not the time that a device claims. Each minute is published once, when the
watermark passes its end, and then leaves the state. Until then the state remembers which offsets the minute
holds, so a message that is delivered again counts once; copies that come later find the minute closed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickpulse.config import ACTIVITY_WINDOW, WATERMARK_DELAY_MS
from clickpulse.operators.parsing import parse_events
from clickpulse.plans.etl import EtlSettings
from clickpulse.streaming.jobs import window_bounds
from clickpulse.streaming.runner import run_with_restarts


def activity_stream(records: DataFrame, delay_ms: int = WATERMARK_DELAY_MS, window: str = ACTIVITY_WINDOW) -> DataFrame:
    """``event, start_ms, end_ms, messages, devices`` of topic records with a ``record_ts`` (``append`` mode).

    Messages that don't parse count nowhere, but move the watermark. A device counts once per event and window,
    however many messages it sends; it also takes one place in the state.
    """
    timed = records.withWatermark("record_ts", f"{delay_ms} milliseconds").select(
        "topic", "partition", "offset", F.col("value").cast("string").alias("value"), F.window("record_ts", window).alias("window"))
    once = timed.dropDuplicates(["topic", "partition", "offset", "window"])
    by_device = parse_events(once, keep=("window",)).groupBy("window", "event", "device").agg(F.count(F.lit(1)).alias("messages"))
    active = by_device.groupBy("window", "event").agg(F.sum("messages").alias("messages"), F.count("device").alias("devices"))
    return window_bounds(active).select("event", "start_ms", "end_ms", "messages", "devices")


def run(spark: SparkSession, settings: EtlSettings, output: str, records: DataFrame | None = None, available_now: bool = False,
        restart_delay_seconds: float = 5.0) -> StreamingQuery:
    """Append closed minutes to the parquet table ``output``; after a failure, start again up to 2 times.

    The table's log names the files of each micro-batch once, so a repeated batch publishes nothing twice. ``records``
    defaults to a subscription of the configured topics, whose ``timestamp`` is the record's.
    """

    def start() -> StreamingQuery:
        source = records if records is not None else settings.read_topics(spark).withColumnRenamed("timestamp", "record_ts")
        writer = (activity_stream(source).writeStream.outputMode("append").format("parquet").option("path", output)
                  .option("checkpointLocation", settings.checkpoint))
        return settings.triggered(writer, available_now).start()

    return run_with_restarts(start, restarts=2, delay_seconds=restart_delay_seconds)
