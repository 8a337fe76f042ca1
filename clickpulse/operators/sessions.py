"""Visits of a device: events less than a gap apart.

Two events in the same slot of the length of the gap always belong to one visit. So events are
counted per slot first, in parallel and partly before the shuffle, and only the slots of a device
are put in order. An emulator that sends a tenth of all events has no more slots a day than a
phone that is never put down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.config import SESSION_GAP_MS


def device_sessions(events: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Split each device's events into sessions; one starts more than ``gap_ms`` after the event before it.

    Returns ``device``, ``session`` (1, 2, 3 by time), ``start_ms``, ``end_ms``, ``events`` and ``purchases``.
    Events without a device or a time (null or 0) have no place in a session.
    """
    placed = events.filter(F.col("device").isNotNull() & (F.col("time") > 0))
    slots = placed.groupBy("device", F.expr(f"time div {int(gap_ms)}").alias("_slot")).agg(
        F.min("time").alias("start_ms"), F.max("time").alias("end_ms"), F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("event") == "purchase").alias("purchases"))
    by_time = Window.partitionBy("device").orderBy("start_ms")
    starts = F.coalesce(F.col("start_ms") - F.lag("end_ms").over(by_time) > gap_ms, F.lit(True))
    numbered = slots.withColumn("_starts", starts.cast("long")).withColumn("session", F.sum("_starts").over(by_time))
    return numbered.groupBy("device", "session").agg(
        F.min("start_ms").alias("start_ms"), F.max("end_ms").alias("end_ms"),
        F.sum("events").alias("events"), F.sum("purchases").alias("purchases"))
