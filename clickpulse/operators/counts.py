"""Keyed counts of startups and words.

The startup counters count *events*, not distinct users: each startup row adds 1
to its group.  Every count here is a plain ``groupBy().count()``, so Spark
aggregates partially on the map side before the shuffle and a hot group (one
emulator device, one operating system) costs one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.functions.events import flag_or_zero
from clickpulse.functions.timefmt import bucket_date, bucket_hour, hour_bucket
from clickpulse.operators.filters import startups


def startups_by_os(events: DataFrame) -> DataFrame:
    """Startup rows per ``(os, nu)``; a null ``nu`` counts as 0."""
    return (
        startups(events)
        .groupBy("os", flag_or_zero(F.col("nu")).alias("nu"))
        .agg(F.count(F.lit(1)).alias("cnt"))
    )


def startups_by_new_flag(events: DataFrame) -> DataFrame:
    """Startup rows per new-user flag."""
    return (
        startups(events)
        .groupBy(flag_or_zero(F.col("nu")).alias("nu"))
        .agg(F.count(F.lit(1)).alias("cnt"))
    )


def startups_by_province(located: DataFrame) -> DataFrame:
    """Startup rows per ``(province, nu)`` of events whose province is already resolved."""
    return (
        startups(located)
        .groupBy("province", flag_or_zero(F.col("nu")).alias("nu"))
        .agg(F.count(F.lit(1)).alias("cnt"))
    )


def startups_by_hour(events: DataFrame, zone: str = "UTC") -> DataFrame:
    """Startup rows per calendar ``(date, hour, os)`` of the event time in ``zone``.

    Rows are grouped by an integer hour bucket; date and hour text is formatted
    once per group, not once per event.
    """
    rows = startups(events).filter(F.col("time").isNotNull())
    counted = rows.groupBy(hour_bucket(F.col("time"), zone).alias("_h"), "os").agg(F.count(F.lit(1)).alias("cnt"))
    return counted.select(bucket_date(F.col("_h")).alias("date"), bucket_hour(F.col("_h")).alias("hour"), "os", "cnt")


def active_devices_by_hour(events: DataFrame, zone: str = "UTC") -> DataFrame:
    """Distinct devices per calendar ``(date, hour)`` of the event time in ``zone``.

    The distinct ``(hour bucket, device)`` pairs are found first (partially
    aggregated, so a device with many events costs one row per task), then
    counted per hour; date and hour text is formatted once per hour.
    """
    rows = events.filter(F.col("device").isNotNull() & F.col("time").isNotNull())
    pairs = rows.select(hour_bucket(F.col("time"), zone).alias("_h"), "device").distinct()
    counted = pairs.groupBy("_h").agg(F.count(F.lit(1)).alias("devices"))
    return counted.select(bucket_date(F.col("_h")).alias("date"), bucket_hour(F.col("_h")).alias("hour"), "devices")


def word_counts(tokens: DataFrame, word_col: str = "token") -> DataFrame:
    """Occurrences per word."""
    return tokens.groupBy(F.col(word_col).alias("word")).agg(F.count(F.lit(1)).alias("cnt"))
