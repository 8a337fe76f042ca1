"""Batch reports over typed app events (table ``app_events``) and the IP lookup cache.

Each function takes a SparkSession and the folder holding the tables, and
returns a lazy DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.config import LATE_BATCH_ROWS, SLIDE_MS, WATERMARK_DELAY_MS, WINDOW_MS
from clickpulse.functions.events import flag_or_zero, is_not_startup
from clickpulse.operators import (
    bloom, counts, filters, first_seen, geo, journeys, ordered, projection, ranking, sessions, windows,
)
from clickpulse.sources.tables import read_table

#: Arrival order is ranked in blocks of so many ``seq`` values. Small ones spread evenly over the tasks.
RANK_BLOCK = 1 << 16


def _events(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "app_events")


def _startups(spark: SparkSession, folder: str) -> DataFrame:
    return filters.startups(_events(spark, folder))


def startup_events(spark: SparkSession, folder: str) -> DataFrame:
    """Startup events only: ``seq, device, event``."""
    return _startups(spark, folder).select("seq", "device", "event")


def non_startup_events(spark: SparkSession, folder: str) -> DataFrame:
    """Every event but startups, events without a name included: ``seq, device, event``."""
    return filters.non_startups(_events(spark, folder)).select("seq", "device", "event")


def keyed_product_fields(spark: SparkSession, folder: str) -> DataFrame:
    """``seq, os, category, product, one`` of every event."""
    return projection.keyed_product_fields(_events(spark, folder))


def startups_by_os(spark: SparkSession, folder: str) -> DataFrame:
    """Startup counts per operating system and new-user flag."""
    return counts.startups_by_os(_events(spark, folder))


def startups_by_new_flag(spark: SparkSession, folder: str) -> DataFrame:
    """Startup counts per new-user flag."""
    return counts.startups_by_new_flag(_events(spark, folder))


def startups_by_hour(spark: SparkSession, folder: str, zone: str = "UTC") -> DataFrame:
    """Startup counts per calendar date, hour and operating system, in ``zone``."""
    return counts.startups_by_hour(_events(spark, folder), zone)


def located_events(spark: SparkSession, folder: str) -> DataFrame:
    """Every event with province and city set from the IP lookup cache: ``seq, ip, province, city``."""
    located = geo.enrich_geo(_events(spark, folder), read_table(spark, folder, "ip_lookups"))
    return located.select("seq", "ip", "province", "city")


def location_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """One row per distinct event IP with its lookup outcome."""
    return geo.geo_dimension(_events(spark, folder), read_table(spark, folder, "ip_lookups"))


def startups_by_province(spark: SparkSession, folder: str) -> DataFrame:
    """Startup counts per located province and new-user flag.

    Startups are filtered before the lookup join so that only they cross it.
    """
    located = geo.enrich_geo(_startups(spark, folder).select("ip", "province", "city", "nu", "event"),
                             read_table(spark, folder, "ip_lookups"))
    return counts.startups_by_province(located)


def sliding_product_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Events per event type, category and product in 5-minute windows sliding every minute."""
    return windows.sliding_counts(_events(spark, folder))


def top_products(spark: SparkSession, folder: str) -> DataFrame:
    """The three most counted products per event type, category and sliding window."""
    return ranking.top_products(windows.sliding_counts(_events(spark, folder)))


def _startup_flags(spark: SparkSession, folder: str) -> DataFrame:
    return _startups(spark, folder).select("seq", "device_type", "device", "os", "nu")


def first_seen_startups(spark: SparkSession, folder: str) -> DataFrame:
    """Startups with ``nu = 1`` on each device's first startup within its device type."""
    flagged = first_seen.mark_first_seen(_startup_flags(spark, folder), "nu")
    return flagged.select("seq", "device_type", "device", "nu")


def first_seen_counts_by_os(spark: SparkSession, folder: str) -> DataFrame:
    """New and returning startups per operating system, new meaning a first sighting."""
    flagged = first_seen.mark_first_seen(_startup_flags(spark, folder), "nu")
    return flagged.groupBy("os", flag_or_zero(F.col("nu")).alias("nu")).agg(F.count(F.lit(1)).alias("cnt"))


def first_seen_counts_by_province(spark: SparkSession, folder: str) -> DataFrame:
    """New and returning startups per located province, new meaning a first sighting within the device type."""
    flagged = first_seen.mark_first_seen(_startups(spark, folder).select("seq", "device_type", "device", "ip",
                                                                        "province", "city", "nu"), "nu")
    located = geo.enrich_geo(flagged, read_table(spark, folder, "ip_lookups"))
    return located.groupBy("province", flag_or_zero(F.col("nu")).alias("nu")).agg(F.count(F.lit(1)).alias("cnt"))


def hourly_active_devices(spark: SparkSession, folder: str, zone: str = "UTC") -> DataFrame:
    """Distinct devices with at least one event per calendar date and hour of the event time."""
    return counts.active_devices_by_hour(_events(spark, folder), zone)


def new_devices_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct devices first seen per device type."""
    return first_seen.new_devices_by_type(_startup_flags(spark, folder))


def first_seen_startups_bloom(spark: SparkSession, folder: str) -> DataFrame:
    """First-seen flagging with one fixed-size Bloom filter per device type."""
    flagged = bloom.mark_first_seen_bloom(_startup_flags(spark, folder), "nu")
    return flagged.select("seq", "device_type", "device", "nu")


def new_devices_by_type_bloom(spark: SparkSession, folder: str) -> DataFrame:
    """New devices per device type as counted by the Bloom filters."""
    return bloom.new_devices_by_type_bloom(_startup_flags(spark, folder))


def late_product_rows(spark: SparkSession, folder: str, delay_ms: int = WATERMARK_DELAY_MS) -> DataFrame:
    """Rankable product events whose time is below the watermark in force when they arrived.

    The watermark after a row is the highest event time so far (startups
    included) minus ``delay_ms``; a row below it belongs to windows a streaming
    ranking may already have closed.  These are the rows that can make the
    streaming and batch rankings differ.
    """
    events = _events(spark, folder).select("seq", "event", "product", "time")
    with_max = ordered.running_values(events, [], "seq", [("_max", "max", F.col("time"))])
    watermark = F.col("_max") - F.lit(delay_ms)
    late = with_max.filter(
        is_not_startup() & F.col("product.name").isNotNull() & (F.col("time") < watermark)
    )
    return late.select(
        "seq", "event", F.col("product.category").alias("category"), F.col("product.name").alias("product"),
        "time", watermark.alias("watermark_ms"),
    )


def late_rows_by_window(spark: SparkSession, folder: str, delay_ms: int = WATERMARK_DELAY_MS) -> DataFrame:
    """Per product and sliding window holding a late row: how many of its rows arrived after the
    watermark had passed the window's end (``late``), and how many rows it has (``total``).

    The watermark after a row is the highest event time so far, startups
    included, minus ``delay_ms``.  ``total - late`` is what a watermarked stream
    with no allowed lateness counts for the window when it processes one row at
    a time.
    """
    events = _events(spark, folder).select("seq", "event", "product", "time")
    with_max = ordered.running_values(events, [], "seq", [("_max", "max", F.col("time"))])
    rows = with_max.filter(is_not_startup() & F.col("time").isNotNull() & F.col("product.name").isNotNull())
    windowed = rows.select(
        "event", F.col("product.category").alias("category"), F.col("product.name").alias("product"),
        (F.col("_max") - F.lit(delay_ms)).alias("_wm"),
        F.explode(windows.window_starts(F.col("time"))).alias("start_ms"),
    ).withColumn("end_ms", F.col("start_ms") + F.lit(WINDOW_MS))
    late = (F.col("end_ms") <= F.col("_wm")).cast("long")
    counted = windowed.groupBy("event", "category", "product", "start_ms", "end_ms").agg(
        F.sum(late).alias("late"), F.count(F.lit(1)).alias("total")
    )
    return counted.filter(F.col("late") > 0)


def late_rows_by_batch(spark: SparkSession, folder: str, batch_rows: int = LATE_BATCH_ROWS,
                       delay_ms: int = WATERMARK_DELAY_MS) -> DataFrame:
    """Rows that a watermarked product count loses if it reads ``batch_rows`` rows at a time, per batch, product and window.

    A stream's watermark only moves between micro-batches: in a batch it is the highest event time of all earlier
    batches, startups included, minus ``delay_ms``. ``lost`` counts the rows that came when it had passed the window's
    end, ``total`` all rows of the product in that window. Comparing batch sizes shows what a larger one would save.
    """
    events = _events(spark, folder).select("seq", "event", "product", "time")
    specs = [("_n", "count", F.lit(1)), ("_max", "max", F.col("time"))]
    ranked = ordered.running_values(events, [], "seq", specs, RANK_BLOCK).withColumn("batch", F.floor((F.col("_n") - 1) / F.lit(batch_rows)))
    watermarks = ranked.filter(F.col("_n") % batch_rows == 0).select(
        (F.col("batch") + 1).alias("batch"), (F.col("_max") - F.lit(delay_ms)).alias("_watermark"))
    # Window bounds are whole slides, so the rows of a product, batch and slide share their fate.
    product = F.struct("event", F.col("product.category").alias("category"), F.col("product.name").alias("product")).alias("k")
    slide = (F.col("time") - F.pmod("time", F.lit(SLIDE_MS))).alias("_slide")

    def product_slides(rows: DataFrame, *columns: str) -> DataFrame:
        rankable = is_not_startup() & F.col("time").isNotNull() & F.col("product.name").isNotNull()
        return rows.filter(rankable).select(product, slide, *columns)

    # Only late rows are grouped by batch: in a batch, hardly two rows share product and slide.
    late = product_slides(ranked, "batch").join(watermarks, "batch").filter(F.col("_slide") + SLIDE_MS <= F.col("_watermark"))
    lost = (late.withColumn("start_ms", F.explode(windows.window_starts(F.col("_slide"))))
            .filter(F.col("start_ms") + WINDOW_MS <= F.col("_watermark")).groupBy("batch", "k", "start_ms").agg(F.count(F.lit(1)).alias("lost")))
    # Totals need no order of arrival, and only the slides of windows that lost rows.
    counted = product_slides(events).groupBy("k", "_slide").agg(F.count(F.lit(1)).alias("n"))
    slides = F.explode(F.sequence("start_ms", F.col("start_ms") + (WINDOW_MS - SLIDE_MS), F.lit(SLIDE_MS)))
    totals = (lost.withColumn("_slide", slides).join(counted, ["k", "_slide"])
              .groupBy("batch", "k", "start_ms", "lost").agg(F.sum("n").alias("total")))
    return totals.select("batch", "k.*", "start_ms", (F.col("start_ms") + WINDOW_MS).alias("end_ms"), "lost", "total")


def device_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Each device's visits, with their events and purchases."""
    return sessions.device_sessions(_events(spark, folder))


def purchase_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Devices that viewed, carted and bought each product, in this order."""
    return journeys.purchase_funnel(_events(spark, folder))


def device_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Devices that come back after their first day, per device type and first day."""
    return journeys.device_retention(_events(spark, folder))


def event_watermark(spark: SparkSession, folder: str) -> DataFrame:
    """Event-time watermark after every event (highest time so far minus 20 s)."""
    return ordered.event_watermark(_events(spark, folder).select("seq", "time"))
