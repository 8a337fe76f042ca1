"""What devices do over time: the steps to a purchase, and returns on later days."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.functions.timefmt import DAY_MS, possible_ms
from clickpulse.operators.filters import startups


def purchase_funnel(events: DataFrame) -> DataFrame:
    """Per product with a view, how many devices viewed it, later put it in the cart, and later still bought it.

    Returns ``category``, ``product``, ``viewed``, ``carted`` and ``bought``. A step counts only if its time is greater
    than that of the step before. For that, a device's first view, its first cart entry after that view and its last
    purchase are enough, so no task puts a device's events in order. A null category is a value of its own.
    """
    named = events.filter(
        F.col("event").isin("view", "add_cart", "purchase") & F.col("device").isNotNull()
        & F.col("product.name").isNotNull() & (F.col("time") > 0))
    # In a struct, nulls are equal, so a null category joins.
    steps = named.select(F.struct(F.col("product.category").alias("category"), F.col("product.name").alias("product"), "device").alias("k"),
                         "event", "time")
    ends = steps.groupBy("k").agg(
        F.min(F.when(F.col("event") == "view", F.col("time"))).alias("viewed"),
        F.max(F.when(F.col("event") == "purchase", F.col("time"))).alias("bought")).filter("viewed is not null")
    carts = steps.filter(F.col("event") == "add_cart").join(ends.select("k", "viewed"), "k").filter("time > viewed")
    reached = ends.join(carts.groupBy("k").agg(F.min("time").alias("carted")), "k", "left")
    return reached.groupBy("k.category", "k.product").agg(
        F.count("viewed").alias("viewed"), F.count("carted").alias("carted"), F.count_if(F.col("bought") > F.col("carted")).alias("bought"))


def device_retention(events: DataFrame) -> DataFrame:
    """Of the devices first started on a day, how many were started on that day and on each later one, per device type.

    Returns ``device_type``, ``first_date`` (``yyyyMMdd``, UTC), ``days_after``, ``new_devices`` and ``active``. A device is
    reduced to its active days before these are compared. Startups without a device, a device type or a possible time
    don't count.
    """
    started = startups(events).filter(F.col("device_type").isNotNull() & F.col("device").isNotNull() & (possible_ms(F.col("time")) > 0))
    days = started.select("device_type", "device", F.floor(F.col("time") / F.lit(DAY_MS)).cast("int").alias("day")).distinct()
    cohorts = days.withColumn("first", F.min("day").over(Window.partitionBy("device_type", "device")))
    active = cohorts.groupBy("device_type", "first", (F.col("day") - F.col("first")).alias("days_after")).agg(F.count(F.lit(1)).alias("active"))
    on_first_day = F.max(F.when(F.col("days_after") == 0, F.col("active"))).over(Window.partitionBy("device_type", "first"))
    return active.select("device_type", F.date_format(F.date_from_unix_date("first"), "yyyyMMdd").alias("first_date"), "days_after",
                         on_first_day.alias("new_devices"), "active")
