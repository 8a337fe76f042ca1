"""Keeping the cache of IP locations complete: only addresses that it lacks are looked up."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.config import checkpoint_root
from clickpulse.operators import geo
from clickpulse.operators.filters import startups

CACHE = "ip string, status int, body string, fetched_at timestamp"


def unknown_ips(events: DataFrame, cache: DataFrame) -> DataFrame:
    """Distinct IPs of startups for which the cache has no row, whatever its status."""
    return startups(events).select("ip").filter("ip is not null").distinct().join(cache.select("ip"), "ip", "left_anti")


def cached_answers(cache: DataFrame) -> DataFrame:
    """One row per IP: the first answer stays, should two runs have asked at the same time."""
    first = cache.groupBy("ip").agg(F.min_by(F.struct("status", "body", "fetched_at"), "fetched_at").alias("first"))
    return first.select("ip", "first.*")


def refresh(events: DataFrame, cache_path: str, make_client: Callable[[], Callable[[str], tuple[int | None, str | None]]],
            connections: int = 16) -> DataFrame:
    """Look up the startups' IPs that the stored cache lacks, add the answers, and return the whole cache.

    The result has the cache's columns and ``is_new`` for addresses that this run asked for. Each is asked for once; a
    failed lookup is stored too, with its status, or a null one if no response came. Answers appear in the cache together,
    when all have been written. A run that fails before that leaves the cache as it was, and after it a second run asks
    for nothing.
    """
    spark = events.sparkSession
    cache = spark.read.schema(CACHE).parquet(cache_path)
    # The list is stored first: once the cache holds the answers, nothing else tells which are new.
    asked_path = f"{checkpoint_root(spark)}/asked-ips-{uuid.uuid4().hex}"
    unknown_ips(events, cache).write.parquet(asked_path)
    asked = spark.read.schema("ip string").parquet(asked_path)
    geo.resolve_live(asked, make_client, connections).write.mode("append").parquet(cache_path)
    complete = cached_answers(spark.read.schema(CACHE).parquet(cache_path))
    is_new = F.coalesce("is_new", F.lit(False)).alias("is_new")
    return complete.join(asked.withColumn("is_new", F.lit(True)), "ip", "left").select("ip", is_new, "status", "body", "fetched_at")
