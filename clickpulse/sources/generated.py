"""Generated traffic records for load tests: columns computed from the row id, so any
number of executors produce the same rows in parallel, with no driver loop."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Domains the generator picks from.
DOMAINS = ("a.example", "b.example", "search.example")
GENERATED_TIME = 12324124


def traffic_records(spark: SparkSession, rows: int, partitions: int | None = None, seed: int = 0) -> DataFrame:
    """``seq, time, domain, traffic``: a constant time, one of three domains, traffic in [1000, 1001)."""
    ids = spark.range(0, rows, 1, partitions)
    h = F.xxhash64(F.col("id"), F.lit(seed))
    domain = F.element_at(F.array(*[F.lit(d) for d in DOMAINS]), (F.pmod(h, F.lit(len(DOMAINS))) + 1).cast("int"))
    fraction = F.pmod(F.xxhash64(F.col("id"), F.lit(seed + 1)), F.lit(1_000_000)) / F.lit(1_000_000.0)
    return ids.select(
        F.col("id").alias("seq"),
        F.lit(GENERATED_TIME).cast("long").alias("time"),
        domain.alias("domain"),
        (F.lit(1000.0) + fraction).alias("traffic"),
    )


def traffic_rate_stream(spark: SparkSession, rows_per_second: int = 2, seed: int = 0) -> DataFrame:
    """The same records as an unbounded stream from the built-in rate source."""
    rate = spark.readStream.format("rate").option("rowsPerSecond", rows_per_second).load()
    h = F.xxhash64(F.col("value"), F.lit(seed))
    domain = F.element_at(F.array(*[F.lit(d) for d in DOMAINS]), (F.pmod(h, F.lit(len(DOMAINS))) + 1).cast("int"))
    fraction = F.pmod(F.xxhash64(F.col("value"), F.lit(seed + 1)), F.lit(1_000_000)) / F.lit(1_000_000.0)
    return rate.select(
        F.col("value").alias("seq"),
        F.lit(GENERATED_TIME).cast("long").alias("time"),
        domain.alias("domain"),
        (F.lit(1000.0) + fraction).alias("traffic"),
    )
