"""Jobs over raw app event messages (table ``app_messages``: topic records with JSON values).

Each batch function reads the delivered records of a data folder.  The
``*_stream`` builders take a streaming DataFrame of records (a topic
subscription or landing files) and return the streaming result, so the same
transformation serves both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.config import OS_COUNTS_HASH, PROVINCE_COUNTS_HASH
from clickpulse.functions.events import flag_or_zero
from clickpulse.operators import filters, first_seen, geo, ranking, windows
from clickpulse.operators.dedup import latest_by_id
from clickpulse.operators.parsing import as_event_struct, parse_events, parse_rejects
from clickpulse.sinks.kv_hash import hash_rows
from clickpulse.sources import kafka
from clickpulse.sources.tables import read_table

ALL_TOPICS = "app_log,app_log_backfill"


def _records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "app_messages")


def topic_values(spark: SparkSession, folder: str, topics: str = ALL_TOPICS) -> DataFrame:
    """Delivered records of the listed topics as ``topic, partition, offset, value`` text."""
    return kafka.topic_values(_records(spark, folder), topics)


def record_ids(spark: SparkSession, folder: str) -> DataFrame:
    """``id, value`` of every delivered record, the id made of topic, partition and offset."""
    return kafka.with_record_id(_records(spark, folder))


def parsed_events(spark: SparkSession, folder: str) -> DataFrame:
    """Typed events of every record that parses, with its topic, partition and offset."""
    return parse_events(_records(spark, folder))


def rejected_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Records that do not parse, with the raw value."""
    return parse_rejects(_records(spark, folder))


def split_and_store(spark: SparkSession, folder: str, parsed_path: str, rejects_path: str) -> None:
    """Parse every record; write the events and the rejects to their own tables."""
    records = _records(spark, folder)
    parse_events(records).write.parquet(parsed_path)
    parse_rejects(records).write.parquet(rejects_path)


def latest_record_per_id(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record id, the copy with the latest record time."""
    rows = _records(spark, folder).select(kafka.record_id().alias("id"), "value", "record_ts")
    return latest_by_id(rows, "id", "record_ts")


def append_records(spark: SparkSession, folder: str, table_path: str) -> None:
    """Append every delivered record (redelivered copies included) to a replacing table as ``id, value, record_ts``."""
    rows = _records(spark, folder).select(kafka.record_id().alias("id"), "value", "record_ts")
    rows.write.mode("append").parquet(table_path)


def read_replacing_table(spark: SparkSession, table_path: str) -> DataFrame:
    """Read a replacing table back: one row per id, the row with the greatest ``record_ts``."""
    return latest_by_id(spark.read.parquet(table_path), "id", "record_ts")


# --- startup counters -------------------------------------------------------------------------

def startup_counts_by_os(events: DataFrame) -> DataFrame:
    """Startups per ``(os, nu)`` of parsed events (works on streams in update mode)."""
    return filters.startups(events).groupBy("os", flag_or_zero(F.col("nu")).alias("nu")).agg(
        F.count(F.lit(1)).alias("cnt")
    )


def os_counts_as_hash(counts: DataFrame, hash_key: str = OS_COUNTS_HASH) -> DataFrame:
    """Hash rows: field ``os_nu`` (a null os written ``null``), value the count."""
    field = F.concat(F.coalesce(F.col("os"), F.lit("null")), F.lit("_"), F.col("nu").cast("string"))
    return hash_rows(counts, hash_key, field, F.col("cnt"))


def os_startup_counts(spark: SparkSession, folder: str, hash_key: str = OS_COUNTS_HASH) -> DataFrame:
    """Final hash of startup counts per operating system and new-user flag."""
    return os_counts_as_hash(startup_counts_by_os(parse_events(_records(spark, folder))), hash_key)


def startup_counts_by_new_flag(events: DataFrame) -> DataFrame:
    return filters.startups(events).groupBy(flag_or_zero(F.col("nu")).alias("nu")).agg(
        F.count(F.lit(1)).alias("cnt")
    )


def new_flag_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Startup counts per new-user flag of the parsed messages."""
    return startup_counts_by_new_flag(parse_events(_records(spark, folder)))


def startup_counts_by_province(events: DataFrame, lookups: DataFrame) -> DataFrame:
    """Startups per located ``(province, nu)``; only startups cross the lookup join."""
    located = geo.enrich_geo(filters.startups(events).select("ip", "province", "city", "nu"), lookups)
    return located.groupBy("province", flag_or_zero(F.col("nu")).alias("nu")).agg(F.count(F.lit(1)).alias("cnt"))


def province_counts_as_hash(counts: DataFrame, hash_key: str = PROVINCE_COUNTS_HASH) -> DataFrame:
    """Hash rows: field ``province-nu`` (a null province written ``null``), value the count."""
    field = F.concat(F.coalesce(F.col("province"), F.lit("null")), F.lit("-"), F.col("nu").cast("string"))
    return hash_rows(counts, hash_key, field, F.col("cnt"))


def province_startup_counts(spark: SparkSession, folder: str, hash_key: str = PROVINCE_COUNTS_HASH) -> DataFrame:
    """Final hash of startup counts per located province and new-user flag."""
    counts = startup_counts_by_province(parse_events(_records(spark, folder)), read_table(spark, folder, "ip_lookups"))
    return province_counts_as_hash(counts, hash_key)


# --- first-seen devices in arrival order --------------------------------------------------------

ARRIVAL = ("record_ts", "topic", "partition", "offset", "_row")
FIRST_SEEN_COLUMNS = ["topic", "partition", "offset", "device", "device_type", "os", "time", "nu", "nu2"]


def with_delivery_id(records: DataFrame) -> DataFrame:
    """Tag every delivered row with ``_row``, unique among all rows.

    Redelivered copies of a record are identical, so nothing else tells them
    apart.  The id is assigned directly after the scan, from the file split
    and the row's place in it, so every branch of a plan that reads the same
    files sees the same ids, and a recomputed task reproduces them.  Copies can
    then be ordered without grouping them, however many there are.
    """
    return records.withColumn("_row", F.monotonically_increasing_id())


def first_seen_in_arrival_order(spark: SparkSession, folder: str, flag_col: str = "nu") -> DataFrame:
    """Startups with ``flag_col = 1`` on each device's first startup within its type, in arrival order.

    Arrival order is record time, then topic, partition and offset; a
    redelivered copy arrives after the original, so only one copy of a first
    sighting is flagged.  The first sighting joins back on its unique order
    values, so no task holds all copies of a record.
    """
    records = with_delivery_id(_records(spark, folder))
    parsed = parse_events(records, keep=("topic", "partition", "offset", "record_ts", "_row"))
    flagged = first_seen.mark_first_seen(filters.startups(parsed), flag_col, ARRIVAL)
    return flagged.select(*FIRST_SEEN_COLUMNS)


# --- windowed ranking from JSON lines -------------------------------------------------------------

def top_products_from_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Top three products per event type, category and sliding window of the parsed messages."""
    events = as_event_struct(parse_events(_records(spark, folder)))
    return ranking.top_products(windows.sliding_counts(events))
