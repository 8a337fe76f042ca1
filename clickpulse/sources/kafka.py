"""Message-topic records: reading topics and deriving replay-stable record ids.

A topic record has ``topic, partition, offset`` and a binary ``value``.  The
operators here take any DataFrame of that shape: the Kafka source of
Structured Streaming, or a table of already delivered records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_topics(
    spark: SparkSession,
    bootstrap_servers: str,
    topics: str,
    starting_offsets: str = "earliest",
    group_id_prefix: str | None = None,
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """Subscribe to a comma-separated topic list as a stream, from the earliest offset by default.

    Offsets are tracked in the query's checkpoint, so a restarted query resumes
    where it stopped and ``starting_offsets`` only applies to a fresh checkpoint.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topics)
        .option("startingOffsets", starting_offsets)
    )
    if group_id_prefix:
        reader = reader.option("groupIdPrefix", group_id_prefix)
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.load()


def topic_values(records: DataFrame, topics: str | list[str] | None = None) -> DataFrame:
    """``topic, partition, offset, value`` with the value as UTF-8 text (null kept); the key is not read."""
    if isinstance(topics, str):
        topics = [t.strip() for t in topics.split(",") if t.strip()]
    rows = records if not topics else records.filter(F.col("topic").isin(topics))
    return rows.select("topic", "partition", "offset", F.col("value").cast("string").alias("value"))


def record_id() -> F.Column:
    """Replay-stable id of a record: ``topic_partition_offset`` in plain decimal."""
    return F.concat_ws("_", F.col("topic"), F.col("partition").cast("string"), F.col("offset").cast("string"))


def with_record_id(records: DataFrame) -> DataFrame:
    """``id, value``: a redelivered record gets the same id, so the id determines the value."""
    return records.select(record_id().alias("id"), F.col("value").cast("string").alias("value"))
