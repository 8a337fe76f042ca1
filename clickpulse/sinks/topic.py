"""Publishing text messages to a topic, without a message key, at least once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpulse.config import MESSAGE_SEPARATOR
from clickpulse.functions.text import null_as_text


def labelled_message(label: Column, value: Column, separator: str = MESSAGE_SEPARATOR) -> Column:
    """``label : value`` with a null on either side written as ``null``."""
    return F.concat(null_as_text(label), F.lit(separator), null_as_text(value))


def publish(messages: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Write a ``value`` column to ``topic``; no key column, so the producer spreads messages freely."""
    (
        messages.select(F.col("value").cast("string").alias("value"))
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .save()
    )


def publish_stream(messages: DataFrame, bootstrap_servers: str, topic: str, checkpoint: str, mode: str = "update"):
    """Continuously publish a streaming ``value`` column; replays after failure make it at least once."""
    return (
        messages.select(F.col("value").cast("string").alias("value"))
        .writeStream.format("kafka")
        .outputMode(mode)
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .option("checkpointLocation", checkpoint)
        .start()
    )
