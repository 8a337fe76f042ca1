"""Jobs over sensor readings (table ``readings``: ``seq, sensor_id, sensor, value, read_at``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.config import ALERT_COUNT, ALERT_THRESHOLD, SENSOR_LATEST_HASH
from clickpulse.functions.text import null_as_text
from clickpulse.operators import ordered, windows
from clickpulse.sinks.text import tab_line
from clickpulse.sinks.topic import labelled_message
from clickpulse.sources.tables import read_table


def _readings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "readings")


def pair_averages(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor, the average of each two consecutive readings."""
    return ordered.count_window_avg(_readings(spark, folder))


def threshold_alerts(
    spark: SparkSession, folder: str, threshold: int = ALERT_THRESHOLD, n: int = ALERT_COUNT
) -> DataFrame:
    """Per sensor, an alert listing every ``n`` readings at or above ``threshold``."""
    return ordered.threshold_alerts(_readings(spark, folder), threshold, n)


def arrival_window_sums(spark: SparkSession, folder: str) -> DataFrame:
    """Sum and count of readings per 5-second tumbling window of arrival time."""
    return windows.tumbling_sum(_readings(spark, folder), "read_at", "value")


def reading_lines(readings: DataFrame, prefix: str | None = "r") -> DataFrame:
    """Text lines ``prefix> seq<TAB>sensor<TAB>value`` of readings."""
    return readings.select(tab_line(["seq", "sensor", "value"], prefix).alias("value"))


def reading_messages(readings: DataFrame) -> DataFrame:
    """Messages ``sensor : value`` of readings."""
    return readings.select(labelled_message(F.col("sensor"), F.col("value")).alias("value"))


def latest_value_writes(readings: DataFrame, hash_key: str = SENSOR_LATEST_HASH) -> DataFrame:
    """Hash writes ``hash_key, field, value, seq``: field the sensor id, value the reading or ``null``."""
    return readings.select(
        F.lit(hash_key).alias("hash_key"),
        F.col("sensor_id").cast("string").alias("field"),
        null_as_text(F.col("value")).alias("value"),
        "seq",
    )
