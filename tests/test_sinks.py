"""Sink helpers: idempotent appends, text and message rendering, hash rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from clickpulse.sinks.jdbc import only_new_rows, stored_keys
from clickpulse.sinks.kv_hash import hash_rows
from clickpulse.sinks.text import tab_line
from clickpulse.sinks.topic import labelled_message
from tests.conftest import rows_of


def test_only_rows_with_new_keys_are_appended(spark):
    batch = spark.createDataFrame([(1, "a"), (2, "b"), (3, None)], "seq long, v string")
    stored = spark.createDataFrame([(2,), (5,)], "seq long")
    assert rows_of(only_new_rows(batch, stored, "seq")) == [(1, "a"), (3, None)]


def test_text_and_message_rendering_write_nulls_as_null(spark):
    df = spark.createDataFrame([(7, "s1", None), (8, None, 42)], "seq long, sensor string, value long")
    lines = [r[0] for r in df.select(tab_line(["seq", "sensor", "value"], "r")).collect()]
    assert lines == ["r> 7\ts1\tnull", "r> 8\tnull\t42"]
    messages = [r[0] for r in df.select(labelled_message(F.col("sensor"), F.col("value"))).collect()]
    assert messages == ["s1 : null", "null : 42"]


def test_hash_rows_are_text(spark):
    df = spark.createDataFrame([("iOS", 1, 5)], "os string, nu int, cnt long")
    rows = hash_rows(df, "h", F.concat(F.col("os"), F.lit("_"), F.col("nu")), F.col("cnt"))
    assert rows.collect()[0].asDict() == {"hash_key": "h", "field": "iOS_1", "value": "5"}


def test_stored_keys_are_read_within_the_batch_range_only(spark):
    table = spark.range(10).withColumnRenamed("id", "seq")
    batch = spark.createDataFrame([(4,), (7,), (None,)], "seq long")
    assert rows_of(stored_keys(table, batch, "seq")) == [(4,), (5,), (6,), (7,)]
    assert stored_keys(table, batch.filter("seq > 7"), "seq").count() == 0
