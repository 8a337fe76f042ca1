"""Sources: exact round trips of text lines and topic records built by the test."""

from __future__ import annotations

from clickpulse.sinks.text import write_lines
from clickpulse.sources import kafka
from clickpulse.sources.files import read_lines
from tests.conftest import rows_of


def test_text_lines_round_trip_byte_for_byte(spark, tmp_path):
    lines = ["a,b", "", "\tlead tab", "trailing blank ", "café", "café", "雨,晴", "", "last"]
    df = spark.createDataFrame([(line,) for line in lines], "line string")
    write_lines(df.coalesce(1), str(tmp_path / "text"))
    back = sorted(r.value for r in read_lines(spark, str(tmp_path / "text")).collect())
    assert back == sorted(lines)


def test_topic_records_as_text_and_ids(spark):
    records = spark.createDataFrame(
        [("app_log", 0, 0, bytearray(b'{"a":1}')), ("app_log_backfill", 12, 123456789012, None),
         ("other", 1, 5, bytearray("é".encode("utf-8")))],
        "topic string, partition int, offset bigint, value binary",
    )
    values = rows_of(kafka.topic_values(records, "app_log, app_log_backfill"))
    assert values == [("app_log", 0, 0, '{"a":1}'), ("app_log_backfill", 12, 123456789012, None)]
    ids = rows_of(kafka.with_record_id(records))
    assert ids == [("app_log_0_0", '{"a":1}'), ("app_log_backfill_12_123456789012", None), ("other_1_5", "é")]


def test_cli_runs_a_batch_job_to_parquet(spark, sf0001, tmp_path):
    from clickpulse import cli

    out = str(tmp_path / "startups_by_os")
    cli.run(spark, "startups_by_os", sf0001, out)
    written = spark.read.parquet(out)
    assert written.columns == ["os", "nu", "cnt"]
    assert rows_of(written) == rows_of(cli.BATCH_JOBS["startups_by_os"](spark, sf0001))


def test_key_ranges_hold_every_row_once(spark):
    from clickpulse.sources.jdbc import key_ranges

    for low, high in [(None, None), (5, 5), (-3, 4), (1, 2), (10, 1000)]:
        keys = [low, high, None, -10_000, 10_000, 4, 7, 500]
        df = spark.createDataFrame([(k,) for k in keys], "id long")
        ranges = key_ranges("id", low, high, 3)
        assert 1 <= len(ranges) <= 3
        assert sum(df.filter(r).count() for r in ranges) == len(keys)
