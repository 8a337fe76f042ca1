"""Continuous jobs that are started again after a failure, over messages made up for the tests."""

from __future__ import annotations

import datetime
import json
import random

import pytest

from clickpulse.operators.parsing import parse_events
from clickpulse.plans import etl, etl_audit, geo_cache, live_activity
from tests.conftest import rows_of

RECORD = "topic string, partition int, offset long, value string, record_ts timestamp"
NO_LOOKUPS = "ip string, status int, body string"
START = datetime.datetime(2025, 6, 1)


def record(offset, value, seconds=0.0, topic="app_log", partition=0):
    return topic, partition, offset, value if value is None or isinstance(value, str) else json.dumps(value), START + datetime.timedelta(seconds=seconds)


def settings(folder):
    return etl.EtlSettings("broker:9092", "app_log", checkpoint=f"{folder}/checkpoint")


@pytest.fixture
def few_partitions(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "2")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", before)


@pytest.mark.parametrize("fails_at", ["before loading", "after loading"])
def test_every_message_has_one_outcome_despite_a_failure(spark, tmp_path, monkeypatch, few_partitions, fails_at):
    landing, tables = f"{tmp_path}/landing", f"{tmp_path}/tables"
    first = [record(1, {"event": "startup", "time": 5, "ip": "1.1.1.1"}), record(2, "{broken"), record(2, "{broken"), record(3, {"event": "view"}),
             record(4, None), record(9, {"event": "startup", "time": 9 * 10 ** 18}), record(1, {"event": "startup"}, topic="app_log_b", partition=3)]
    second = [record(2, "{broken"), record(1, {"event": "startup", "time": 5, "ip": "1.1.1.1"}), record(12, {"event": None}), record(13, "[]")]
    failures = []
    make_writer = etl.parquet_table_writer

    def failing_writer(path):
        write = make_writer(path)

        def once(batch, batch_id):
            if fails_at == "after loading":
                write(batch, batch_id)
            if len(failures) < 2:
                failures.append(batch_id)
                raise RuntimeError("made-up failure")
            if fails_at == "before loading":
                write(batch, batch_id)

        return once

    monkeypatch.setattr(etl, "parquet_table_writer", failing_writer)
    lookups = spark.createDataFrame([], NO_LOOKUPS)
    for rows in (first, second):
        spark.createDataFrame(rows, RECORD).write.mode("append").parquet(landing)
        source = spark.readStream.schema(RECORD).parquet(landing)
        etl_audit.run(spark, settings(tmp_path), lookups, tables, records=source, available_now=True, restart_delay_seconds=0)
    assert failures == [0, 0]
    assert rows_of(etl_audit.message_accounts(spark, tables)) == [("app_log", 0, 10, 7, 2, 2, 3), ("app_log_b", 3, 1, 1, 1, 0, 0)]
    assert [r[0] for r in rows_of(spark.read.parquet(f"{tables}/rejected"))] == ["app_log_0_13", "app_log_0_2", "app_log_0_4"]


def test_a_third_failure_stops_the_job(spark, tmp_path):
    def write(batch, batch_id):
        raise RuntimeError("made-up failure")

    landing = f"{tmp_path}/landing"
    spark.createDataFrame([record(1, "{}")], RECORD).write.parquet(landing)
    source = spark.readStream.schema(RECORD).parquet(landing)
    with pytest.raises(Exception, match="made-up failure"):
        etl_audit.run(spark, settings(tmp_path), None, "", records=source, available_now=True, restart_delay_seconds=0, write_batch=write)


def test_minutes_are_published_once_and_late_copies_do_not_count(spark, tmp_path, few_partitions):
    rng = random.Random(1)
    events = [record(offset, rng.choice(["{broken", *({"event": e, "device": d} for e in ("view", "startup", None) for d in ("a", "b", None))]),
                     seconds=offset * 4.1) for offset in range(60)]
    landing, output = f"{tmp_path}/landing", f"{tmp_path}/published"
    published = []
    for k in range(5):
        # Each batch brings copies of all messages so far, of open minutes and closed ones; the last closes every minute.
        batch = events[k * 15:(k + 1) * 15] + events[:k * 15] if k < 4 else [record(999, None, seconds=1e6)]
        spark.createDataFrame(batch, RECORD).write.mode("append").parquet(landing)
        for _ in range(2):
            source = spark.readStream.schema(RECORD).parquet(landing)
            live_activity.run(spark, settings(tmp_path), output, records=source, available_now=True, restart_delay_seconds=0)
        published.append(spark.read.parquet(output).count())
    expected = {}
    for _, _, _, value, ts in events:
        if value != "{broken":
            start = int(ts.replace(tzinfo=datetime.timezone.utc).timestamp()) // 60 * 60_000
            n, devices = expected.get((json.loads(value)["event"], start), (0, set()))
            expected[json.loads(value)["event"], start] = n + 1, devices | {json.loads(value)["device"]} - {None}
    assert rows_of(spark.read.parquet(output)) == sorted(((e, s, s + 60_000, n, len(d)) for (e, s), (n, d) in expected.items()), key=repr)
    assert 0 < published[2] < published[4]


class Service:
    """A location service made up for the test; it may be asked once for an address."""

    def __init__(self, folder):
        self.folder = folder

    def __call__(self):
        folder = self.folder

        def client(ip):
            with open(f"{folder}/{ip or 'empty'}", "x"):
                pass
            if ip == "down":
                raise TimeoutError
            return (200, '{"city":"c"}') if ip else (400, "no address")

        return client


def test_a_second_refresh_asks_for_nothing(spark, tmp_path):
    cache, asked = f"{tmp_path}/cache", tmp_path / "asked"
    asked.mkdir()
    known = [("1.1.1.1", 500, "error", START), ("2.2.2.2", None, None, START)]
    spark.createDataFrame(known, geo_cache.CACHE).write.parquet(cache)
    values = [{"event": "startup", "ip": ip} for ip in ("1.1.1.1", "2.2.2.2", "3.3.3.3", "3.3.3.3", "down", "", None)] + [{"event": "view", "ip": "4.4.4.4"}]
    events = parse_events(spark.createDataFrame([record(i, v) for i, v in enumerate(values)], RECORD))
    first = rows_of(geo_cache.refresh(events, cache, Service(str(asked)), connections=2))
    assert [r[:4] for r in first] == [("", True, 400, "no address"), ("1.1.1.1", False, 500, "error"), ("2.2.2.2", False, None, None),
                                      ("3.3.3.3", True, 200, '{"city":"c"}'), ("down", True, None, None)]
    second = rows_of(geo_cache.refresh(events, cache, Service(str(asked)), connections=2))
    assert second == [(r[0], False, *r[2:]) for r in first]
    assert len(list(asked.iterdir())) == 3
