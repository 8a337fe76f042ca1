"""Continuous job wiring: restarts, settings, and a hash-writing job with a client made up for the test."""

from __future__ import annotations

import glob
import json
import os

import pytest

from clickpulse.functions.shipping import ship_by_value
from clickpulse.plans import continuous
from clickpulse.plans.etl import EtlSettings
from clickpulse.streaming.runner import run_with_restarts


class _FakeQuery:
    def __init__(self, fail: bool):
        self.fail = fail

    def awaitTermination(self):
        if self.fail:
            raise RuntimeError("executor lost")


def test_restarts_twice_then_gives_up():
    calls = []

    def start():
        calls.append(1)
        return _FakeQuery(fail=len(calls) <= 2)

    run_with_restarts(start, restarts=2, delay_seconds=0)
    assert len(calls) == 3
    calls.clear()
    with pytest.raises(RuntimeError):
        run_with_restarts(lambda: calls.append(1) or _FakeQuery(True), restarts=2, delay_seconds=0)
    assert len(calls) == 3


def test_settings_from_properties_text():
    text = "# job\nbootstrap.servers = b1:9092,b2:9092\nkafka.input.topics=app_log\ngroup.id:g7\ncheckpoint.fs=/shared/ckpt\n"
    s = EtlSettings.parse(text)
    assert (s.bootstrap_servers, s.topics, s.group_id, s.checkpoint) == ("b1:9092,b2:9092", "app_log", "g7", "/shared/ckpt")
    assert s.starting_offsets == "earliest" and s.trigger_interval == "1 second"


class JsonLinesHashClient:
    """A key-value client made up for the test: appends HSETs to a file per connection."""

    def __init__(self, folder):
        os.makedirs(folder, exist_ok=True)
        self.f = open(os.path.join(folder, f"{os.getpid()}-{id(self)}.jsonl"), "a", encoding="utf-8")

    def hset(self, key, field, value):
        self.f.write(json.dumps([key, field, value]) + "\n")

    def close(self):
        self.f.close()


ship_by_value(__name__)


def test_os_counts_reach_the_hash_as_totals(spark, tmp_path):
    # Made-up message values: three startups in two micro-batches plus one malformed record.
    landing, store, log = str(tmp_path / "in"), str(tmp_path / "store"), str(tmp_path / "log")
    schema = "topic string, partition int, offset long, value string"
    batches = [
        [("t", 0, 0, '{"event":"startup","os":"iOS","nu":1}'), ("t", 0, 1, '{"event":"startup","os":null}')],
        [("t", 0, 2, '{"event":"startup","os":"iOS","nu":"1"}'), ("t", 0, 3, '{"event":"startup"')],
    ]
    spark.createDataFrame(batches[0], schema).coalesce(1).write.parquet(landing)
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(landing)
    query = continuous.hash_os_startup_counts(stream, lambda: JsonLinesHashClient(store), str(tmp_path / "ckpt"), log)
    query.processAllAvailable()
    spark.createDataFrame(batches[1], schema).coalesce(1).write.mode("append").parquet(landing)
    query.processAllAvailable()
    query.stop()
    content = {}
    for path in sorted(glob.glob(os.path.join(store, "*.jsonl")), key=os.path.getmtime):
        for line in open(path, encoding="utf-8"):
            key, field, value = json.loads(line)
            content[(key, field)] = value
    assert content == {("os-user-cnt:2021-12-01", "iOS_1"): "2", ("os-user-cnt:2021-12-01", "null_0"): "1"}
    assert spark.read.text(log).count() >= 2


def test_replayed_etl_batch_leaves_one_row_per_id(spark, tmp_path):
    import datetime

    from clickpulse.plans import etl

    # Made-up message records and lookups: two startups (one delivered twice), one view, one malformed value.
    ts = datetime.datetime(2025, 6, 1)
    records = spark.createDataFrame(
        [
            ("app_log", 0, 1, '{"event":"startup","device":"d1","deviceType":"phone","ip":"1.1.1.1","time":1748736000000}', ts),
            ("app_log", 0, 1, '{"event":"startup","device":"d1","deviceType":"phone","ip":"1.1.1.1","time":1748736000000}', ts),
            ("app_log", 1, 7, '{"event":"startup","device":"d2","ip":"9.9.9.9","time":0,"nu":"1"}', ts),
            ("app_log", 1, 8, '{"event":"view","device":"d2"}', ts),
            ("app_log", 1, 9, '{"event":"startup"', ts),
        ],
        "topic string, partition int, offset bigint, value string, record_ts timestamp",
    )
    lookups = spark.createDataFrame([("1.1.1.1", 200, '{"province":"P","city":"PC"}')],
                                    "ip string, status int, body string")
    rows = etl.load_rows(spark, records, lookups)
    write = etl.parquet_table_writer(str(tmp_path / "table"))
    write(rows, 0)
    write(rows, 0)  # the same micro-batch delivered again after a failure
    table = etl.read_back(etl.read_table(spark, str(tmp_path / "table")))
    got = {r["id"]: (r["province"], r["city"], r["date"], r["hour"], r["nu"]) for r in table.collect()}
    assert got == {"app_log_0_1": ("P", "PC", "20250601", "00", 0), "app_log_1_7": (None, None, "19700101", "00", 1)}
