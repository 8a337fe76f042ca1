"""Streams built from small hand-made inputs: batch/stream agreement and event-time behaviour."""

from __future__ import annotations

import datetime
import os
import random
import tempfile
from clickpulse.operators.first_seen import mark_first_seen
from clickpulse.streaming import jobs, runner, stateful
from tests.conftest import rows_of

BASE_MS = 1704067200000  # 2024-01-01 00:00 UTC


def _run_in_batches(spark, batches, schema, build, mode="append", keys=None, writer=runner.latest_totals_writer):
    """Land each batch as its own file and run the stream to completion after every landing."""
    base = tempfile.mkdtemp(prefix="clickpulse-stream-test-")
    landing, out, ckpt = os.path.join(base, "in"), os.path.join(base, "out"), os.path.join(base, "ckpt")
    for rows in batches:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(landing)
        stream = build(spark.readStream.schema(schema).parquet(landing))
        if keys:
            runner.run_available(stream, ckpt, mode, foreach_batch=writer(out))
        else:
            runner.run_available(stream, ckpt, mode, path=out)
    if keys:
        return runner.read_latest_totals(spark, out, keys)
    return spark.read.parquet(out)


def _splits(rows, seed, parts=3):
    rnd = random.Random(seed)
    cuts = sorted(rnd.sample(range(1, len(rows)), parts - 1))
    return [rows[a:b] for a, b in zip([0] + cuts, cuts + [len(rows)])]


def _readings(n=60):
    rnd = random.Random(7)
    rows = []
    for seq in range(1, n + 1):
        sensor = 7 if rnd.random() < 0.4 else rnd.randint(1, 4)
        value = None if rnd.random() < 0.1 else rnd.choice([100, 99, 150, -1, 20, 300])
        rows.append((seq, sensor, f"s{sensor}", value))
    return rows


READING_SCHEMA = "seq long, sensor_id long, sensor string, value long"


def test_first_seen_stream_matches_batch(spark):
    rnd = random.Random(11)
    rows = []
    for i in range(50):
        dtype = rnd.choice(["phone", "PHONE", None])
        device = rnd.choice(["d1", "d2", "d3", None])
        rows.append((f"t{i % 2}", i % 3, i, i * 10, device, dtype, "iOS", 100 + i, rnd.choice([0, 1]), 0))
    schema = ("topic string, partition int, offset long, ts long, device string, device_type string, os string, "
              "time long, nu int, nu2 int")
    columns = ["topic", "partition", "offset", "device", "device_type", "os", "time", "nu", "nu2"]
    batch = rows_of(mark_first_seen(spark.createDataFrame(rows, schema), "nu2", ("ts",)).select(*columns))

    def build(stream):
        return stateful.first_seen_stream(stream, "nu2", ["ts"], columns)

    streamed = _run_in_batches(spark, _splits(rows, 5), schema, build)
    assert rows_of(streamed) == batch


def test_first_seen_stream_keeps_many_devices_in_few_groups(spark, tmp_path):
    schema, columns = "ts long, device string, device_type string, nu2 int", ["ts", "device", "device_type", "nu2"]
    rows = [(i, f"d{i % 200}", "phone" if i % 3 else "tv", 0) for i in range(1500)]
    expected = rows_of(mark_first_seen(spark.createDataFrame(rows, schema), "nu2", ("ts",)).select(*columns))
    landing, out = str(tmp_path / "in"), str(tmp_path / "out")
    for part in (rows[:700], rows[700:]):
        spark.createDataFrame(part, schema).write.mode("append").parquet(landing)
        stream = stateful.first_seen_stream(spark.readStream.schema(schema).parquet(landing), "nu2", ["ts"], columns, shards=8)
        query = runner.run_available(stream, str(tmp_path / "checkpoint"), path=out)
        assert sum(p["stateOperators"][0]["numRowsUpdated"] for p in query.recentProgress if p["stateOperators"]) <= 8
    assert rows_of(spark.read.parquet(out)) == expected


def test_first_seen_messages_include_escaped_startups(spark):
    schema = "topic string, partition int, offset long, value string, record_ts timestamp"
    events = ["startup", "\\u0073tartup", "view", "start\\u0075p", "startups"]
    rows = [("t", 0, i, f'{{"event":"{event}","device":"d{i}","deviceType":"tv"}}', datetime.datetime(2024, 1, 1, 0, i))
            for i, event in enumerate(events)]
    rows.append(("t", 0, 9, None, datetime.datetime(2024, 1, 1, 1)))
    got = _run_in_batches(spark, [rows], schema, jobs.first_seen_messages_stream)
    assert sorted((r.offset, r.nu2) for r in got.collect()) == [(0, 1), (1, 1), (3, 1)]


EVENT_SCHEMA = "seq long, event string, time long, product struct<category string, name string>"


def _event(seq, name, seconds, product=True):
    return (seq, name, BASE_MS + seconds * 1000, ("c", name) if product else None)


def test_startups_advance_the_watermark(spark):
    batches = [[_event(1, "a", 10)], [_event(2, "startup", 2000, product=False)]]
    got = _run_in_batches(spark, batches, EVENT_SCHEMA, jobs.late_dropping_counts_stream)
    ends = sorted((r["end_ms"] - BASE_MS) // 1000 for r in got.collect() if r["product"] == "a")
    assert ends == [60, 120, 180, 240, 300]


def test_late_rows_are_left_out_of_closed_windows(spark):
    batches = [[_event(1, "a", 10)], [_event(2, "a", 150)], [_event(3, "a", 151)], [_event(4, "late", 10)],
               [_event(5, "z", 2000)], []]
    got = _run_in_batches(spark, batches, EVENT_SCHEMA, jobs.late_dropping_counts_stream)
    late_ends = sorted((r["end_ms"] - BASE_MS) // 1000 for r in got.collect() if r["product"] == "late")
    assert late_ends == [180, 240, 300]
    assert not [r for r in got.collect() if r["product"] == "z"]


def test_update_mode_totals_survive_restarts(spark):
    lines = [(f"A;b;;{i % 3}",) for i in range(12)]
    got = _run_in_batches(spark, _splits(lines, 9, 4), "value string", jobs.word_count_stream, "update", ["word"])
    expected = {"a": 12, "b": 12, "0": 4, "1": 4, "2": 4}
    assert dict(rows_of(got)) == expected


def test_bloom_stream_matches_exact_flags_when_filters_are_roomy(spark):
    rnd = random.Random(13)
    rows = [(i, rnd.choice(["phone", "tv", None]), rnd.choice(["d1", "d2", "d3", "d4", None]), rnd.choice([0, 1]))
            for i in range(60)]
    schema = "seq long, device_type string, device string, nu int"
    columns = ["seq", "device_type", "device", "nu"]
    exact = rows_of(mark_first_seen(spark.createDataFrame(rows, schema), "nu").select(*columns))

    def build(stream):
        return stateful.first_seen_bloom_stream(stream, "nu", ["seq"], columns)

    assert rows_of(_run_in_batches(spark, _splits(rows, 21), schema, build)) == exact


def test_a_retried_batch_of_closed_windows_is_ranked_once(spark, tmp_path):
    counts = spark.createDataFrame(
        [("view", "c", p, n, 0, 300000) for p, n in [("p4", 5), ("p1", 2), ("p2", 5), ("p3", 9)]] + [(None, None, "q", 1, 0, 300000)],
        "event string, category string, product string, cnt long, start_ms long, end_ms long")
    write = jobs.top_products_writer(str(tmp_path / "rankings"))
    write(counts, 3)
    write(counts, 3)
    got = runner.read_latest_totals(spark, str(tmp_path / "rankings"), jobs.RANKING_KEYS)
    assert sorted(((r.event, r.products, r.counts) for r in got.collect()), key=str) == [
        ("view", ["p3", "p2", "p4"], [9, 5, 5]), (None, ["q"], [1])]
