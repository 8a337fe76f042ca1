"""Small hand-built cases of the operators, including odd rows (nulls, blanks, ties, repeats)."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from clickpulse.functions.text import java_split, java_trim
from clickpulse.functions.timefmt import date_string, hour_string
from clickpulse.operators import combine, filters, first_seen, geo, partitioning, ranking
from clickpulse.operators.dedup import latest_by_id
from clickpulse.plans import word_reports
from clickpulse.sinks.kv_hash import hash_content
from tests.conftest import rows_of


def test_java_split_and_trim(spark):
    df = spark.createDataFrame([("a,,b,,",), ("",), (",,",), (",a",), ("x",), (None,)], "line string")
    got = [r[0] for r in df.select(java_split(F.col("line"), ",")).collect()]
    assert got == [["a", "", "b"], [""], [], ["", "a"], ["x"], None]
    trimmed = spark.createDataFrame([("\t a \x01",), (" ",)], "s string").select(java_trim(F.col("s"))).collect()
    assert [r[0] for r in trimmed] == ["a", ""]


def test_word_count_of_sample_line(spark):
    lines = spark.createDataFrame([("spark,ok,spark,ok,spark,ok,spark,ok,ok",)], "line string")
    assert rows_of(word_reports.count_words(lines)) == [("ok", 5), ("spark", 4)]


def _traffic(spark):
    # Made-up traffic lines: six records of the sample log plus malformed lines.
    rows = [
        (1, "20251212000000,A,2000"), (2, "20251212000000,B,3000"), (3, "20251212000000,C,4000"),
        (4, "20251212000000,A,2000"), (5, "20251212000000,D,3000"), (6, "20251212000000,C,4000"),
        (7, "time,domain,traffic"), (8, ""), (9, "20251212000000,E"), (10, " 1 , F ,\t-5.5\t,x"),
    ]
    return spark.createDataFrame(rows, "seq long, line string")


def test_co_flat_map_and_partition_rule(spark):
    left = spark.createDataFrame([(1, "a b c"), (2, "aa bb cc")], "seq long, line string")
    right = spark.createDataFrame([(1, "1,2,3"), (2, "11,22,33")], "seq long, line string")
    assert len(rows_of(combine.co_flat_map(left, right))) == 12
    doms = spark.createDataFrame([(1, "a.example"), (2, "b.example"), (3, "search.example"), (4, "A.EXAMPLE")],
                                 "seq long, domain string")
    routed = partitioning.with_partition_id(partitioning.partition_by_rule(doms))
    assert rows_of(routed.select("seq", "partition")) == [(1, 1), (2, 2), (3, 0), (4, 2)]
    assert partitioning.partition_by_rule(doms).rdd.getNumPartitions() == 3


def test_startup_filters_and_null_event(spark):
    ev = spark.createDataFrame([(1, "startup"), (2, None), (3, "Startup"), (4, " startup"), (5, "view")],
                               "seq long, event string")
    assert [r[0] for r in rows_of(filters.startups(ev))] == [1]
    assert [r[0] for r in rows_of(filters.non_startups(ev))] == [2, 3, 4, 5]


def test_first_seen_keeps_flags_and_skips_null_keys(spark):
    rows = [(1, "t0", "d1", 0), (2, "t0", "d1", 0), (3, "t0", "d1", 1), (4, "t1", "d1", 0),
            (5, None, "d2", 0), (6, "t0", None, None)]
    df = spark.createDataFrame(rows, "seq long, device_type string, device string, nu int")
    got = [r[3] for r in rows_of(first_seen.mark_first_seen(df).select("seq", "device_type", "device", "nu"))]
    assert got == [1, 0, 1, 1, 0, 0]


def test_ties_break_by_product(spark):
    counts = spark.createDataFrame(
        [("view", "c", p, 5, 0, 300000) for p in ("p4", "p2", "p3", "p1")],
        "event string, category string, product string, cnt long, start_ms long, end_ms long",
    )
    assert [r[2] for r in rows_of(ranking.top_products(counts))] == ["p1", "p2", "p3"]


def test_time_zone_fields(spark):
    df = spark.createDataFrame([(1638288000000,), (0,)], "t long")
    utc = df.select(date_string(spark, F.col("t")), hour_string(spark, F.col("t"))).collect()
    sh = df.select(date_string(spark, F.col("t"), "Asia/Shanghai"), hour_string(spark, F.col("t"), "Asia/Shanghai")).collect()
    assert [tuple(r) for r in utc] == [("20211130", "16"), ("19700101", "00")]
    assert tuple(sh[0]) == ("20211201", "00")


def test_geo_outcomes(spark):
    # Made-up lookup responses covering each outcome.
    lookups = spark.createDataFrame(
        [
            ("1.1.1.1", 200, '{"province":"P","city":"C"}'),
            ("2.2.2.2", 200, '{"province":null}'),
            ("3.2.2.2", 200, '{"province":"","city":""}'),
            ("4.4.4.4", 429, '{"info":"QUOTA"}'),
            ("5.5.5.5", 200, "<html>"),
            ("6.6.6.6", None, None),
        ],
        "ip string, status int, body string",
    )
    events = spark.createDataFrame(
        [(i, ip, "old", "oldc") for i, ip in enumerate(
            ["1.1.1.1", "2.2.2.2", "3.2.2.2", "4.4.4.4", "5.5.5.5", "6.6.6.6", "7.7.7.7", None])],
        "seq long, ip string, province string, city string",
    )
    got = [(r[2], r[3]) for r in rows_of(geo.enrich_geo(events, lookups))]
    assert got == [("P", "C"), (None, None), ("", ""), ("", ""), ("", ""), ("old", "oldc"), ("old", "oldc"),
                   ("old", "oldc")]


def test_replay_keeps_latest_version(spark):
    rows = spark.createDataFrame([("x", "v1", 1), ("x", "v2", 2), ("y", "w", 1)], "id string, value string, version int")
    assert rows_of(latest_by_id(rows, "id", "version")) == [("x", "v2", 2), ("y", "w", 1)]


def test_hash_last_write_wins_and_null_field_text(spark):
    writes = spark.createDataFrame(
        [("h", "null_0", "1", 1), ("h", "null_0", "2", 2), ("h", "iOS_1", "7", 3)],
        "hash_key string, field string, value string, seq long",
    )
    assert rows_of(hash_content(writes, "seq")) == [("h", "iOS_1", "7"), ("h", "null_0", "2")]


def test_routed_folders_hold_each_record_where_the_rule_says(spark, tmp_path):
    doms = spark.createDataFrame([(1, "a.example"), (2, ""), (3, "search.example"), (4, "SEARCH.EXAMPLE")],
                                 "seq long, domain string")
    partitioning.write_routed(doms, str(tmp_path / "routed"))
    back = spark.read.parquet(str(tmp_path / "routed")).select("seq", "partition")
    assert sorted(tuple(r) for r in back.collect()) == [(1, 1), (2, 2), (3, 0), (4, 2)]
    assert sorted(p.name for p in (tmp_path / "routed").iterdir() if p.is_dir()) == [
        "partition=0", "partition=1", "partition=2"]


def test_bloom_flags_equal_a_filter_walked_row_by_row(spark):
    from clickpulse.operators.bloom import bloom_filters, bloom_size, mark_first_seen_bloom

    # Few bits for many devices, so that the filters are often wrong.
    rows = [(seq, f"d{seq * 7 % 61}" if seq % 11 else None, "phone" if seq % 3 else "tv", 0) for seq in range(300)]
    df = spark.createDataFrame(rows, "seq long, device string, device_type string, nu int")
    capacity, fpp = 12, 0.2
    bits = {device: set() for _, device, _, _ in rows if device}
    alone = df.withColumn("device_type", F.col("device"))  # a filter of its own for each device shows its bits
    for r in bloom_filters(alone, "seq", capacity, fpp).collect():
        bits[r.device_type].add(r.bit)
    filters, expected = {}, {}
    for seq, device, device_type, _ in rows:
        known = filters.setdefault(device_type, set())
        expected[seq] = int(device is not None and not bits[device] <= known)
        known |= bits.get(device, set())
    assert {r.seq: r.nu for r in mark_first_seen_bloom(df, capacity=capacity, fpp=fpp).collect()} == expected
    assert max(map(len, filters.values())) <= bloom_size(capacity, fpp)[0]
    assert sum(expected.values()) < len({(d, t) for _, d, t, _ in rows if d})


def test_bloom_within_capacity_misses_at_most_the_rate(spark):
    from clickpulse.operators.bloom import mark_first_seen_bloom, new_devices_by_type_bloom

    # Made-up startups: 20,000 distinct devices of one type, a hot device repeated, a second small type.
    rows = spark.range(0, 30000).select(
        F.col("id").alias("seq"),
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.concat(F.lit("d"), (F.col("id") % 20000).cast("string"))).alias("device"),
        F.when(F.col("id") % 7 == 0, F.lit("tv")).otherwise(F.lit("phone")).alias("device_type"),
        F.lit(0).alias("nu"),
    )
    exact = dict(rows_of(first_seen.new_devices_by_type(rows)))
    approx = dict(rows_of(new_devices_by_type_bloom(rows)))
    for t, n in exact.items():
        assert 0.97 * n <= approx[t] <= n
    flagged = mark_first_seen_bloom(rows).filter("nu = 1").count()
    assert flagged == sum(approx.values())


def test_generated_traffic_is_deterministic_and_in_range(spark):
    from clickpulse.sources.generated import DOMAINS, traffic_records

    a = traffic_records(spark, 5000, partitions=4, seed=3)
    b = traffic_records(spark, 5000, partitions=7, seed=3)
    assert rows_of(a) == rows_of(b)
    stats = a.agg(F.min("traffic"), F.max("traffic"), F.countDistinct("domain"), F.count("*")).first()
    assert 1000.0 <= stats[0] and stats[1] < 1001.0
    assert stats[2] == len(DOMAINS) and stats[3] == 5000


def test_calendar_fields_do_not_depend_on_session_zone(spark):
    df = spark.createDataFrame([(1638288000000,), (0,), (1748736007231,)], "t long")
    expected = [tuple(r) for r in df.select(date_string(spark, F.col("t")), hour_string(spark, F.col("t"))).collect()]
    original = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("Asia/Shanghai", "America/Los_Angeles"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            got = [tuple(r) for r in df.select(date_string(spark, F.col("t")), hour_string(spark, F.col("t"))).collect()]
            assert got == expected
    finally:
        spark.conf.set("spark.sql.session.timeZone", original)


def test_hour_buckets_format_like_the_calendar_fields(spark):
    from clickpulse.functions.timefmt import bucket_date, bucket_hour, hour_bucket

    df = spark.createDataFrame([(1638288000000,), (0,), (1748736007231,), (-1,), (1711846800000,)], "t long")
    for zone in ("UTC", "Asia/Shanghai", "Asia/Kolkata", "Europe/Berlin"):
        direct = df.select(date_string(spark, F.col("t"), zone), hour_string(spark, F.col("t"), zone)).collect()
        b = hour_bucket(F.col("t"), zone)
        bucketed = df.select(bucket_date(b), bucket_hour(b)).collect()
        assert [tuple(r) for r in bucketed] == [tuple(r) for r in direct], zone
