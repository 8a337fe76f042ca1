"""Message jobs against their DuckDB statements, and parsing edge cases on rows made up for the test."""

from __future__ import annotations

import pytest

from clickpulse.operators.parsing import parse_events, parse_rejects
from clickpulse.plans import message_jobs
from clickpulse.plans.sql import messages as sql
from tests.conftest import assert_same_rows, duck, rows_of, sql_rows

CASES = [
    (message_jobs.topic_values, sql.TOPIC_VALUES, "topic_values"),
    (message_jobs.record_ids, sql.RECORD_IDS, "record_ids"),
    (message_jobs.parsed_events, sql.PARSED_EVENTS, "parsed_events"),
    (message_jobs.rejected_messages, sql.REJECTED_MESSAGES, "rejected_messages"),
    (message_jobs.latest_record_per_id, sql.LATEST_RECORD_PER_ID, "latest_record_per_id"),
    (message_jobs.os_startup_counts, sql.OS_STARTUP_COUNTS, "os_startup_counts"),
    (message_jobs.new_flag_counts, sql.NEW_FLAG_COUNTS, "new_flag_counts"),
    (message_jobs.province_startup_counts, sql.PROVINCE_STARTUP_COUNTS, "province_startup_counts"),
    (message_jobs.first_seen_in_arrival_order, sql.FIRST_SEEN_IN_ARRIVAL_ORDER, "first_seen_in_arrival_order"),
    (message_jobs.top_products_from_messages, sql.TOP_PRODUCTS_FROM_MESSAGES, "top_products_from_messages"),
]


@pytest.mark.parametrize("job,statement,name", CASES, ids=[c[2] for c in CASES])
def test_matches_reference_sql(spark, sf001, job, statement, name):
    assert_same_rows(rows_of(job(spark, sf001)), sql_rows(duck(sf001), statement))


def test_parse_edge_cases(spark):
    # Made-up message values covering malformed and borderline payloads.
    values = [
        ("ok", '{"device":"d1","deviceType":"t0","nu":1,"time":5}'),
        ("blanks", '  {"device":"d2"}  '),
        ("quoted", '{"nu":"1","nu2":"0","time":"17"}'),
        ("empty_obj", "{}"),
        ("bad_nu", '{"nu":"x"}'),
        ("float_nu", '{"nu":1.5}'),
        ("truncated", '{"device":"d'),
        ("empty", ""),
        ("null_text", "null"),
        ("array", "[]"),
        ("nullvalue", None),
        ("single_quotes", "{'device':'d'}"),
        ("trailing", '{"device":"d"} x'),
    ]
    df = spark.createDataFrame(
        [("t", 0, i, v) for i, (_, v) in enumerate(values)], "topic string, partition int, offset bigint, value string"
    )
    parsed = {r["offset"]: r for r in parse_events(df).collect()}
    rejected = {r["offset"] for r in parse_rejects(df).collect()}
    names = {i: n for i, (n, _) in enumerate(values)}
    assert {names[i] for i in parsed} == {"ok", "blanks", "quoted", "empty_obj"}
    assert len(parsed) + len(rejected) == len(values)
    quoted = parsed[2]
    assert (quoted["nu"], quoted["nu2"], quoted["time"]) == (1, 0, 17)
    empty = parsed[3]
    assert (empty["nu"], empty["nu2"], empty["time"], empty["device"]) == (0, 0, 0, None)
    assert parsed[0]["device_type"] == "t0"


def test_many_copies_of_a_first_sighting_flag_exactly_one(spark):
    import datetime

    from clickpulse.operators import filters, first_seen

    ts = datetime.datetime(2025, 6, 1, 0, 0, 0)
    # Made-up deliveries: one startup record redelivered 200 times, and a later startup of the same device.
    copies = [("t", 0, 5, '{"event":"startup","device":"d1","deviceType":"phone","nu":0}', ts)] * 200
    later = [("t", 0, 9, '{"event":"startup","device":"d1","deviceType":"phone","nu":0}', ts + datetime.timedelta(seconds=1))]
    df = spark.createDataFrame(copies + later, "topic string, partition int, offset bigint, value string, record_ts timestamp")
    df = df.repartition(7)
    parsed = parse_events(message_jobs.with_delivery_id(df), keep=("topic", "partition", "offset", "record_ts", "_row"))
    flagged = first_seen.mark_first_seen(filters.startups(parsed), "nu", message_jobs.ARRIVAL)
    counts = {tuple(r) for r in flagged.groupBy("offset", "nu").count().collect()}
    assert counts == {(5, 1, 1), (5, 0, 199), (9, 0, 1)}
