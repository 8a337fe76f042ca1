"""Single odd values that must neither pass as valid nor stop a job. All messages are made up."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from clickpulse.functions.timefmt import bucket_date, bucket_hour, date_string, event_timestamp, hour_bucket, hour_string
from clickpulse.operators.parsing import parse_events, parse_rejects

INVALID = ['{"device":"a"}{"device":"b"}', '{"device":"a"} junk }', '{"device":"a"},{"device":"b"}', '{"device":"a"}] [{"device":"b"}',
           '{"device":"a"}} {"device":{"b":1}', '{"nu":"-1"}', '{"nu":"1\\n"}', '{"device":NaN}', '{"time":"-5"}']
VALID = ['{"nu":-1}', '{"nu":"1"}', ' {"device":"a"} \n', '{"time":100000000000000000}', "{}"]


def test_only_whole_objects_parse(spark):
    messages = spark.createDataFrame([(v,) for v in INVALID + VALID], "value string")
    assert sorted(r.raw for r in parse_rejects(messages, ()).collect()) == sorted(INVALID)
    assert parse_events(messages, ()).count() == len(VALID)


@pytest.mark.parametrize("zone", ["UTC", "Asia/Shanghai"])
def test_impossible_times_give_null_fields(spark, zone):
    ms = F.col("ms")
    bucket = hour_bucket(ms, zone)
    df = spark.createDataFrame([(100000000000000000,), (-(1 << 62),), (0,)], "ms long").select(
        date_string(spark, ms, zone), hour_string(spark, ms, zone), bucket_date(bucket), bucket_hour(bucket), event_timestamp(ms).cast("string"))
    far, early, epoch = map(tuple, df.collect())
    assert far == early == (None,) * 5 and None not in epoch and epoch[:2] == epoch[2:4]
