"""Java split and trim rules against a direct Python statement of them, on generated strings."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clickpulse.functions.text import java_split, java_trim


def split_like_java(s: str, d: str) -> list[str]:
    if s == "":
        return [""]
    parts = s.split(d)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def trim_like_java(s: str) -> str:
    start, end = 0, len(s)
    while start < end and ord(s[start]) <= 0x20:
        start += 1
    while end > start and ord(s[end - 1]) <= 0x20:
        end -= 1
    return s[start:end]


ALPHABET = st.sampled_from(["a", "B", ",", ";", " ", "\t", "é", "\x01", "|", ".", "\r", "\n", "\x85", "\u2028"])


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(ALPHABET, max_size=12), min_size=40, max_size=40))
def test_split_and_trim_match_java_rules(spark, lines):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i int, s string")
    got = df.select(
        "i",
        java_split(F.col("s"), ",").alias("comma"),
        java_split(F.col("s"), " ").alias("space"),
        java_split(F.col("s"), "|").alias("pipe"),
        java_trim(F.col("s")).alias("trimmed"),
    ).collect()
    for r in got:
        s = lines[r["i"]]
        assert r["comma"] == split_like_java(s, ",")
        assert r["space"] == split_like_java(s, " ")
        assert r["pipe"] == split_like_java(s, "|")
        assert r["trimmed"] == trim_like_java(s)
