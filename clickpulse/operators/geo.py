"""IP location enrichment from a cached lookup service.

A lookup has three outcomes.  A response with status 200 and a JSON-object body
sets province and city from the body (a missing or JSON-null field gives null,
``""`` stays ``""``).  Any other response, or an unreadable 200 body, sets both
to ``""``.  No response (no row, or a null status) leaves the event's own values.
So the dimension carries a ``matched`` marker: a plain ``coalesce`` would get the
"matched, but null" case wrong.

Each distinct IP is resolved once: the dimension has one row per IP and the
events join it.  Spark broadcasts it while it is small; beyond that the join is
a shuffle join, which adaptive execution splits when one IP is hot.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickpulse.functions.shipping import ship_by_value


_BODY = T.StructType(
    [
        T.StructField("province", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("_corrupt", T.StringType()),
    ]
)
_JSON_OPTIONS = {"columnNameOfCorruptRecord": "_corrupt", "allowSingleQuotes": "false"}


def is_json_object(text: F.Column) -> F.Column:
    """True when the text, blanks aside, is one JSON object and nothing else.

    The JSON reader ignores what follows the first object. Wrapped in a list and in an
    object, the text is valid JSON with one entry only if nothing follows.
    """
    trimmed = F.btrim(text, F.lit(" \t\n\r"))
    alone = (F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1) & F.json_object_keys(
        F.concat(F.lit('{"value":'), text, F.lit("}"))).isNotNull()
    return F.coalesce(trimmed.startswith("{") & trimmed.endswith("}") & alone, F.lit(False))


def resolve_lookups(lookups: DataFrame) -> DataFrame:
    """Turn raw lookup responses ``(ip, status, body)`` into ``(ip, matched, province, city)``."""
    body = F.from_json(F.col("body"), _BODY, _JSON_OPTIONS)
    parsed = lookups.select("ip", "status", body.alias("b"), is_json_object(F.col("body")).alias("shaped"))
    readable = (F.col("status") == 200) & F.col("shaped") & F.col("b").isNotNull() & F.col("b._corrupt").isNull()
    matched = F.col("status").isNotNull()
    province = F.when(~matched, F.lit(None)).when(readable, F.col("b.province")).otherwise(F.lit(""))
    city = F.when(~matched, F.lit(None)).when(readable, F.col("b.city")).otherwise(F.lit(""))
    return parsed.select(
        "ip", matched.alias("matched"), province.cast("string").alias("province"), city.cast("string").alias("city")
    )


def geo_dimension(events: DataFrame, lookups: DataFrame) -> DataFrame:
    """One row per distinct non-null event IP with its lookup outcome; unmatched IPs get nulls."""
    ips = events.select("ip").filter(F.col("ip").isNotNull()).distinct()
    resolved = resolve_lookups(lookups)
    joined = ips.join(resolved, "ip", "left")
    return joined.select(
        "ip", F.coalesce(F.col("matched"), F.lit(False)).alias("matched"), "province", "city"
    )


def enrich_geo(events: DataFrame, lookups: DataFrame) -> DataFrame:
    """Set ``province`` and ``city`` of every event from the lookup outcome of its IP.

    Never drops or repeats an event: the lookup table has one row per IP and
    the join is a left join.  Works for batch and streaming events (a
    stream-static join).
    """
    dim = resolve_lookups(lookups).select(
        F.col("ip").alias("_ip"), F.col("matched").alias("_matched"),
        F.col("province").alias("_province"), F.col("city").alias("_city"),
    )
    joined = events.join(dim, events["ip"] == dim["_ip"], "left")
    hit = F.coalesce(F.col("_matched"), F.lit(False))
    return (
        joined.withColumn("province", F.when(hit, F.col("_province")).otherwise(F.col("province")))
        .withColumn("city", F.when(hit, F.col("_city")).otherwise(F.col("city")))
        .drop("_ip", "_matched", "_province", "_city")
    )


def resolve_live(
    ips: DataFrame,
    make_client: Callable[[], Callable[[str], tuple[int | None, str | None]]],
    connections: int = 16,
) -> DataFrame:
    """Query a live location service once per distinct IP and return raw responses.

    The IPs are spread over ``connections`` tasks.
    ``make_client`` builds one client per partition (the connection is reused
    for all IPs of the task); the client maps an IP to ``(status, body)``, with
    a null status when no response came.  A client that raises an ``OSError``, as
    for a refused connection or a timeout, got no response either.  The result
    has the shape of the lookup cache and feeds :func:`resolve_lookups`.
    """

    def ask(client: Callable[[str], tuple[int | None, str | None]], ip: str) -> tuple[int | None, str | None, pd.Timestamp]:
        try:
            status, body = client(ip)
        except OSError:
            status, body = None, None
        return status, body, pd.Timestamp.now("UTC")

    def query(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        client = make_client()
        for pdf in batches:
            answers = [ask(client, ip) for ip in pdf["ip"]]
            yield pd.DataFrame(
                {
                    "ip": pdf["ip"],
                    "status": pd.array([a[0] for a in answers], dtype="Int32"),
                    "body": [a[1] for a in answers],
                    "fetched_at": pd.Series([a[2] for a in answers], dtype="datetime64[us, UTC]"),
                }
            )

    distinct = ips.select("ip").filter(F.col("ip").isNotNull()).distinct()
    return distinct.repartition(connections, "ip").mapInPandas(query, schema="ip string, status int, body string, fetched_at timestamp")

ship_by_value(__name__)
