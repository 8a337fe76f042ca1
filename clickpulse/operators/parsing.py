"""Parsers of raw inputs: JSON event messages and comma-separated traffic lines.

Parsing never fails a job: every input row either parses or is kept, with its
raw text, as a reject.  Both sides come from one expression, so parsed rows
plus rejects always equal the input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpulse.functions.text import java_split, java_trim
from clickpulse.operators.geo import is_json_object
from clickpulse.schemas import EVENT_COLUMNS, EVENT_PAYLOAD

_JSON_OPTIONS = {"columnNameOfCorruptRecord": "_corrupt", "allowSingleQuotes": "false"}

# A number field holds a JSON integer or a string of decimal digits.
_INTEGER_TEXT = r"^-?[0-9]+\z"


def _number(raw: Column, field: str, type_name: str) -> tuple[Column, Column]:
    """(value, valid) of a number field of the parsed message: absent or null gives 0.

    Only an unquoted number may be negative; read as a number, a quoted one is null.
    """
    text = F.col("_j")[field]
    cast = text.try_cast(type_name)
    unquoted = F.when(~text.startswith("-"), True).otherwise(F.from_json(raw, f"{field} bigint")[field].isNotNull())
    valid = text.isNull() | (text.rlike(_INTEGER_TEXT) & cast.isNotNull() & unquoted)
    return F.coalesce(cast, F.lit(0).cast(type_name)), valid


def with_parsed_event(messages: DataFrame, value_col: str = "value") -> DataFrame:
    """Add the typed event fields of a JSON message and a ``_parsed`` flag.

    A value parses when it is one JSON object (surrounding blanks allowed) whose
    ``nu``, ``nu2`` and ``time`` are integers or digit strings (0 when absent
    or null).  Invalid, truncated, empty, null and non-object values do not
    parse.  Keys are case-sensitive; ``deviceType`` becomes ``device_type``;
    unknown keys are ignored.
    """
    raw = F.col(value_col)
    payload = F.from_json(raw, EVENT_PAYLOAD, _JSON_OPTIONS)
    # The parsed struct is produced by a one-element generator: a later filter on
    # its fields cannot be pushed below a generator, so the JSON is parsed once
    # per row instead of once per referenced field.
    df = messages.select("*", F.explode(F.array(payload)).alias("_j"))
    nu, nu_ok = _number(raw, "nu", "int")
    nu2, nu2_ok = _number(raw, "nu2", "int")
    time, time_ok = _number(raw, "time", "bigint")
    parsed = (
        F.col("_j").isNotNull()
        & F.col("_j._corrupt").isNull()
        & is_json_object(raw)
        & nu_ok & nu2_ok & time_ok
    )
    fields = {
        "device": F.col("_j.device"),
        "device_type": F.col("_j.deviceType"),
        "os": F.col("_j.os"),
        "event": F.col("_j.event"),
        "net": F.col("_j.net"),
        "channel": F.col("_j.channel"),
        "uid": F.col("_j.uid"),
        "nu": nu,
        "nu2": nu2,
        "ip": F.col("_j.ip"),
        "time": time,
        "version": F.col("_j.version"),
        "province": F.col("_j.province"),
        "city": F.col("_j.city"),
        "category": F.col("_j.product.category"),
        "product": F.col("_j.product.name"),
    }
    out = df.withColumns({**fields, "_parsed": F.coalesce(parsed, F.lit(False))})
    return out.drop("_j")


def parse_events(messages: DataFrame, keep: tuple[str, ...] = ("topic", "partition", "offset")) -> DataFrame:
    """Typed events of the messages that parse; ``keep`` names the message columns carried along."""
    parsed = with_parsed_event(messages)
    return parsed.filter("_parsed").select(*keep, *EVENT_COLUMNS, "category", "product")


def parse_rejects(messages: DataFrame, keep: tuple[str, ...] = ("topic", "partition", "offset")) -> DataFrame:
    """Messages that do not parse, with the raw value (null kept)."""
    parsed = with_parsed_event(messages)
    return parsed.filter(~F.col("_parsed")).select(*keep, F.col("value").alias("raw"))


def as_event_struct(parsed: DataFrame) -> DataFrame:
    """Re-nest ``category`` and ``product`` into the ``product`` struct of typed app events."""
    product = F.when(
        F.col("category").isNotNull() | F.col("product").isNotNull(),
        F.struct(F.col("category").alias("category"), F.col("product").alias("name")),
    )
    return parsed.withColumn("product", product).drop("category")


# --- comma-separated traffic lines -------------------------------------------------------------

_SIGNED_INT = r"^[+-]?[0-9]+$"
_SIGNED_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def with_traffic_fields(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``time, domain, traffic`` and a ``_parsed`` flag to comma-separated lines.

    Fields are split with Java rules and trimmed of characters up to U+0020.  A
    line parses with at least three fields, an optionally signed integer first
    and an optionally signed decimal number third; later fields are ignored.
    """
    fields = F.transform(java_split(F.col(line_col), ","), java_trim)
    df = lines.withColumn("_f", fields)
    f1, f2, f3 = F.get(F.col("_f"), 0), F.get(F.col("_f"), 1), F.get(F.col("_f"), 2)
    time = f1.try_cast("bigint")
    traffic = f3.try_cast("double")
    ok = (
        (F.size("_f") >= 3)
        & f1.rlike(_SIGNED_INT) & time.isNotNull()
        & f3.rlike(_SIGNED_DECIMAL) & traffic.isNotNull()
    )
    return df.withColumns(
        {"time": time, "domain": f2, "traffic": traffic, "_parsed": F.coalesce(ok, F.lit(False))}
    ).drop("_f")


def parse_traffic(lines: DataFrame) -> DataFrame:
    """Traffic records ``seq, time, domain, traffic`` of the lines that parse."""
    return with_traffic_fields(lines).filter("_parsed").select("seq", "time", "domain", "traffic")


def traffic_rejects(lines: DataFrame) -> DataFrame:
    """Lines that do not parse as traffic records, with their ``seq``."""
    return with_traffic_fields(lines).filter(~F.col("_parsed")).select("seq", "line")


def first_three_fields(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Split lines on commas (Java rules) into trimmed ``c1, c2, c3``; ``_parsed`` when three exist."""
    fields = F.transform(java_split(F.col(line_col), ","), java_trim)
    df = lines.withColumn("_f", fields)
    return df.withColumns(
        {
            "c1": F.get(F.col("_f"), 0),
            "c2": F.get(F.col("_f"), 1),
            "c3": F.get(F.col("_f"), 2),
            "_parsed": F.coalesce(F.size("_f") >= 3, F.lit(False)),
        }
    ).drop("_f")
