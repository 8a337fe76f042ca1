"""Calendar fields of epoch-millisecond event times in a chosen time zone."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


# First and last millisecond of the years 1 to 9999, which timestamps can hold.
FIRST_MS, LAST_MS = -62_135_596_800_000, 253_402_300_799_999


def possible_ms(epoch_ms: Column) -> Column:
    """The time, or null if no timestamp can hold it: one absurd time must not stop a job."""
    return F.when(epoch_ms.between(FIRST_MS, LAST_MS), epoch_ms)


def event_timestamp(epoch_ms: Column) -> Column:
    return F.timestamp_millis(possible_ms(epoch_ms))


def _wall_clock(spark: SparkSession, epoch_ms: Column, zone: str) -> Column:
    """A timestamp whose rendering in the session zone shows the wall clock of ``zone``.

    ``date_format`` renders in the session time zone, so the instant is shifted by
    the target zone's offset and back by the session's; the result does not depend
    on how the session is configured.
    """
    session_zone = spark.conf.get("spark.sql.session.timeZone")
    ts = event_timestamp(epoch_ms)
    if zone == session_zone:
        return ts
    return F.to_utc_timestamp(F.from_utc_timestamp(ts, zone), session_zone)


def date_string(spark: SparkSession, epoch_ms: Column, zone: str = "UTC") -> Column:
    """``yyyyMMdd`` of an epoch-millisecond time in ``zone``."""
    return F.date_format(_wall_clock(spark, epoch_ms, zone), "yyyyMMdd")


def hour_string(spark: SparkSession, epoch_ms: Column, zone: str = "UTC") -> Column:
    """Two-digit ``HH`` of an epoch-millisecond time in ``zone``."""
    return F.date_format(_wall_clock(spark, epoch_ms, zone), "HH")


HOUR_MS = 3_600_000
DAY_MS = 86_400_000


def local_epoch_ms(epoch_ms: Column, zone: str = "UTC") -> Column:
    """The wall-clock time of ``zone`` at an instant, as milliseconds counted like epoch time.

    Long arithmetic on this value gives local calendar buckets; it does not
    depend on the session time zone.
    """
    if zone == "UTC":
        return possible_ms(epoch_ms)
    return F.unix_millis(F.from_utc_timestamp(event_timestamp(epoch_ms), zone))


def hour_bucket(epoch_ms: Column, zone: str = "UTC") -> Column:
    """Local hours since 1970-01-01 00:00 (a long), for grouping by calendar hour without formatting rows."""
    return F.floor(local_epoch_ms(epoch_ms, zone) / F.lit(HOUR_MS)).cast("long")


def bucket_date(bucket: Column) -> Column:
    """``yyyyMMdd`` of an hour bucket (formatted from a date, so no time zone is involved)."""
    days = F.floor(bucket * F.lit(HOUR_MS) / F.lit(DAY_MS)).cast("int")
    return F.date_format(F.date_add(F.lit("1970-01-01").cast("date"), days), "yyyyMMdd")


def bucket_hour(bucket: Column) -> Column:
    """Two-digit ``HH`` of an hour bucket."""
    return F.lpad(F.pmod(bucket, F.lit(24)).cast("string"), 2, "0")
