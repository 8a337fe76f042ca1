"""First-seen device detection within a device type.

A device's first startup within its device type is a *first sighting*; the
flag column is set to 1 on it and every other row keeps its input flag (a
later sighting is never reset to 0).

The exact form avoids a window over ``(device_type, device)``: one emulator
device can hold a tenth of all rows, and a window would pull that whole group
into one task.  Instead the lowest order value per key is found with a
partially aggregated ``groupBy`` (one row per key and task before the
shuffle), and the rows are flagged by joining that key set back on the order
column, which is unique and therefore spreads evenly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.functions.events import flag_or_zero

KEYS = ("device_type", "device")


def first_sightings(rows: DataFrame, order_cols: tuple[str, ...] = ("seq",)) -> DataFrame:
    """One row per non-null ``(device_type, device)`` with the order values of its first row.

    With several order columns the first row is the smallest struct of them.
    """
    keyed = rows.filter(F.col("device_type").isNotNull() & F.col("device").isNotNull())
    if len(order_cols) == 1:
        return keyed.groupBy(*KEYS).agg(F.min(order_cols[0]).alias(order_cols[0]))
    first = F.min(F.struct(*[F.col(c) for c in order_cols])).alias("_first")
    return keyed.groupBy(*KEYS).agg(first).select(*KEYS, *[F.col(f"_first.{c}").alias(c) for c in order_cols])


def mark_first_seen(
    rows: DataFrame,
    flag_col: str = "nu",
    order_cols: tuple[str, ...] = ("seq",),
) -> DataFrame:
    """Set ``flag_col`` to 1 on first sightings; keep every row and every other flag.

    ``order_cols`` must identify a row uniquely (for example ``seq``, or
    ``topic, partition, offset`` after redelivered copies were told apart).  A
    null flag counts as 0; rows with a null device or device type keep their flag.
    """
    firsts = first_sightings(rows, order_cols).select(*order_cols, F.lit(True).alias("_first"))
    joined = rows.join(firsts, list(order_cols), "left")
    flagged = F.when(F.col("_first"), F.lit(1)).otherwise(flag_or_zero(F.col(flag_col)))
    return joined.withColumn(flag_col, flagged.cast("int")).drop("_first")


def new_devices_by_type(rows: DataFrame) -> DataFrame:
    """Distinct devices per device type, which equals its number of first sightings."""
    distinct = rows.filter(F.col("device_type").isNotNull() & F.col("device").isNotNull()).select(*KEYS).distinct()
    return distinct.groupBy("device_type").agg(F.count(F.lit(1)).alias("devices"))
