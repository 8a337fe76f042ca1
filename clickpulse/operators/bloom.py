"""First-seen detection in bounded memory with one Bloom filter per device type.

A Bloom filter reports a device as new if one of its bits is still unset, and sets its bits. So a
row is reported exactly if it is the first in order to set some bit. That turns a walk through all
rows into an aggregation: for every bit of a device type's filter, the lowest order value among the
rows that set it. Tasks aggregate their own rows first, and none ever holds more than the filters,
however many devices there are.

A filter never forgets a device, so none is reported twice. It may take a new device for a known one
if others have set all of its bits.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.config import BLOOM_CAPACITY, BLOOM_FPP
from clickpulse.functions.events import flag_or_zero


def bloom_size(capacity: int, fpp: float) -> tuple[int, int]:
    """Optimal bit count and hash count of a filter for ``capacity`` items at rate ``fpp``."""
    bits = max(64, int(math.ceil(-capacity * math.log(fpp) / (math.log(2) ** 2))))
    hashes = max(1, int(round(bits / capacity * math.log(2))))
    return bits, hashes


def bloom_filters(rows: DataFrame, order_col: str = "seq", capacity: int = BLOOM_CAPACITY, fpp: float = BLOOM_FPP) -> DataFrame:
    """The set bits of each device type's filter, with the order value of the row that set them: ``device_type, bit, <order_col>``."""
    bits, hashes = bloom_size(capacity, fpp)
    start = F.pmod(F.xxhash64("device"), F.lit(bits))
    step = F.pmod(F.xxhash64("device", F.lit("clickpulse-bloom")), F.lit(bits - 1)) + 1
    keyed = rows.filter(F.col("device_type").isNotNull() & F.col("device").isNotNull())
    own_bits = F.explode(F.array(*[(start + i * step) % bits for i in range(hashes)])).alias("bit")
    return keyed.select("device_type", order_col, own_bits).groupBy("device_type", "bit").agg(F.min(order_col).alias(order_col))


def mark_first_seen_bloom(
    rows: DataFrame,
    flag_col: str = "nu",
    order_col: str = "seq",
    capacity: int = BLOOM_CAPACITY,
    fpp: float = BLOOM_FPP,
) -> DataFrame:
    """Like exact first-seen flagging, but with the filters' verdicts: may miss, never flags twice.

    ``order_col`` must be unique. Rows without a device or device type keep their flag.
    """
    unseen = bloom_filters(rows, order_col, capacity, fpp).select(order_col, F.lit(True).alias("_new")).distinct()
    flagged = F.when(F.col("_new"), F.lit(1)).otherwise(flag_or_zero(F.col(flag_col)))
    return rows.join(unseen, order_col, "left").withColumn(flag_col, flagged.cast("int")).drop("_new")


def new_devices_by_type_bloom(
    rows: DataFrame,
    order_col: str = "seq",
    capacity: int = BLOOM_CAPACITY,
    fpp: float = BLOOM_FPP,
) -> DataFrame:
    """Per device type, the number of rows the filter reports as unseen."""
    unseen = bloom_filters(rows, order_col, capacity, fpp).select("device_type", order_col).distinct()
    return unseen.groupBy("device_type").agg(F.count(F.lit(1)).alias("new_devices"))
