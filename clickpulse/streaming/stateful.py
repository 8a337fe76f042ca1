"""Ordered per-key state carried across micro-batches with ``applyInPandasWithState``.

Within a micro-batch a key's rows arrive in arbitrary order and possibly in
several Arrow chunks, so each function first sorts all of the key's rows by the
order column; across micro-batches arrival order rules.  State holds only what
a key still needs: a pending count and sum, a pending list shorter than the
alert size, or a seen flag.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from clickpulse.config import ALERT_COUNT, ALERT_LABEL_SUFFIX, ALERT_THRESHOLD, AVG_WINDOW, BLOOM_CAPACITY, BLOOM_FPP
from clickpulse.functions.shipping import ship_by_value
from clickpulse.operators.bloom import bloom_size

#: Groups that share out the devices seen by an exact first-seen stream.
SEEN_SHARDS = 1024


def _sorted(frames: Iterator[pd.DataFrame], order: list[str]) -> pd.DataFrame:
    frames = list(frames)
    pdf = frames[0] if len(frames) == 1 else pd.concat(frames, ignore_index=True)
    return pdf.sort_values(order, kind="stable").reset_index(drop=True)


def pair_average_stream(readings: DataFrame, n: int = AVG_WINDOW) -> DataFrame:
    """Per ``sensor_id``, the average of every ``n`` consecutive values, independent of batch boundaries."""

    def step(key, frames, state: GroupState):
        pdf = _sorted(frames, ["seq"])
        count, total = state.get if state.exists else (0, 0)
        values = pdf["value"].to_numpy(dtype=np.int64)
        # The first group starts with the values already counted.
        starts = np.append(0, np.arange(n - count, len(values), n))
        sums = np.add.reduceat(values, starts)
        sums[0] += total
        full, rest = divmod(count + len(values), n)
        if rest:
            state.update((rest, int(sums[full])))
        else:
            state.remove()
        if full:
            ends = pdf["seq"].to_numpy(dtype=np.int64)[n - count - 1::n]
            yield pd.DataFrame({"sensor_id": key[0], "end_seq": ends, "avg": sums[:full] / n})

    rows = readings.filter("value IS NOT NULL").select("sensor_id", "seq", "value")
    return rows.groupBy("sensor_id").applyInPandasWithState(
        step,
        outputStructType="sensor_id long, end_seq long, avg double",
        stateStructType="count long, total long",
        outputMode="append",
        timeoutConf=GroupStateTimeout.NoTimeout,
    )


def threshold_alert_stream(
    readings: DataFrame, threshold: int = ALERT_THRESHOLD, n: int = ALERT_COUNT, suffix: str = ALERT_LABEL_SUFFIX
) -> DataFrame:
    """Per ``sensor``, alert with every ``n`` readings at or above ``threshold``, pending lists kept across batches."""

    def step(key, frames, state: GroupState):
        pdf = _sorted(frames, ["seq"])
        pending = state.get[0] if state.exists else []
        values = np.append(np.array(pending, np.int64), pdf["value"].to_numpy(dtype=np.int64))
        full, rest = divmod(len(values), n)
        if rest:
            state.update((values[full * n:].tolist(),))
        else:
            state.remove()
        if full:
            ends = pdf["seq"].to_numpy(dtype=np.int64)[n - len(pending) - 1::n]
            lists = list(values[:full * n].reshape(full, n))
            yield pd.DataFrame({"sensor": key[0], "label": key[0] + suffix, "end_seq": ends, "values": lists})

    rows = readings.filter(f"sensor IS NOT NULL AND value IS NOT NULL AND value >= {int(threshold)}")
    return rows.select("sensor", "seq", "value").groupBy("sensor").applyInPandasWithState(
        step,
        outputStructType="sensor string, label string, end_seq long, values array<long>",
        stateStructType="pending array<long>",
        outputMode="append",
        timeoutConf=GroupStateTimeout.NoTimeout,
    )


def first_seen_stream(
    events: DataFrame, flag_col: str, order_cols: list[str], columns: list[str], shards: int = SEEN_SHARDS
) -> DataFrame:
    """Set ``flag_col = 1`` on each device's first row within its device type, devices remembered across batches.

    Devices are dealt over ``shards`` groups, so that a micro-batch costs at most that many Python calls
    however many devices it holds. A group's state is the sorted list of its devices, 16 bytes of SHA-256 each,
    and is only written when a device joins it. Rows with a null device or device type pass through unchanged
    and leave no state. A checkpoint keeps the number of shards that it started with.
    """

    def step(key, frames, state: GroupState):
        pdf = _sorted(frames, order_cols)
        flags = pdf[flag_col].fillna(0).astype("int32").to_numpy().copy()
        firsts = np.flatnonzero((pdf["_device"].notna() & ~pdf["_device"].duplicated()).to_numpy())
        if len(firsts):
            devices = np.array(pdf["_device"].to_numpy()[firsts].tolist(), dtype="S16")
            seen = np.frombuffer(state.get[0], dtype="S16") if state.exists else np.zeros(0, "S16")
            new = ~np.isin(devices, seen)
            if new.any():
                flags[firsts[new]] = 1
                state.update((np.sort(np.append(seen, devices[new])).tobytes(),))
        out = pdf[columns].copy()
        out[flag_col] = flags
        yield out

    # The length keeps apart pairs that read the same when joined.
    device = F.concat(F.length("device_type").cast("string"), F.lit(":"), F.col("device_type"), F.col("device"))
    keyed = events.withColumn("_device", F.unhex(F.substring(F.sha2(device, 256), 1, 32)))
    # Rows without a device need no common group and are spread by their order.
    spread = F.when(F.col("_device").isNotNull(), F.xxhash64("_device")).otherwise(F.xxhash64(*order_cols))
    rows = keyed.select(F.pmod(spread, F.lit(shards)).alias("_shard"), "_device", *dict.fromkeys([*order_cols, *columns]))
    return rows.groupBy("_shard").applyInPandasWithState(
        step,
        outputStructType=events.select(*columns).schema,
        stateStructType="seen binary",
        outputMode="append",
        timeoutConf=GroupStateTimeout.NoTimeout,
    )


def first_seen_bloom_stream(
    events: DataFrame,
    flag_col: str,
    order_cols: list[str],
    columns: list[str],
    capacity: int = BLOOM_CAPACITY,
    fpp: float = BLOOM_FPP,
    shards: int = 16,
) -> DataFrame:
    """First-seen flagging on a stream with fixed-size state: one Bloom filter per device type,
    split into ``shards`` hash shards of ``capacity / shards`` each.

    The state of a ``(device_type, shard)`` group is its bitset and never grows.
    A device the filter claims keeps its input flag, so a new device may be
    missed but no device is flagged twice.  Rows with a null device or device
    type pass through unchanged.
    """
    bits, hashes = bloom_size(max(1, capacity // shards), fpp)
    flag_pos = columns.index(flag_col)
    steps = np.arange(hashes, dtype=np.uint64)

    def step(key, frames, state: GroupState):
        pdf = _sorted(frames, order_cols)
        flags = pdf[flag_col].fillna(0).astype("int32").to_numpy().copy()
        if not (pd.isna(key[0]) or pd.isna(key[1])) and len(pdf):
            filt = (np.unpackbits(np.frombuffer(state.get[0], dtype=np.uint8))[:bits].astype(bool)
                    if state.exists else np.zeros(bits, dtype=bool))
            h1 = pdf["_h1"].to_numpy(dtype=np.int64).astype(np.uint64)
            h2 = pdf["_h2"].to_numpy(dtype=np.int64).astype(np.uint64) | np.uint64(1)
            positions = ((h1[:, None] + steps[None, :] * h2[:, None]) % np.uint64(bits)).astype(np.int64)
            # Only the first row of a device that the filter doesn't know yet can change it.
            fresh = np.flatnonzero(~filt[positions].all(axis=1))
            fresh = fresh[~pdf[["_h1", "_h2"]].iloc[fresh].duplicated().to_numpy()]
            for i in fresh:
                if not filt[positions[i]].all():
                    flags[i] = 1
                    filt[positions[i]] = True
            state.update((np.packbits(filt).tobytes(),))
        out = pdf[columns].copy()
        out[columns[flag_pos]] = flags
        yield out

    keyed = events.withColumns(
        {
            "_shard": F.when(F.col("device").isNotNull(), F.pmod(F.xxhash64("device"), F.lit(shards))),
            "_h1": F.xxhash64("device"),
            "_h2": F.xxhash64("device", F.lit("clickpulse-bloom")),
        }
    )
    schema = events.select(*columns).schema
    return keyed.groupBy("device_type", "_shard").applyInPandasWithState(
        step,
        outputStructType=schema,
        stateStructType="bits binary",
        outputMode="append",
        timeoutConf=GroupStateTimeout.NoTimeout,
    )


ship_by_value(__name__)
