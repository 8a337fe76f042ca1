"""Removal of repeated byte strings by a depth-limited radix sort of suffixes.

Every suffix is ordered only through its first ``window`` bytes, most significant
digit first. The first digit is the anchor of that window, which Spark sorts by
(see ``repeats``); the following digits are compared inside an anchor group. A
suffix that is alone after a digit is out. Suffixes still together after the last
digit are the repeated strings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.llm.hashing import BYTE_VALUES, prefix_sums, substring_hashes, text_bytes
from clickpulse.llm.repeats import (
    WindowKind, covered_tokens, repeated_ranges, small_batches, texts_with_ranges,
)
from clickpulse.llm.storage import keyed_texts, public_id

WINDOW_BYTES = 200
ANCHOR_BYTES = 50


def digit_widths(depth: int) -> list[int]:
    """Widths of the radix digits: short ones first, which part most suffixes."""
    widths, width = [], 16
    while sum(widths) < depth:
        widths.append(min(width, depth - sum(widths)))
        width *= 4
    return widths


def radix_judge(depth: int):
    """Judge of anchor groups that sorts their suffixes through ``depth`` bytes."""

    def judge(group: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        tokens = group.column("tokens").to_pylist()
        lengths = np.array([len(t) for t in tokens])
        sums = prefix_sums(BYTE_VALUES[np.frombuffer(b"".join(tokens), np.uint8)])
        begins = np.cumsum(lengths) - lengths
        windows = lengths - depth + 1
        owner = np.repeat(np.arange(len(tokens)), windows)
        offset = np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows)
        bucket = np.unique(group.column("anchor").to_numpy(), return_inverse=True)[1][owner].astype(np.uint64)
        at = 0
        for width in digit_widths(depth):
            start = begins[owner] + offset + at
            digit = substring_hashes(sums, start, start + width)
            order = np.lexsort((digit, bucket))
            same = (digit[order][1:] == digit[order][:-1]) & (bucket[order][1:] == bucket[order][:-1])
            number = np.concatenate([[0], np.cumsum(~same)])[:len(order)]
            together = np.concatenate([[False], same])[:len(order)] | np.concatenate([same, [False]])[:len(order)]
            order, number = order[together], number[together]
            owner, offset, bucket = owner[order], offset[order], number.astype(np.uint64)
            at += width
        return as_ranges(owner, offset)

    return judge


def as_ranges(owner: np.ndarray, offset: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Join neighbouring offsets of one owner to ranges [low, high)."""
    order = np.lexsort((offset, owner))
    owner, offset = owner[order], offset[order]
    fresh = np.ones(len(owner), bool)
    fresh[1:] = (owner[1:] != owner[:-1]) | (offset[1:] != offset[:-1] + 1)
    first = np.flatnonzero(fresh)
    last = np.concatenate([first[1:], [len(owner)]])[:len(first)] - 1
    return owner[first], offset[first], offset[last] + 1


def without_repeated_bytes(docs: DataFrame, window: int = WINDOW_BYTES, anchor: int = ANCHOR_BYTES) -> DataFrame:
    """Remove every byte covered by a ``window``-byte string that also starts anywhere else.

    Returns one row per input row: ``doc_id``, ``n_bytes``, ``kept`` (the remaining bytes,
    which may cut a character) and ``removed`` (maximal removed byte ranges). Other
    columns are ignored. A null text counts as empty; texts shorter than ``window`` stay
    whole; two rows with equal texts remove each other; a null ``doc_id`` stays null.
    """
    kind = WindowKind("byte", window, anchor)
    texts = keyed_texts(docs)
    judged = texts_with_ranges(texts, repeated_ranges(texts, kind, radix_judge(window), keep_first=False))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in small_batches(batch):
                sizes, kept, removed = [], [], []
                for text, ranges in zip(part.column("text").to_pylist(), part.column("ranges").to_pylist()):
                    raw = text_bytes(text)
                    gone = covered_tokens(ranges, len(raw), window)
                    edges = np.flatnonzero(np.diff(np.concatenate([[0], gone.view(np.int8), [0]])))
                    sizes.append(len(raw))
                    kept.append(raw[~gone].tobytes())
                    removed.append([{"start": int(a), "end": int(b)} for a, b in zip(edges[::2], edges[1::2])])
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(kept, pa.binary()),
                     pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))],
                    names=["doc_id", "n_bytes", "kept", "removed"])

    return (judged.select("doc_id", "text", "ranges")
            .mapInArrow(cut, "doc_id long, n_bytes long, kept binary, removed array<struct<start:long,end:long>>")
            .withColumn("doc_id", public_id()))


def byte_repeat_report(docs: DataFrame) -> DataFrame:
    """Sizes and a digest of what ``without_repeated_bytes`` leaves of each document."""
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, r: total + r["end"] - r["start"])
    return without_repeated_bytes(docs).select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"))
