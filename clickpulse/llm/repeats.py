"""Windows of N consecutive tokens that occur more than once in a corpus.

A token is a byte or a word. Comparing every window with every other would need
a row per token. Instead each window is filed under its *anchor*: the sub-run of
``gram`` tokens with the smallest hash inside the window. Equal windows have equal
anchors at equal places, and neighbouring windows mostly share theirs, so one row
(a *passage*: the run of windows under one anchor) stands for many windows.

1. Passages whose anchor occurs once hold no repeated window and are dropped.
2. Equal passages are one class. All windows of a class with several members repeat.
3. Classes that share an anchor but differ go, with their tokens, to a *judge*,
   which tells which windows they have in common.

The steps before the judge aggregate before they shuffle, and their joins can be
split by Spark, so a passage that a third of all documents share is no hot spot.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.llm.hashing import (
    BYTE_VALUES, mix, prefix_sums, substring_hashes, text_bytes, word_hashes,
)
from clickpulse.llm.storage import stored

#: Windows are searched in stretches of this many, which bounds the memory of very long texts.
STRETCH = 1 << 18
_PLACE = np.uint64((1 << 24) - 1)


@dataclass(frozen=True)
class WindowKind:
    """What a token is (``byte`` or ``word``), tokens in a window, and tokens in an anchor."""

    token: str
    window: int
    gram: int

    def values(self, raw: np.ndarray) -> np.ndarray:
        return BYTE_VALUES[raw] if self.token == "byte" else word_hashes(raw)


def passages(values: np.ndarray, kind: WindowKind) -> tuple[np.ndarray, ...]:
    """Anchor hash, content hash, first window and number of windows of each passage."""
    parts = [_stretch(values[at:at + STRETCH + kind.window - 1], kind, at)
             for at in range(0, max(0, len(values) - kind.window + 1), STRETCH)]
    if not parts:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * 2
    return tuple(np.concatenate(column) for column in zip(*parts))


def _stretch(values: np.ndarray, kind: WindowKind, at: int) -> tuple[np.ndarray, ...]:
    sums = prefix_sums(values)
    places = np.arange(len(values) - kind.gram + 1)
    grams = substring_hashes(sums, places, places + kind.gram)
    # Ties go to the leftmost place: the low bits hold it.
    lowest = _sliding_minimum((grams & ~_PLACE) | places.astype(np.uint64), kind.window - kind.gram + 1)
    first = np.flatnonzero(np.concatenate([[True], lowest[1:] != lowest[:-1]]))
    count = np.diff(np.concatenate([first, [len(lowest)]]))
    anchor = (lowest[first] & _PLACE).astype(np.int64)
    content = substring_hashes(sums, first, first + count + kind.window - 1)
    content = mix(content ^ ((anchor - first) << 32 | count).astype(np.uint64))
    return grams[anchor], content, first + at, count


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbours, from running minima inside blocks of that width."""
    size = len(values)
    blocks = np.concatenate([values, np.full(-size % width, np.iinfo(np.uint64).max, np.uint64)]).reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:size - width + 1], ahead[width - 1:size])


def passage_rows(texts: DataFrame, kind: WindowKind) -> DataFrame:
    """One row per passage of ``keyed_texts``; ``place`` holds its first window and number of windows."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in small_batches(batch):
                found = [passages(kind.values(text_bytes(text)), kind) for text in part.column("text").to_pylist()]
                row = pa.array(np.repeat(np.arange(len(found)), [len(f[0]) for f in found]))
                anchor, content, first, count = (np.concatenate(c) for c in zip(*found))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(row), part.column("text_key").take(row), pa.array(anchor.view(np.int64)),
                     pa.array(content.view(np.int64)), pa.array(first << 16 | count)],
                    names=["doc_id", "text_key", "anchor", "content", "place"])

    return texts.mapInArrow(scan, "doc_id long, text_key long, anchor long, content long, place long")


def small_batches(batch: pa.RecordBatch, rows: int = 500) -> Iterator[pa.RecordBatch]:
    """Slices of a batch, so that what is computed from them stays small."""
    for at in range(0, len(batch), rows):
        yield batch.slice(at, rows)


def whole_groups(batches: Iterator[pa.RecordBatch], key: str, rows: int = 4000) -> Iterator[pa.Table]:
    """Regroup batches sorted by ``key`` into tables of about ``rows`` rows that never split a key."""
    held: list[pa.Table] = []
    for batch in batches:
        held.append(pa.Table.from_batches([batch]))
        if sum(map(len, held)) < rows:
            continue
        table = pa.concat_tables(held)
        keys = table.column(key).to_numpy()
        last = int(np.searchsorted(keys, keys[-1]))
        if last:
            yield table.slice(0, last)
            table = table.slice(last)
        held = [table]
    if held:
        yield pa.concat_tables(held)


#: Reads tables with whole anchor groups (anchor, content, first_doc, tokens), sorted by anchor and first
#: document; returns row numbers and window ranges [low, high) found elsewhere in the group.
Judge = Callable[[pa.Table], tuple[np.ndarray, np.ndarray, np.ndarray]]


def repeated_ranges(texts: DataFrame, kind: WindowKind, judge: Judge, keep_first: bool) -> DataFrame:
    """Ranges of windows (``low`` to ``high``, exclusive) that occur elsewhere, per document key.

    With ``keep_first`` a window counts only in documents after the first that holds
    it, in order of ``doc_id``; otherwise every occurrence of a repeated window counts.
    """
    rows = passage_rows(texts, kind)
    # Stored, so that Spark can split the join where one anchor has very many passages.
    shared = stored(rows.groupBy("anchor").count().filter("count > 1").select("anchor"))
    members = stored(rows.join(shared, "anchor"))

    classes = members.groupBy("anchor", "content").agg(
        F.count("*").alias("members"), F.min("doc_id").alias("first_doc"),
        F.min_by("text_key", "doc_id").alias("text_key"), F.min_by("place", "doc_id").alias("place"))
    mixed = classes.groupBy("anchor").count().filter("count > 1").select("anchor")
    compared = _with_tokens(classes.join(mixed, "anchor"), texts, kind)

    def rule(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in whole_groups(batches, "anchor"):
            row, low, high = judge(group)
            chosen = group.select(["anchor", "content", "first_doc"]).take(pa.array(row)).combine_chunks()
            table = chosen.append_column("low", pa.array(low, pa.int32())).append_column("high", pa.array(high, pa.int32()))
            yield from table.to_batches()

    found = (compared.repartition("anchor").sortWithinPartitions("anchor", "first_doc", "content")
             .mapInArrow(rule, "anchor long, content long, first_doc long, low int, high int"))
    whole = classes.filter("members > 1").select(
        "anchor", "content", "first_doc", F.lit(0).alias("low"), F.col("place").bitwiseAND(0xFFFF).cast("int").alias("high"))
    in_first = F.col("doc_id") == F.col("first_doc")
    rulings = found.withColumn("in_first", F.lit(True)).unionByName(whole.withColumn("in_first", F.lit(False)))
    applies = (F.col("in_first") == in_first) if keep_first else F.lit(True)
    first = F.shiftright("place", 16)
    return (members.join(rulings, ["anchor", "content"]).filter(applies)
            .select("doc_id", "text_key", (first + F.col("low")).alias("low"), (first + F.col("high")).alias("high")))


def _with_tokens(classes: DataFrame, texts: DataFrame, kind: WindowKind) -> DataFrame:
    """Add to each class the tokens of one member, cut from its document."""
    wanted = classes.groupBy(F.col("first_doc").alias("doc_id"), "text_key").agg(
        F.collect_list(F.struct("anchor", "content", "place")).alias("cuts"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in small_batches(batch, 100):
                cuts, tokens, docs = [], [], []
                for doc_id, text, places in zip(*(part.column(c).to_pylist() for c in ("doc_id", "text", "cuts"))):
                    raw = text_bytes(text)
                    values = raw if kind.token == "byte" else word_hashes(raw)
                    for c in places:
                        first, count = c["place"] >> 16, c["place"] & 0xFFFF
                        tokens.append(values[first:first + count + kind.window - 1].tobytes())
                        cuts.append((c["anchor"], c["content"]))
                        docs.append(doc_id)
                anchors, contents = zip(*cuts)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchors, pa.int64()), pa.array(contents, pa.int64()), pa.array(docs, pa.int64()),
                     pa.array(tokens, pa.binary())], names=["anchor", "content", "first_doc", "tokens"])

    return (texts.join(wanted, ["doc_id", "text_key"]).select("doc_id", "text", "cuts")
            .mapInArrow(cut, "anchor long, content long, first_doc long, tokens binary"))


def texts_with_ranges(texts: DataFrame, ranges: DataFrame) -> DataFrame:
    """Every keyed text with the list of its repeated window ranges, null if it has none."""
    per_text = ranges.groupBy("doc_id", "text_key").agg(F.collect_list(F.struct("low", "high")).alias("ranges"))
    return texts.join(per_text, ["doc_id", "text_key"], "left")


def covered_tokens(ranges: list[dict] | None, size: int, window: int) -> np.ndarray:
    """Mask of the tokens that lie in one of the repeated windows."""
    change = np.zeros(size + 1, np.int32)
    for r in () if ranges is None else ranges:
        change[r["low"]] += 1
        change[r["high"] + window - 1] -= 1
    return np.cumsum(change[:size]) > 0
