"""Packing of tokenised documents into sequences of a fixed length.

Lengths are whole numbers up to the capacity, so the plan is made from their histogram,
whose size doesn't depend on the number of documents:

1. Linear grouping: the large lengths, in descending order, are cut into groups of equal
   number, and each group is rounded up to its longest.
2. A few configurations (sets of group sizes that fit one sequence) are chosen, best
   filled first, until all groups are used up.
3. Documents take the places of their group; their true lengths leave room to spare.
4. Best fit puts the small ones, longest first, where they leave the least room.

The plan maps runs of equal lengths to runs of sequences. Spark numbers the documents of
each length, and every document looks up its own place.
"""

from __future__ import annotations

import base64
import os
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from clickpulse.llm.repeats import small_batches
from clickpulse.llm.storage import id_key, public_id, stored, text_key

CAPACITY = 2048
END_OF_TEXT = 0
#: Lengths above this share of the capacity are large.
LARGE_SHARE = 1 / 8
GROUPS = 200
#: How byte-level BPE vocabularies split text before merging; same pieces as with plain quantifiers, without backtracking.
SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""


def default_vocabulary() -> str:
    """The 50k byte-level BPE vocabulary, as merge ranks, in the folder ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@cache
def encoding(vocabulary: str) -> tiktoken.Encoding:
    with open(vocabulary, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def piece_starts(size: int, capacity: int) -> list[int]:
    """Where a document is cut: whole sequences from its end, so the first piece may be shorter."""
    return [0, *range(size % capacity or capacity, size, capacity)]


class Plan:
    """Places for all lengths: runs of equal lengths, numbered from 0, go to runs of sequences."""

    def __init__(self, histogram: dict[int, int], capacity: int, groups: int = GROUPS) -> None:
        self.capacity = capacity
        self.sequences = 0
        self.runs: list[tuple[int, int, int]] = []  # length, first number, first sequence
        self._room: dict[int, list[tuple[int, int]]] = {}  # runs of sequences (first, count) by free tokens
        self._free: list[int] = []
        self._used = dict.fromkeys(histogram, 0)
        large = {n: c for n, c in histogram.items() if n > capacity * LARGE_SHARE}
        self._place_large(large, groups)
        for length in sorted(set(histogram) - set(large), reverse=True):
            self._best_fit(length, histogram[length])

    def _place_large(self, large: dict[int, int], groups: int) -> None:
        members: dict[int, list[list[int]]] = {}  # rounded length: runs [length, count], longest first
        per_group = max(1, -(-sum(large.values()) // groups))
        longest, space = 0, 0
        for length in sorted(large, reverse=True):
            left = large[length]
            while left:
                if not space:
                    longest, space = length, per_group
                taken = min(left, space)
                members.setdefault(longest, []).append([length, taken])
                left, space = left - taken, space - taken
        count = {size: sum(n for _, n in runs) for size, runs in members.items()}
        while count:
            sizes = self._configuration(count)
            times = min(count[size] // sizes.count(size) for size in set(sizes))
            first = self.sequences
            self.sequences += times
            used = [(first, times, 0)]
            for size in sizes:
                used = self._substitute(members[size], used)
                count[size] -= times
                if not count[size]:
                    del count[size]
            for start, n, tokens in used:
                self._add_room(self.capacity - tokens, start, n)

    def _configuration(self, count: dict[int, int]) -> list[int]:
        """The largest size left, with the sizes that fill its sequence best, fewest first."""
        largest = max(count)
        room = self.capacity - largest
        reached = [1]  # bit t of entry k: k sizes can add up to t
        mask = (1 << room + 1) - 1
        fitting = [size for size in count if size <= room]
        while fitting and reached[-1] and len(reached) <= room // min(fitting):
            step = 0
            for size in fitting:
                step |= reached[-1] << size
            reached.append(step & mask)
        total = max(bits.bit_length() for bits in reached) - 1
        level = next(k for k, bits in enumerate(reached) if bits >> total & 1)
        sizes = [largest]
        while level:
            level -= 1
            size = next(s for s in fitting if s <= total and reached[level] >> (total - s) & 1)
            sizes.append(size)
            total -= size
        while any(sizes.count(size) > count[size] for size in set(sizes)):
            sizes.remove(next(size for size in set(sizes) if sizes.count(size) > count[size]))
        return sizes

    def _substitute(self, runs: list[list[int]], sequences: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
        """Give each sequence the next true length of the group; split runs where lengths change."""
        result = []
        for first, n, tokens in sequences:
            while n:
                length, left = runs[0]
                taken = min(n, left)
                self._assign(length, taken, first)
                result.append((first, taken, tokens + length))
                first, n = first + taken, n - taken
                runs[0][1] -= taken
                if not runs[0][1]:
                    runs.pop(0)
        return result

    def _assign(self, length: int, count: int, sequence: int) -> None:
        self.runs.append((length, self._used[length], sequence))
        self._used[length] += count

    def _add_room(self, free: int, first: int, count: int) -> None:
        if free and free not in self._room:
            self._room[free] = []
            insort(self._free, free)
        if free:
            self._room[free].append((first, count))

    def _best_fit(self, length: int, count: int) -> None:
        while count:
            at = bisect_left(self._free, length)
            if at == len(self._free):
                fresh = -(-count // (self.capacity // length))
                self._add_room(self.capacity, self.sequences, fresh)
                self.sequences += fresh
                continue
            free = self._free[at]
            first, n = self._room[free].pop()
            taken = min(n, count)
            if taken < n:
                self._room[free].append((first + taken, n - taken))
            if not self._room[free]:
                del self._room[free], self._free[at]
            self._assign(length, taken, first)
            self._add_room(free - length, first, taken)
            count -= taken

    def sequence_of(self):
        """A column function from a length and a number within it to a sequence."""
        runs = np.array(sorted(self.runs), np.int64).reshape(-1, 3)
        starts, sequences = runs[:, 0] << 44 | runs[:, 1], runs[:, 2]

        @pandas_udf("long")
        def sequence(lengths: pd.Series, numbers: pd.Series) -> pd.Series:
            keys = lengths.to_numpy(np.int64) << 44 | numbers.to_numpy(np.int64)
            at = np.searchsorted(starts, keys, "right") - 1
            return pd.Series(sequences[at] + keys - starts[at])

        return sequence


def tokenised_pieces(docs: DataFrame, vocabulary: str, capacity: int) -> DataFrame:
    """Token counts and checksums of each document's pieces."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = encoding(vocabulary)
        for batch in batches:
            for part in small_batches(batch):
                rows = []
                for row, text in enumerate(part.column("text").to_pylist()):
                    ids = np.array([*tokens.encode_ordinary(text or ""), END_OF_TEXT], "<u4")
                    starts = piece_starts(len(ids), capacity)
                    rows += [(row, k, a, b - a, zlib.crc32(ids[a:b])) for k, (a, b) in enumerate(zip(starts, [*starts[1:], len(ids)]))]
                row, piece, start, length, crc = (pa.array(c, pa.int64()) for c in zip(*rows))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(row), part.column("text_key").take(row), piece.cast(pa.int32()), start, length, crc],
                    names=["doc_id", "text_key", "piece", "start", "length", "ids_crc32"])

    return docs.select(id_key(), text_key(), "text").mapInArrow(
        encode, "doc_id long, text_key long, piece int, start long, length long, ids_crc32 long")


def packed_documents(docs: DataFrame, vocabulary: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """Pack the tokens of all documents, each ended by id 0, into sequences of at most ``capacity``.

    Returns one row per piece: ``doc_id``, ``piece``, ``start`` (the document's tokens before
    it), ``length``, ``ids_crc32``, ``sequence_id`` and ``offset`` in the sequence. Only documents
    longer than a sequence are cut. A null or empty text is the end token alone. Repeated
    rows are packed each; a null ``doc_id`` stays null; other columns are ignored.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pieces = stored(tokenised_pieces(docs, vocabulary or default_vocabulary(), capacity))
    pieces = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "text_key", "piece"), F.lit(parts)))
    counts = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    histogram = {r.length: r.n for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = Plan(histogram, capacity)
    # A length can be very frequent: number it in parts, each after the parts before it.
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("length", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    own = Window.partitionBy("length", "part").orderBy("doc_id", "text_key", "piece")
    numbered = (pieces.withColumn("number", F.row_number().over(own) - 1).join(before, ["length", "part"])
                .withColumn("sequence_id", plan.sequence_of()("length", F.col("number") + F.col("before"))))
    inside = Window.partitionBy("sequence_id").orderBy("doc_id", "text_key", "piece").rowsBetween(Window.unboundedPreceding, -1)
    return numbered.select(public_id(), "piece", "start", "length", "ids_crc32", "sequence_id",
                           F.coalesce(F.sum("length").over(inside), F.lit(0)).alias("offset"))
