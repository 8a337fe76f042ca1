"""Near-duplicate documents: a Jaccard join of word shingles with adaptive prefixes.

Each document's shingles are ordered from rare to frequent. Two similar documents must
share a shingle in their first few (the *prefix*), and at least ``k`` of them if both
prefixes are ``k - 1`` longer. A document whose prefix holds frequent shingles takes a
longer prefix, where one more common match rules out more partners than it costs.

A group of near copies would give a pair for every two members. So each shingle first
proposes only its *leader*, the document where it comes earliest, to its other holders.
Documents that turn out linked count as one group from then on, and only pairs between
groups remain to be compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import BooleanType, LongType

from clickpulse.llm.components import component_roots
from clickpulse.llm.hashing import mix, shingle_hashes, text_bytes, word_hashes
from clickpulse.llm.repeats import small_batches
from clickpulse.llm.storage import NO_ID, id_key, keyed_texts, public_id, stored

SHINGLE_WORDS = 3
MIN_PERCENT = 90
#: Frequencies are estimated with this many counters, whatever the size of the corpus.
SKETCH_BITS = 20
_CHUNK = 1 << 12
MOST_MATCHES = 4
#: Texts are looked up in a table of 2**18 times 64 bits before they are joined.
KEY_SLOT_BITS = 18
#: Cost of comparing two documents, in postings read.
COMPARE_COST = 20
#: Bytes of a shingle's hash that are sent along to compare two sets.
PACKED_BYTES = 6
#: A set's outline counts its shingles in this many parts of the hash range.
OUTLINE_PARTS = 128


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct shingle hashes of a text, A-Z read as a-z."""
    return np.unique(shingle_hashes(word_hashes(text_bytes(text), lower=True), size))


def shingle_levels(texts: DataFrame, size: int) -> np.ndarray:
    """For each counter, how frequent its shingles are: quarter powers of two above the median."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = np.zeros(1 << SKETCH_BITS, np.uint32)
        for batch in batches:
            for part in small_batches(batch):
                sets = [shingle_set(t, size) for t in part.column("text").to_pylist()]
                counters += np.bincount((np.concatenate(sets) >> np.uint64(64 - SKETCH_BITS)).astype(np.int64),
                                        minlength=1 << SKETCH_BITS).astype(np.uint32)
        if counters.any():
            yield _chunks({i: c for i, c in enumerate(counters.reshape(-1, _CHUNK))})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for chunk, counts in zip(batch.column("chunk").to_pylist(), batch.column("counts").to_pylist()):
                totals[chunk] = totals.get(chunk, 0) + np.frombuffer(counts, np.uint32).astype(np.uint64)
        if totals:
            yield _chunks({k: np.minimum(v, 0xFFFFFFFF).astype(np.uint32) for k, v in totals.items()})

    schema = "chunk int, counts binary"
    rows = texts.select("text").mapInArrow(count, schema).repartition("chunk").mapInArrow(add, schema).collect()
    counters = np.zeros((1 << SKETCH_BITS) // _CHUNK * _CHUNK).reshape(-1, _CHUNK)
    for row in rows:
        counters[row.chunk] = np.frombuffer(row.counts, np.uint32)
    usual = max(1.0, float(np.median(counters)))
    return np.clip(np.round(4 * np.log2(np.maximum(counters.ravel(), 1) / usual)), 0, 255).astype(np.uint8)


def _chunks(counts: dict[int, np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.int32()), pa.array([c.tobytes() for c in counts.values()], pa.binary())],
                                      names=["chunk", "counts"])


def adaptive_prefix(shingles: np.ndarray, levels: np.ndarray, percent: int) -> tuple[np.ndarray, int]:
    """The rarest shingles to look partners up by, and how many of them partners must share."""
    level = levels[(shingles >> np.uint64(64 - SKETCH_BITS)).astype(np.int64)]
    order = np.lexsort((shingles, level))
    least_common = -(-percent * len(shingles) // 100)
    shortest = len(shingles) - least_common + 1
    holders = np.cumsum(2.0 ** (level[order[:shortest + MOST_MATCHES - 1]] / 4) - 1)
    matches = range(1, min(MOST_MATCHES, least_common) + 1)
    needed = min(matches, key=lambda k: holders[shortest + k - 2] * (1 + COMPARE_COST / k ** 2))
    return shingles[order[:shortest + needed - 1]], needed


def outline(shingles: np.ndarray) -> bytes:
    """How many of the shingles fall into each part of the hash range, one byte a part; 255 means 255 or more."""
    parts = np.bincount((shingles % np.uint64(OUTLINE_PARTS)).astype(np.int64), minlength=OUTLINE_PARTS)
    return np.minimum(parts, 255).astype(np.uint8).tobytes()


@pandas_udf(LongType())
def _most_common(left: pd.Series, right: pd.Series) -> pd.Series:
    """How many shingles two sets have in common at most, going by their outlines."""
    a, b = (np.frombuffer(b"".join(side), np.uint8).reshape(-1, OUTLINE_PARTS) for side in (left, right))
    least = np.minimum(a, b).astype(np.int64)
    return pd.Series(np.where(least == 255, 1 << 40, least).sum(axis=1))


def document_sets(texts: DataFrame, levels: np.ndarray, size: int, percent: int) -> DataFrame:
    """Per row its number of shingles, a hash of the whole set (``node``, null if empty), its prefix and its outline."""
    shared_levels = texts.sparkSession.sparkContext.broadcast(levels)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in small_batches(batch):
                nodes, sizes, needs, prefixes, outlines = [], [], [], [], []
                for text in part.column("text").to_pylist():
                    shingles = shingle_set(text, size)
                    sizes.append(len(shingles))
                    outlines.append(outline(shingles))
                    if not len(shingles):
                        nodes.append(None)
                        needs.append(0)
                        prefixes.append([])
                        continue
                    prefix, needed = adaptive_prefix(shingles, shared_levels.value, percent)
                    whole = mix(np.array([mix(shingles).sum(dtype=np.uint64) + np.uint64(len(shingles))], np.uint64))
                    nodes.append(int(whole.view(np.int64)[0]))
                    needs.append(needed)
                    prefixes.append(prefix.view(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("text_key"), pa.array(nodes, pa.int64()), pa.array(sizes, pa.int64()),
                     pa.array(needs, pa.int32()), pa.array(prefixes, pa.list_(pa.int64())), pa.array(outlines, pa.binary())],
                    names=["doc_id", "text_key", "node", "size", "needed", "prefix", "outline"])

    return texts.mapInArrow(scan, "doc_id long, text_key long, node long, size long, needed int, prefix array<long>, outline binary")


def _can_reach(percent: int, size_a: Column, place_a: Column, size_b: Column, place_b: Column) -> Column:
    """Whether sets whose rarest common shingle has these places can have enough in common."""
    return (100 + percent) * F.least(size_a - place_a, size_b - place_b) >= percent * (size_a + size_b)


def _plausible(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """The pairs that may be similar, without a look at their texts.

    Their prefixes have as many shingles in common as the less demanding document asks for,
    and their outlines leave room for enough common shingles. No similar pair is lost.
    """
    known = nodes.select("node", F.struct("size", "needed", "prefix", "outline").alias("set"))
    both = (pairs.join(known.select(F.col("node").alias("a"), F.col("set").alias("left")), "a")
            .join(known.select(F.col("node").alias("b"), F.col("set").alias("right")), "b"))
    enough = F.size(F.array_intersect("left.prefix", "right.prefix")) >= F.least("left.needed", "right.needed")
    room = (100 + percent) * _most_common("left.outline", "right.outline") >= percent * (F.col("left.size") + F.col("right.size"))
    return both.filter(enough).filter(room).select("a", "b")


def packed(shingles: np.ndarray) -> bytes:
    """The upper 48 bits of each hash. Of two sets of 500, different shingles agree in them once in 10**9 pairs."""
    return shingles.astype(">u8").view(np.uint8).reshape(-1, 8)[:, :PACKED_BYTES].tobytes()


def unpacked(raw: bytes) -> np.ndarray:
    shingles = np.zeros((len(raw) // PACKED_BYTES, 8), np.uint8)
    shingles[:, :PACKED_BYTES] = np.frombuffer(raw, np.uint8).reshape(-1, PACKED_BYTES)
    return shingles.view(">u8").ravel()


@pandas_udf(LongType())
def _common(left: pd.Series, right: pd.Series) -> pd.Series:
    return pd.Series([len(np.intersect1d(unpacked(a), unpacked(b), assume_unique=True))
                      for a, b in zip(left, right)], dtype="int64")


def _near_wanted(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """All wanted texts and few others, so that a join with ``wanted`` need not move every text.

    Keys set bits in a table of 2 MB, whatever their number; the join drops the texts that pass by chance.
    """
    slot = F.shiftrightunsigned("text_key", 64 - KEY_SLOT_BITS)
    bit = F.expr("shiftleft(1L, cast(text_key & 63 as int))")
    rows = wanted.select(slot.alias("slot"), bit.alias("bit")).groupBy("slot").agg(F.bit_or("bit").alias("bits")).toArrow()
    table = np.zeros(1 << KEY_SLOT_BITS, np.int64)
    table[rows.column("slot").to_numpy()] = rows.column("bits").to_numpy()
    shared_table = texts.sparkSession.sparkContext.broadcast(table)

    @pandas_udf(BooleanType())
    def is_near(keys: pd.Series) -> pd.Series:
        key = keys.to_numpy(np.int64).view(np.uint64)
        bits = shared_table.value[key >> np.uint64(64 - KEY_SLOT_BITS)].view(np.uint64)
        return pd.Series(bits >> (key & np.uint64(63)) & np.uint64(1) == 1)

    return texts.filter(is_near("text_key"))


def linked(pairs: DataFrame, nodes: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs of nodes (``a``, ``b``) whose whole shingle sets are similar enough."""
    pairs = stored(_plausible(pairs, nodes, percent))
    wanted = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in small_batches(batch):
                sets = [packed(shingle_set(t, size)) for t in part.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column("node"), pa.array(sets, pa.binary())], names=["node", "shingles"])

    # Stored, so that Spark knows its size and can leave the texts where they are if few are wanted.
    where = stored(nodes.join(wanted, "node").select("node", "doc_id", "text_key"))
    found = _near_wanted(texts, where).join(where, ["doc_id", "text_key"]).select("node", "text").mapInArrow(scan, "node long, shingles binary")
    sets = stored(found.dropDuplicates(["node"]))
    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("right"))
    both = pairs.join(right, "b").join(left, "a")
    total = (F.length("left") + F.length("right")) / PACKED_BYTES
    return stored(both.filter((100 + percent) * _common("left", "right") >= percent * total).select("a", "b"))


def similar_documents(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = MIN_PERCENT) -> DataFrame:
    """Group documents that are linked, directly or through others, by similar shingle sets.

    Two documents link if their sets of distinct ``shingle_words``-word shingles have
    ``percent`` of their union in common; a shorter text is one shingle. Returns per row
    ``doc_id``, ``n_shingles`` and ``component_id``, the smallest ``doc_id`` of the group. Null
    texts and texts without words have no shingles and form groups of their own. Null
    ids never name a group of documents with ids. Other columns are ignored.
    """
    texts = keyed_texts(docs)
    rows = stored(document_sets(texts, shingle_levels(texts, shingle_words), shingle_words, percent))
    nodes = rows.filter("node is not null").dropDuplicates(["node"])

    postings = nodes.select("node", "size", F.posexplode("prefix").alias("place", "shingle"))
    earliest = F.shiftleft(F.col("place").cast("long"), 40) + F.shiftrightunsigned("node", 24)
    # Stored, so that the postings shuffled to find leaders are off the disk before they are shuffled again to meet them.
    leaders = stored(postings.groupBy("shingle").agg(
        F.count("*").alias("holders"), F.min_by("node", earliest).alias("leader"), F.min_by("size", earliest).alias("leader_size"),
        F.min("place").alias("leader_place")).filter("holders > 1").drop("holders"))
    shared = stored(postings.join(leaders, "shingle"))

    column = F.col
    proposed = shared.filter(column("node") != column("leader")).filter(
        _can_reach(percent, column("size"), column("place"), column("leader_size"), column("leader_place")))
    to_leaders = linked(proposed.select(column("leader").alias("a"), column("node").alias("b")).distinct(), nodes, texts, shingle_words, percent)

    groups = component_roots(to_leaders)
    grouped = shared.join(groups, "node", "left").select(
        "shingle", "node", "size", "place", F.coalesce("root", "node").alias("root"))
    mixed = grouped.groupBy("shingle").agg(F.min("root").alias("low"), F.max("root").alias("high")).filter("low < high")
    open_postings = grouped.join(mixed.select("shingle"), "shingle")
    a, b = open_postings.alias("a"), open_postings.alias("b")
    between = (a.join(b, (column("a.shingle") == column("b.shingle")) & (column("a.node") < column("b.node"))
                      & (column("a.root") != column("b.root"))
                      & _can_reach(percent, column("a.size"), column("a.place"), column("b.size"), column("b.place")))
               .select(column("a.node").alias("a"), column("b.node").alias("b")).distinct())
    links = to_leaders.unionByName(linked(between, nodes, texts, shingle_words, percent))

    roots = component_roots(links)
    members = rows.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    # Stored, so that Spark can split the join where one group has very many members.
    names = stored(members.groupBy("root").agg(F.min(F.when(F.col("doc_id") != NO_ID, F.col("doc_id"))).alias("component_id")))
    return members.join(names, "root", "left").select(
        public_id(), F.col("size").alias("n_shingles"),
        F.coalesce("component_id", F.when(F.col("doc_id") != NO_ID, F.col("doc_id"))).alias("component_id"))


def one_of_each_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = MIN_PERCENT) -> DataFrame:
    """One document of each group of ``similar_documents``, in its own columns: the one with the smallest id.

    Documents without an id stay, as nothing tells them apart.
    """
    groups = similar_documents(docs.select("doc_id", "text"), shingle_words, percent)
    kept = groups.filter("doc_id = component_id or doc_id is null").select(id_key()).distinct()
    rows = docs.select(F.struct("*").alias("row"), id_key()).join(kept, "doc_id")
    named = rows.filter(F.col("doc_id") != NO_ID).dropDuplicates(["doc_id"])
    return named.unionByName(rows.filter(F.col("doc_id") == NO_ID)).select("row.*")
