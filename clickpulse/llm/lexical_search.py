"""Ranked search for words, with hashed max-sketches that tell which documents are worth scoring.

Every document has a sketch: its terms are hashed to buckets, and a bucket keeps the highest
number of occurrences among its terms. The number of buckets grows with the document, so that
few terms share one. Sketches don't depend on queries or on the rest of the corpus.

Looking a query's terms up in a sketch gives at least their true frequencies, and the score
grows with these, so the result is an upper bound of the document's score. A search then
works from the highest bounds down:

1. Each query's documents with the highest bounds are scored exactly. The lowest of the best
   scores is a threshold: whatever is bounded below it cannot enter the result.
2. Every document whose bound reaches the threshold is scored exactly.

Only documents that are scored have their texts read again. Of equal texts, no more are
kept than a result has places, so a text with very many copies costs little.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.llm.hashing import LOWER_BYTE_VALUES, prefix_sums, substring_hashes, text_bytes
from clickpulse.llm.repeats import small_batches
from clickpulse.llm.storage import NO_ID, keyed_texts, stored

TOP = 20
#: Documents scored first, for each place in the result; more give a higher threshold.
DEPTH = 5
#: Buckets per distinct term of a document, at least; more make the bounds tighter and cost no space.
ROOM = 256
#: Distinct terms of the queries that are searched for together; one longer query stands alone.
BLOCK_TERMS = 1 << 17
#: Terms are runs of ASCII letters, digits and characters beyond ASCII.
_IN_TERM = np.array([b > 127 or chr(b).isalnum() for b in range(256)])
_NO_TERM = (np.zeros(0, np.uint64), np.zeros(0, np.int64))


def term_frequencies(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of the text's distinct terms, with A-Z read as a-z, and how often each occurs."""
    raw = text_bytes(text)
    inside = np.zeros(len(raw) + 2, np.int8)
    inside[1:-1] = _IN_TERM[raw]
    edges = np.flatnonzero(np.diff(inside))
    if not len(edges):
        return _NO_TERM
    return np.unique(substring_hashes(prefix_sums(LOWER_BYTE_VALUES[raw]), edges[::2], edges[1::2]), return_counts=True)


def sketch(terms: np.ndarray, frequency: np.ndarray) -> tuple[int, np.ndarray, np.ndarray]:
    """How far hashes are shifted to give a bucket, the filled buckets and their maxima."""
    shift = 64 - min(32, (ROOM * len(terms)).bit_length())
    buckets = terms >> np.uint64(shift)
    first = np.flatnonzero(np.diff(buckets, prepend=~buckets[:1]))
    return shift, buckets[first], np.maximum.reduceat(frequency, first)


@dataclass
class Queries:
    """Queries that are searched for together."""

    ids: list[int | None]
    terms: np.ndarray  # sorted hashes of all distinct terms
    entries: np.ndarray  # places in ``terms``, query after query
    times: np.ndarray  # how often the query holds the term of an entry
    starts: np.ndarray  # first entry of each query
    weights: np.ndarray | None = None
    documents: int = 0
    length: int = 0  # terms of all documents, with repeats

    @classmethod
    def of(cls, queries: list[tuple[int | None, np.ndarray, np.ndarray]]) -> Queries:
        ids, terms, times = zip(*queries)
        distinct, entries = np.unique(np.concatenate(terms), return_inverse=True)
        return cls(list(ids), distinct, entries, np.concatenate(times), np.cumsum([0, *map(len, terms)])[:-1])

    def frequencies(self, keys: np.ndarray, values: np.ndarray, shift: int = 0) -> np.ndarray:
        """For each term, the value whose key equals the shifted hash, or 0; keys are sorted and distinct."""
        shifted = self.terms >> np.uint64(shift)
        low, high = np.searchsorted(shifted, keys), np.searchsorted(shifted, keys, "right")
        count = high - low
        found = np.zeros(len(shifted), np.int64)
        found[np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())] = np.repeat(values, count)
        return found

    def scores(self, frequency: np.ndarray, n_terms: int) -> np.ndarray:
        """Score of every query in a document of ``n_terms`` terms, given each term's frequency in it."""
        held = np.flatnonzero(frequency)
        f = frequency[held]
        norm = 75 + 25 * n_terms * self.documents // self.length
        value = np.zeros(len(frequency), np.int64)
        value[held] = self.weights[held] * (1_000_000_000 * f // (1000 * f + 12 * norm))
        return np.add.reduceat(value[self.entries] * self.times, self.starts)


def query_blocks(queries: DataFrame) -> Iterator[Queries]:
    """Read the distinct rows (``item_id``, ``text``) that hold a term, in blocks of bounded size."""
    block, size = [], 0
    rows = queries.select(F.col("item_id").cast("long").alias("item_id"), "text").distinct().orderBy("item_id", "text")
    for row in rows.toLocalIterator():
        terms, times = term_frequencies(row["text"])
        if block and size + len(terms) > BLOCK_TERMS:
            yield Queries.of(block)
            block, size = [], 0
        if len(terms):
            block.append((row["item_id"], terms, times))
            size += len(terms)
    if block:
        yield Queries.of(block)


def sketched_documents(docs: DataFrame, top: int = TOP) -> DataFrame:
    """Sketches of all documents that hold a term, for any number of later searches.

    Of equal texts only the ``top`` lowest ids are kept: more could never enter a result.
    """

    def sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in small_batches(batch):
                rows = []
                for row, text in enumerate(part.column("text").to_pylist()):
                    terms, frequency = term_frequencies(text)
                    if len(terms):
                        shift, buckets, maxima = sketch(terms, frequency)
                        rows.append((row, int(frequency.sum()), shift, buckets.astype("<u4").tobytes(), maxima.astype("<u4").tobytes()))
                if rows:
                    row, n_terms, shift, buckets, maxima = zip(*rows)
                    row = pa.array(row)
                    yield pa.RecordBatch.from_arrays(
                        [part.column("doc_id").take(row), part.column("text_key").take(row), pa.array(n_terms, pa.int64()),
                         pa.array(shift, pa.int32()), pa.array(buckets, pa.binary()), pa.array(maxima, pa.binary())],
                        names=["doc_id", "text_key", "n_terms", "shift", "buckets", "maxima"])

    every = keyed_texts(docs).mapInArrow(sketches, "doc_id long, text_key long, n_terms long, shift int, buckets binary, maxima binary")
    copies = Window.partitionBy("text_key", F.xxhash64("buckets", "maxima")).orderBy("doc_id")
    return stored(every.withColumn("copy", F.row_number().over(copies)).filter(F.col("copy") <= top).drop("copy"))


def _weigh(docs: DataFrame, queries: Queries) -> None:
    """Count all documents, their terms, and for each query term the documents that hold it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, documents, length = np.zeros(len(queries.terms), np.int64), 0, 0
        for batch in batches:
            for part in small_batches(batch):
                for text in part.column("text").to_pylist():
                    terms, frequency = term_frequencies(text)
                    documents, length = documents + (len(terms) > 0), length + int(frequency.sum())
                    held += queries.frequencies(terms, frequency) > 0
        found = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array([-2, -1, *found], pa.int64()), pa.array([documents, length, *held[found]], pa.int64())],
                                         names=["term", "n"])

    totals = {r.term: r.n for r in docs.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect()}
    queries.documents, queries.length = totals.get(-2, 0), totals.get(-1, 0)
    queries.weights = np.array([math.floor(1000 * math.log((2 * queries.documents + 2) / (2 * totals[k] + 1))) if k in totals else 0
                                for k in range(len(queries.terms))], np.int64)


def _bounds(part: pa.RecordBatch, queries: Queries) -> np.ndarray:
    """Upper bound of every document's score for every query."""
    columns = (part.column(c).to_pylist() for c in ("n_terms", "shift", "buckets", "maxima"))
    return np.stack([queries.scores(queries.frequencies(np.frombuffer(buckets, "<u4").astype(np.uint64), np.frombuffer(maxima, "<u4"), shift), n)
                     for n, shift, buckets, maxima in zip(*columns)])


_CANDIDATE = "query int, doc_id long, text_key long"


def _candidates(query: np.ndarray, doc_id: np.ndarray, text_key: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(query, pa.int32()), pa.array(doc_id), pa.array(text_key)], names=["query", "doc_id", "text_key"])


def _highest_bounds(sketches: DataFrame, queries: Queries, depth: int) -> DataFrame:
    """The ``depth`` documents with the highest bounds, for each query."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [np.zeros((0, len(queries.ids)), np.int64)] * 3  # bounds, ids and keys of the best so far in this task
        for batch in batches:
            for part in small_batches(batch):
                own = [_bounds(part, queries), *(np.broadcast_to(part.column(c).to_numpy()[:, None], (len(part), len(queries.ids)))
                                                 for c in ("doc_id", "text_key"))]
                merged = [np.concatenate(pair) for pair in zip(best, own)]
                order = np.argsort(-merged[0], axis=0, kind="stable")[:depth]
                best = [np.take_along_axis(m, order, 0) for m in merged]
        place, query = np.nonzero(best[0])
        bound, doc_id, text_key = (b[place, query] for b in best)
        yield _candidates(query, doc_id, text_key).append_column("bound", pa.array(bound))

    found = sketches.mapInArrow(search, f"{_CANDIDATE}, bound long")
    ranked = Window.partitionBy("query").orderBy(F.desc("bound"), "doc_id", "text_key")
    return found.withColumn("place", F.row_number().over(ranked)).filter(F.col("place") <= depth).drop("place", "bound")


def _reaching(sketches: DataFrame, queries: Queries, threshold: np.ndarray) -> DataFrame:
    """All documents whose bound reaches the query's threshold."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in small_batches(batch):
                row, query = np.nonzero(_bounds(part, queries) >= threshold)
                yield _candidates(query, part.column("doc_id").to_numpy()[row], part.column("text_key").to_numpy()[row])

    return sketches.mapInArrow(search, _CANDIDATE)


def _best_scored(docs: DataFrame, candidates: DataFrame, queries: Queries, top: int) -> DataFrame:
    """Score candidates by their texts, and rank the ``top`` of each query."""
    # Stored, so that Spark sees how small they are and can spare the texts a shuffle.
    wanted = stored(candidates.groupBy("doc_id", "text_key").agg(F.collect_set("query").alias("queries")))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in small_batches(batch):
                rows = []
                for doc_id, text, chosen in zip(*(part.column(c).to_pylist() for c in ("doc_id", "text", "queries"))):
                    terms, frequency = term_frequencies(text)
                    scores = queries.scores(queries.frequencies(terms, frequency), int(frequency.sum()))
                    rows += [(q, queries.ids[q], doc_id, int(scores[q])) for q in chosen if scores[q]]
                if rows:
                    query, item_id, doc_id, scored = zip(*rows)
                    yield pa.RecordBatch.from_arrays([pa.array(query, pa.int32()), *(pa.array(c, pa.int64()) for c in (item_id, doc_id, scored))],
                                                     names=["query", "item_id", "doc_id", "score"])

    scored = (keyed_texts(docs).join(wanted, ["doc_id", "text_key"]).select("doc_id", "text", "queries")
              .mapInArrow(score, "query int, item_id long, doc_id long, score long"))
    ranked = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    return scored.withColumn("rank", F.row_number().over(ranked)).filter(F.col("rank") <= top)


def ranked_documents(docs: DataFrame, queries: DataFrame, top: int = TOP, sketches: DataFrame | None = None) -> DataFrame:
    """The ``top`` best documents for each query, by whole texts.

    ``docs`` has ``doc_id`` and ``text``, ``queries`` has ``item_id`` and ``text``. Returns ``item_id``, ``rank``
    (from 1), ``doc_id`` and ``score``; equal scores go by rising ``doc_id``. Rare terms weigh more, repeated
    ones ever less, and long documents score lower. ``sketches`` may hold the result of an earlier
    :func:`sketched_documents` of the same documents.

    A document or query without text or terms is in no result, and a query that no document matches has none.
    Repeated documents take a place each; a null ``doc_id`` stays null and comes first among equals. Equal
    queries count once; queries that only share an id are ranked apart. Other columns are ignored.
    """
    sketches = sketched_documents(docs, top) if sketches is None else sketches
    results = docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for block in query_blocks(queries):
        _weigh(docs, block)
        if not block.documents:
            break
        first = _best_scored(docs, _highest_bounds(sketches, block, DEPTH * top), block, top)
        reached = first.groupBy("query").agg(F.count("*").alias("n"), F.min("score").alias("score")).collect()
        threshold = np.ones(len(block.ids), np.int64)
        for row in reached:
            if row.n == top:
                threshold[row.query] = row.score
        best = stored(_best_scored(docs, _reaching(sketches, block, threshold), block, top))
        doc_id = F.when(F.col("doc_id") != NO_ID, F.col("doc_id")).alias("doc_id")
        results = results.unionByName(best.select("item_id", F.col("rank").cast("int").alias("rank"), doc_id, "score"))
    return results
