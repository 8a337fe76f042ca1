"""Log-likelihood of whole documents under a recurrent model of the corpus.

Word counts cover the whole training corpus. The most frequent words are the network's
vocabulary; any other word is a *rare* one to the network and then costs its share of the
rare words' counts. Counts of frequent words go to all tasks in a table of bounded size,
the others are joined, so nothing that grows with the corpus passes through one machine.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpulse.llm.hashing import text_bytes, word_hashes
from clickpulse.llm.language_id import in_training
from clickpulse.llm.recurrent import Network, Trainer, log_likelihoods
from clickpulse.llm.repeats import small_batches
from clickpulse.llm.storage import stored

VOCABULARY = 1024
#: At most so many words, the most frequent, have counts that every task holds.
SHARED_COUNTS = 1 << 17
#: Training goes over all documents in this many disjoint parts, one after another.
PARTS = 4
#: Tokens that run side by side.
BLOCK_TOKENS = 2_000_000
END = np.uint64(0xE0D)


def tokens_of(text: str | None) -> np.ndarray:
    """Hashes of the words, with A-Z read as a-z, and the end token."""
    return np.append(word_hashes(text_bytes(text), lower=True), END)


def word_counts(docs: DataFrame) -> DataFrame:
    """``word`` (a hash) and ``n`` over all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in small_batches(batch, 5000):
                words, n = np.unique(np.concatenate([tokens_of(t) for t in part.column("text").to_pylist()]), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n.astype(np.int64))], names=["word", "n"])

    return docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


@dataclass
class Corpus:
    """Totals of the training corpus and its most frequent words, by hash."""

    tokens: int
    types: int
    words: np.ndarray
    counts: np.ndarray
    #: Network id of each shared word; 0 stands for all rare words.
    ids: np.ndarray
    shares: np.ndarray

    @classmethod
    def of(cls, counts: DataFrame) -> Corpus:
        tokens, types = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
        top = _most_frequent(counts).toPandas().sort_values(["n", "word"], ascending=[False, True])
        n = top["n"].to_numpy(np.int64)
        words = top["word"].to_numpy(np.int64).view(np.uint64)
        ids = np.arange(1, len(n) + 1)
        ids[VOCABULARY - 1:] = 0
        shares = np.concatenate([[tokens - n[ids > 0].sum()], n[ids > 0]]) + 0.5
        order = np.argsort(words)
        return cls(tokens, types, words[order], n[order], ids[order].astype(np.int32), shares / shares.sum())

    def look_up(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Network ids and counts; the count of a word that isn't shared is 0."""
        if not len(self.words):
            return np.zeros(len(words), np.int32), np.zeros(len(words), np.int64)
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        found = self.words[at] == words
        return np.where(found, self.ids[at], 0), np.where(found, self.counts[at], 0)

    def network_ids(self) -> Callable[[np.ndarray], np.ndarray]:
        """A function from words to network ids alone; it searches the network's vocabulary only."""
        words, ids = self.words[self.ids > 0], self.ids[self.ids > 0]

        def find(wanted: np.ndarray) -> np.ndarray:
            if not len(words):
                return np.zeros(len(wanted), np.int32)
            at = np.minimum(np.searchsorted(words, wanted), len(words) - 1)
            return np.where(words[at] == wanted, ids[at], 0)

        return find


def _most_frequent(counts: DataFrame) -> DataFrame:
    """The most frequent words, ``SHARED_COUNTS`` at most.

    Words are cut off by size class, 32 to a doubling of the count. The classes are counted
    first, so only the words that are wanted travel to the driver.
    """
    size = F.floor(32 * F.log2("n"))
    least, found = None, 0
    for row in sorted(counts.groupBy(size.alias("size")).count().collect(), reverse=True):
        found += row["count"]
        if found > SHARED_COUNTS:
            break
        least = row["size"]
    return counts.filter(size >= least) if least is not None else counts.limit(0)


def blocks(batches: Iterator[pa.RecordBatch], read) -> Iterator[tuple[list, list[np.ndarray]]]:
    """Rows and tokens of documents, in blocks of about ``BLOCK_TOKENS`` tokens."""
    rows, documents, size = [], [], 0
    for batch in batches:
        for part in small_batches(batch):
            columns = [part.column(c).to_pylist() for c in part.schema.names if c != "text"]
            for row, text in zip(zip(*columns) if columns else [()] * len(part), part.column("text").to_pylist()):
                row, words = read(row, text)
                rows.append(row)
                documents.append(words)
                size += len(words)
                if size >= BLOCK_TOKENS:
                    yield rows, documents
                    rows, documents, size = [], [], 0
    if documents:
        yield rows, documents


def training_parts(docs: DataFrame) -> list[DataFrame]:
    """All documents, dealt into disjoint parts of about equal size."""
    part_of = F.pmod(F.xxhash64("text", "doc_id"), F.lit(PARTS))
    return [docs.filter(part_of == part) for part in range(PARTS)]


def trained(docs: DataFrame, corpus: Corpus) -> Network:
    """Fit the network on all training texts, part by part.

    Every task learns from its own documents, starting from the same weights, and the
    weights are averaged by tokens; the next part goes on from there.
    """
    spark = docs.sparkSession
    network = Network.start(corpus.shares)
    shared = spark.sparkContext.broadcast(corpus)
    end = int(corpus.look_up(np.array([END]))[0][0])

    for part in training_parts(docs):
        def learn(batches: Iterator[pa.RecordBatch], start: Network = network) -> Iterator[pa.RecordBatch]:
            trainer, size, ids_of = Trainer(start), 0, shared.value.network_ids()
            for _, documents in blocks(batches, lambda row, text: (row, ids_of(tokens_of(text)))):
                trainer.learn(documents, end)
                size += sum(map(len, documents))
            if size:
                yield _weights(trainer.network.flat().astype(np.float64) * size, size)

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total, size = 0, 0
            for batch in batches:
                for values, n in zip(batch.column("weights").to_pylist(), batch.column("tokens").to_pylist()):
                    total, size = total + np.frombuffer(values), size + n
            if size:
                yield _weights(total, size)

        schema = "weights binary, tokens long"
        sums = (part.select("text").mapInArrow(learn, schema)
                .repartition(8).mapInArrow(add, schema).collect())
        if sums:
            network = network.with_flat(sum(np.frombuffer(r.weights) for r in sums) / sum(r.tokens for r in sums))
    return network


def _weights(values: np.ndarray, tokens: int) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([values.tobytes()], pa.binary()), pa.array([tokens], pa.int64())], names=["weights", "tokens"])


def scored_documents(docs: DataFrame, training: Column) -> DataFrame:
    """Log10 probability of every whole text, by a model of the rows where ``training`` is true.

    Returns per row ``doc_id``, ``n_tokens`` (words and one end), ``n_known`` (tokens that
    training holds), ``train_tokens``, ``base_score`` (independent words with half a count added)
    and ``score`` (the network's). A null text is the end token alone. Without training rows
    every token is unknown. Other columns are ignored; repeated rows are scored each.
    """
    spark = docs.sparkSession
    learnt = docs.filter(training)
    counts = stored(word_counts(learnt))
    corpus = Corpus.of(counts)
    network = trained(learnt, corpus)
    shared = spark.sparkContext.broadcast(corpus)
    end = int(corpus.look_up(np.array([END]))[0][0])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = (TaskContext.get().partitionId() if TaskContext.get() else 0) << 33

        def read(row: tuple, text: str | None) -> tuple[tuple, np.ndarray]:
            words = tokens_of(text)
            ids, n = shared.value.look_up(words)
            known, rare = n > 0, ids == 0
            logs = np.log10(n[known] + 0.5)
            missing = words[~known]
            return (*row, len(words), int(known.sum()), float(logs.sum()), float(logs[rare[known]].sum()), int(rare.sum()),
                    missing.view(np.int64)), ids

        for rows, documents in blocks(batches, read):
            logs = log_likelihoods(network, documents, end) / np.log(10)
            ids, sizes, known, sums, rare_sums, rare, missing = zip(*rows)
            numbers = np.arange(number, number + len(rows))
            number += len(rows)
            yield pa.RecordBatch.from_arrays(
                [pa.array(numbers), pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()), pa.array(known, pa.int64()), pa.array(sums),
                 pa.array(rare_sums), pa.array(rare, pa.int64()), pa.array(logs), pa.array(missing, pa.list_(pa.int64()))],
                names=["row", "doc_id", "n_tokens", "known", "log_sum", "rare_sum", "rare", "log_network", "missing"])

    rows = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        score, "row long, doc_id long, n_tokens long, known long, log_sum double, rare_sum double, rare long, log_network double, missing array<long>"))
    # Tokens outside the shared table: those the corpus knows come from the full counts, all others count half.
    found = (rows.select("row", F.explode("missing").alias("word")).join(counts, "word").groupBy("row")
             .agg(F.count("*").alias("found"), F.sum(F.log10(F.col("n") + 0.5) - F.log10(F.lit(0.5))).alias("found_sum")))
    scored = rows.drop("missing").join(found, "row", "left").na.fill(0, ["found", "found_sum"])
    rest = F.col("found_sum") + (F.col("n_tokens") - F.col("known")) * F.log10(F.lit(0.5))
    rare_tokens = float(corpus.tokens - corpus.counts[corpus.ids > 0].sum())
    rare_types = corpus.types - int((corpus.ids > 0).sum())
    return scored.select(
        "doc_id", "n_tokens", (F.col("known") + F.col("found")).alias("n_known"), F.lit(int(corpus.tokens)).cast("long").alias("train_tokens"),
        (F.col("log_sum") + rest - F.col("n_tokens") * F.log10(F.lit(corpus.tokens + 0.5 * (corpus.types + 1)))).alias("base_score"),
        (F.col("log_network") + F.col("rare_sum") + rest - F.col("rare") * F.log10(F.lit(rare_tokens + 0.5 * (rare_types + 1)))).alias("score"))


def likelihood_report(docs: DataFrame) -> DataFrame:
    """Scores of all documents by a model of four fifths of them; rows without an id take no part in training."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 1, F.lit(False))
    return scored_documents(docs, in_training(5, 1)).select("doc_id", held_out.alias("held_out"), *SCORES)


SCORES = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
