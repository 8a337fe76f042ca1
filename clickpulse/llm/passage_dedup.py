"""Removal of word passages that an earlier document already holds, by suffix automata.

Reference passages are split into shards by anchor (see ``repeats``). A task builds
the suffix automaton of each shard and streams documents' passages through it. The
matching statistics tell, after each word, how long a stretch ending there occurs in
the reference. Whatever reaches the window length is removed as one maximal span.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from clickpulse.llm.byte_repeats import as_ranges
from clickpulse.llm.hashing import text_bytes, word_bounds
from clickpulse.llm.repeats import (
    WindowKind, covered_tokens, repeated_ranges, small_batches, texts_with_ranges,
)
from clickpulse.llm.storage import id_key, keyed_texts, public_id, text_key

WINDOW_WORDS = 50
ANCHOR_WORDS = 14


class SuffixAutomaton:
    """Automaton of all substrings of the added sequences."""

    def __init__(self) -> None:
        self.next: list[dict] = [{}]
        self.link = [-1]
        self.length = [0]

    def _state(self, length: int, link: int, following: dict) -> int:
        self.length.append(length)
        self.link.append(link)
        self.next.append(following)
        return len(self.length) - 1

    def _split(self, state: int, token, target: int) -> int:
        """A copy of ``target`` for the shorter strings that ``state`` and ``token`` reach."""
        copy = self._state(self.length[state] + 1, self.link[target], dict(self.next[target]))
        self.link[target] = copy
        while state >= 0 and self.next[state].get(token) == target:
            self.next[state][token] = copy
            state = self.link[state]
        return copy

    def add(self, sequence: list) -> None:
        last = 0
        for token in sequence:
            target = self.next[last].get(token)
            if target is not None:
                fits = self.length[target] == self.length[last] + 1
                last = target if fits else self._split(last, token, target)
                continue
            fresh = self._state(self.length[last] + 1, 0, {})
            state = last
            while state >= 0 and token not in self.next[state]:
                self.next[state][token] = fresh
                state = self.link[state]
            if state >= 0:
                target = self.next[state][token]
                fits = self.length[target] == self.length[state] + 1
                self.link[fresh] = target if fits else self._split(state, token, target)
            last = fresh

    def matching_statistics(self, sequence: list) -> list[int]:
        """For each token, the length of the longest known substring that ends with it."""
        state = size = 0
        sizes = []
        for token in sequence:
            while state and token not in self.next[state]:
                state = self.link[state]
                size = self.length[state]
            state = self.next[state].get(token, 0)
            size = size + 1 if state else 0
            sizes.append(size)
        return sizes


def automaton_judge(window: int):
    """Judge that matches each passage against the passages of documents with a smaller id."""

    def judge(group: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        owner: list[int] = []
        offset: list[int] = []
        anchor = doc = automaton = None
        waiting: list[list[int]] = []
        columns = (group.column(c).to_pylist() for c in ("anchor", "first_doc", "tokens"))
        for row, (this_anchor, this_doc, tokens) in enumerate(zip(*columns)):
            if this_anchor != anchor:
                anchor, doc, automaton, waiting = this_anchor, this_doc, SuffixAutomaton(), []
            if this_doc != doc:
                for passage in waiting:
                    automaton.add(passage)
                doc, waiting = this_doc, []
            passage = np.frombuffer(tokens, np.uint64).tolist()
            for end, size in enumerate(automaton.matching_statistics(passage)):
                if size >= window:
                    owner.append(row)
                    offset.append(end - window + 1)
            waiting.append(passage)
        return as_ranges(np.array(owner, np.int64), np.array(offset, np.int64))

    return judge


def without_known_passages(docs: DataFrame, window: int = WINDOW_WORDS, anchor: int = ANCHOR_WORDS) -> DataFrame:
    """Remove each word covered by ``window`` consecutive words that a document with a smaller id also has.

    Returns one row per input row: ``doc_id``, ``n_words``, ``n_removed`` and ``kept``, the
    remaining words joined by single spaces. Words are separated by ASCII white space.
    Other columns are ignored. A null text has no words. Rows that share an id never
    remove each other's words; a null id sorts before all others.
    """
    kind = WindowKind("word", window, anchor)
    texts = keyed_texts(docs)
    judged = texts_with_ranges(texts, repeated_ranges(texts, kind, automaton_judge(window), keep_first=True))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in small_batches(batch):
                words, removed, kept = [], [], []
                for text, ranges in zip(part.column("text").to_pylist(), part.column("ranges").to_pylist()):
                    own = (text or "").encode("utf-8", "surrogatepass").split()
                    gone = covered_tokens(ranges, len(own), window)
                    words.append(len(own))
                    removed.append(int(gone.sum()))
                    kept.append(b" ".join([w for w, g in zip(own, gone.tolist()) if not g] if removed[-1] else own).decode())
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(words, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept)],
                    names=["doc_id", "n_words", "n_removed", "kept"])

    return (judged.select("doc_id", "text", "ranges")
            .mapInArrow(cut, "doc_id long, n_words long, n_removed long, kept string").withColumn("doc_id", public_id()))


def without_words(text: str, ranges: list[dict], window: int) -> str:
    """Cut the covered words out of a text, each with the white space after it."""
    raw = text_bytes(text)
    starts, _ = word_bounds(raw)
    gone = covered_tokens(ranges, len(starts), window)
    change = np.zeros(len(raw) + 1, np.int8)
    np.add.at(change, starts[gone], 1)
    np.add.at(change, np.append(starts[1:], len(raw))[gone], -1)
    return raw[np.cumsum(change[:-1]) == 0].tobytes().decode()


def deduplicated_documents(docs: DataFrame, window: int = WINDOW_WORDS, anchor: int = ANCHOR_WORDS) -> DataFrame:
    """All documents, in their own columns, without the passages that ``without_known_passages`` removes.

    What remains of a text keeps its white space and line ends.
    """
    @pandas_udf(StringType())
    def shortened(texts: pd.Series, ranges: pd.Series) -> pd.Series:
        return pd.Series([t if r is None or t is None else without_words(t, r, window) for t, r in zip(texts, ranges)], dtype=object)

    texts = keyed_texts(docs)
    found = repeated_ranges(texts, WindowKind("word", window, anchor), automaton_judge(window), keep_first=True)
    per_text = found.groupBy("doc_id", "text_key").agg(F.collect_list(F.struct("low", "high")).alias("ranges"))
    rows = docs.select(F.struct("*").alias("row"), id_key(), text_key()).join(per_text, ["doc_id", "text_key"], "left")
    return rows.select(F.col("row").withField("text", shortened("row.text", "ranges")).alias("row")).select("row.*")


def passage_report(docs: DataFrame) -> DataFrame:
    """Sizes and a digest of what ``without_known_passages`` leaves of each document."""
    return without_known_passages(docs).select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
