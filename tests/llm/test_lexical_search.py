"""Ranked search against scores computed for every pair of query and document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from clickpulse.llm import lexical_search
from clickpulse.llm.lexical_search import Queries, ranked_documents, sketch, term_frequencies
from tests.llm.corpus import passages, table

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(docs, queries, top):
    bags = [(i, Counter(terms(t))) for i, t in docs]
    total, documents = sum(sum(b.values()) for _, b in bags), sum(bool(b) for _, b in bags)
    frequency = Counter(t for _, b in bags for t in b)
    results = []
    for item, text in {*queries}:
        scored = []
        for doc_id, bag in bags:
            norm = 100 - 25 + 25 * sum(bag.values()) * documents // total
            score = sum(math.floor(1000 * math.log((2 * documents + 2) / (2 * frequency[t] + 1))) * (10 ** 9 * bag[t] // (1000 * bag[t] + 12 * norm))
                        for t in terms(text) if bag[t])
            if score:
                scored.append((-score, -1 if doc_id is None else doc_id, doc_id))
        results += [(item, rank, doc_id, -score) for rank, (score, _, doc_id) in enumerate(sorted(scored, key=lambda s: s[:2])[:top], 1)]
    return sorted(results, key=repr)


def searched(spark, docs, queries, top):
    items = spark.createDataFrame([(i, t, 0, 0) for i, t in queries], "item_id long, text string, query int, doc_id long")
    return sorted((tuple(r) for r in ranked_documents(table(spark, docs), items, top).collect()), key=repr)


@pytest.mark.parametrize("top, block_terms", [(3, 1 << 17), (20, 25)])
def test_equals_brute_force(spark, monkeypatch, top, block_terms):
    monkeypatch.setattr(lexical_search, "BLOCK_TERMS", block_terms)
    rng = random.Random(top)
    docs = passages(7)
    docs += [(2000 + i, docs[5][1]) for i in range(30)]  # more copies of one text than a result has places
    texts = [t for _, t in docs if t]
    queries = [(i, " ".join(rng.choice(texts)[:200].upper().split(" ")[:rng.randint(1, 25)])) for i in range(12)]
    queries += [(50, None), (51, ""), (52, "?!"), (53, "unheardof"), (54, "same row"), (54, "same row"), (None, "漢字 X x x")]
    assert searched(spark, docs, queries, top) == brute_force(docs, queries, top)


def test_empty_tables(spark):
    assert searched(spark, [], [(1, "a word")], 5) == []
    assert searched(spark, [(1, None), (2, "...")], [(1, "a word")], 5) == []
    assert searched(spark, [(1, "a word")], [], 5) == []


def test_sketches_never_bound_too_low(monkeypatch):
    monkeypatch.setattr(lexical_search, "ROOM", 1)  # many terms share a bucket
    docs = [term_frequencies(t) for _, t in passages(9) if terms(t)]
    queries = Queries.of([(i, *d) for i, d in enumerate(docs[:10])])
    queries.weights, queries.documents, queries.length = np.full(len(queries.terms), 1000), len(docs), int(sum(f.sum() for _, f in docs))
    for found, frequency in docs:
        shift, buckets, maxima = sketch(found, frequency)
        exact, bound = queries.frequencies(found, frequency), queries.frequencies(buckets, maxima, shift)
        assert (bound >= exact).all()
        assert (queries.scores(bound, int(frequency.sum())) >= queries.scores(exact, int(frequency.sum()))).all()
