"""The recurrent model: gradients, probabilities, and scores against plain counts."""

from __future__ import annotations

import math
import os
import re
import zlib
from collections import Counter
from functools import reduce

import numpy as np
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.llm.likelihood import likelihood_report, training_parts
from clickpulse.llm.recurrent import Network, Trainer, log_likelihoods, windows
from tests.llm.corpus import passages, table

SHARES = np.array([0.4, 0.2, 0.1, 0.1, 0.1, 0.05, 0.03, 0.02])


def test_gradients_equal_differences():
    network = Network.start(SHARES, hidden=3)
    rng = np.random.default_rng(2)
    network = network.with_flat(network.flat() + rng.normal(0, 0.3, network.flat().size))
    network.weights = {k: w.astype(np.float64) for k, w in network.weights.items()}
    documents = [rng.integers(0, 8, n) for n in (3, 7, 5)]
    found = {}
    trainer = Trainer(network)
    trainer._update = lambda gradients, tokens: found.update(gradients)
    trainer.learn(documents, 1)
    for name, weight in network.weights.items():
        for at in list(np.ndindex(weight.shape))[::7]:
            before = weight[at]
            weight[at] = before + 1e-4
            up = log_likelihoods(network, documents, 1).sum()
            weight[at] = before - 1e-4
            down = log_likelihoods(network, documents, 1).sum()
            weight[at] = before
            assert abs((down - up) / 2e-4 - found[name][at]) < 2e-2, (name, at)


def test_probabilities_of_all_documents_add_to_one_and_need_no_window():
    network = Network.start(SHARES, hidden=4)
    network = network.with_flat(network.flat() + np.random.default_rng(3).normal(0, 0.3, network.flat().size))
    pairs = [np.array([a, b]) for a in range(8) for b in range(8)]
    assert abs(np.exp(log_likelihoods(network, pairs, 1)).sum() - 1) < 1e-4
    long = np.random.default_rng(4).integers(0, 8, 100)
    together = log_likelihoods(network, [long, *pairs, long], 1)
    assert np.allclose(together[[0, -1]], log_likelihoods(network, [long], 1)[0], rtol=1e-4)


def test_likelihoods_equal_a_plain_loop_over_each_document():
    network = Network.start(SHARES, hidden=3)
    rng = np.random.default_rng(5)
    network = network.with_flat(network.flat() + rng.normal(0, 0.5, network.flat().size))
    w = {k: v.astype(float) for k, v in network.weights.items()}

    def plain(document: np.ndarray) -> float:
        state, last, total = np.zeros(3), 1, 0.0
        for word in document:
            read, own = w["input"][:, last], w["state"] @ state
            reset, keep = (1 / (1 + np.exp(-(read[i:i + 3] + own[i:i + 3]))) for i in (0, 3))
            state = keep * state + (1 - keep) * np.tanh(read[6:] + reset * own[6:])
            k = int(np.searchsorted(network.bounds, word, "right")) - 1
            of_class = np.exp(w["class"] @ state + w["class_bias"])
            first, end = network.bounds[k], network.bounds[k + 1]
            inside = np.exp(w["word"][first:end] @ state + w["word_bias"][first:end])
            total += np.log(of_class[k] / of_class.sum()) + np.log(inside[word - first] / inside.sum())
            last = word
        return total

    # One document is far longer than all others together, and lanes end at different steps.
    documents = [rng.integers(0, 8, n) for n in (1, 5000, 1, 17, 16, 40, 33, 2, 90)]
    assert np.allclose(log_likelihoods(network, documents, 1), [plain(d) for d in documents], rtol=1e-4)


def test_training_windows_hold_every_word_once():
    rng = np.random.default_rng(6)
    documents = [rng.integers(0, 8, n) for n in (1, 300, 7, 64, 65, 2)]
    seen = {i: [] for i in range(len(documents))}
    for words, owner, before, starts in windows(documents, 1, 4, longest=64):
        for doc, word, last in zip(owner[owner >= 0], words[owner >= 0], before[owner >= 0]):
            seen[doc].append((last, word))
        assert not starts[owner < 0].any()
    for doc, words in enumerate(documents):
        assert Counter(seen[doc]) == Counter(zip([1, *words[:-1]], words))


def test_training_learns_an_order():
    documents = [np.tile([2, 3, 4, 5], 60) for _ in range(64)]
    network = Network.start(SHARES)
    before = log_likelihoods(network, documents[:1], 1)[0]
    trainer = Trainer(network)
    for _ in range(6):
        trainer.learn(documents, 1)
    assert log_likelihoods(trainer.network, documents[:1], 1)[0] > before / 4


@pytest.mark.parametrize("shared", [1 << 17, 20])
def test_counts_equal_brute_force(spark, monkeypatch, shared):
    monkeypatch.setattr("clickpulse.llm.likelihood.SHARED_COUNTS", shared)
    rows = passages(21)
    tokens = [re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) + [None] for _, t in rows]
    held = [i is not None and zlib.crc32(str(i).encode()) % 5 == 1 for i, _ in rows]
    counts = Counter(w for (i, _), t, h in zip(rows, tokens, held) if i is not None and not h for w in t)
    total, types = sum(counts.values()), len(counts)
    expected = sorted(((i, h, len(t), sum(counts[w] > 0 for w in t), total,
                        round(sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (types + 1))) for w in t), 4))
                       for (i, _), t, h in zip(rows, tokens, held)), key=repr)
    report = likelihood_report(table(spark, rows)).collect()
    got = sorted(((r.doc_id, r.held_out, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 4)) for r in report), key=repr)
    assert got == expected
    assert all(r.score < 0 for r in report)
    assert likelihood_report(table(spark, [])).count() == 0


def test_the_network_learns_from_every_document_once(spark):
    docs = table(spark, passages(22)).select("doc_id", "text")
    learnt = reduce(DataFrame.unionByName, training_parts(docs))
    assert Counter(map(tuple, learnt.collect())) == Counter(map(tuple, docs.collect()))


def test_held_out_texts_are_likelier_than_by_counts_alone(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    row = likelihood_report(docs).filter("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert row[0] > row[1]
