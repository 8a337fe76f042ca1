"""Repeated strings and passages against brute force over every window."""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict

import pytest

from clickpulse.llm.byte_repeats import byte_repeat_report, without_repeated_bytes
from clickpulse.llm.passage_dedup import SuffixAutomaton, passage_report, without_known_passages
from tests.llm.corpus import passages, table


def brute_bytes(rows, window):
    texts = [(t or "").encode() for _, t in rows]
    seen = Counter(t[i:i + window] for t in texts for i in range(len(t) - window + 1))
    for (doc, _), t in zip(rows, texts):
        gone = [False] * len(t)
        for i in range(len(t) - window + 1):
            if seen[t[i:i + window]] > 1:
                gone[i:i + window] = [True] * window
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        kept = bytes(b for b, g in zip(t, gone) if not g)
        yield doc, len(t), sum(gone), spans, hashlib.sha256(kept).hexdigest()


def brute_words(rows, window):
    low = -1 << 63
    words = [(low if d is None else d, (t or "").encode().split()) for d, t in rows]
    first = defaultdict(lambda: 1 << 63)
    for d, w in words:
        for i in range(len(w) - window + 1):
            first[tuple(w[i:i + window])] = min(d, first[tuple(w[i:i + window])])
    for (doc, _), (d, w) in zip(rows, words):
        gone = [False] * len(w)
        for i in range(len(w) - window + 1):
            if first[tuple(w[i:i + window])] < d:
                gone[i:i + window] = [True] * window
        kept = b" ".join(x for x, g in zip(w, gone) if not g)
        yield doc, len(w), sum(gone), hashlib.sha256(kept).hexdigest()


@pytest.mark.parametrize("seed", [1, 2])
def test_reports_equal_brute_force(spark, seed):
    rows = passages(seed)
    docs = table(spark, rows)
    expected = sorted(brute_bytes(rows, 200), key=repr)
    assert sum(r[2] for r in expected) > 5000
    assert sorted(map(tuple, byte_repeat_report(docs).collect()), key=repr) == expected
    expected = sorted(brute_words(rows, 50), key=repr)
    assert sum(r[2] for r in expected) > 300
    assert sorted(map(tuple, passage_report(docs).collect()), key=repr) == expected


def test_empty_table(spark):
    docs = table(spark, [])
    assert without_repeated_bytes(docs).count() == 0
    assert without_known_passages(docs).count() == 0


def test_automaton_knows_exactly_the_substrings():
    automaton = SuffixAutomaton()
    for text in ("abcbc", "bcbcb", "aab"):
        automaton.add(list(text))
    known = {t[i:j] for t in ("abcbc", "bcbcb", "aab") for i in range(5) for j in range(i + 1, 6)}
    for text in ("cbcbcaab", "aabcbcb", "zab"):
        longest = [max((n for n in range(1, end + 2) if text[end + 1 - n:end + 1] in known), default=0)
                   for end in range(len(text))]
        assert automaton.matching_statistics(list(text)) == longest
