"""Fingerprints: likeness against a plain edit distance, edits against a sorted list."""

from __future__ import annotations

import hashlib
import random

from clickpulse.llm.fingerprints import _edit_distances, fingerprint, fingerprint_report, likenesses
from tests.llm.corpus import passages, table


def plain_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row = [i] + [0] * len(b) if not (old := row) else [i] + [0] * len(b)
        for j, y in enumerate(b, 1):
            row[j] = old[j - 1] if x == y else 1 + min(old[j], row[j - 1])
    return row[-1]


def test_edit_distances():
    rng = random.Random(5)
    strings = ["".join(rng.choice("abc") for _ in range(rng.randint(1, 20))) for _ in range(60)]
    left, right = strings[:30], strings[30:]
    assert _edit_distances(left, right).tolist() == [plain_distance(a, b) for a, b in zip(left, right)]


def test_likeness_follows_shared_text():
    rng = random.Random(6)
    words = ["".join(rng.choice("abcdefgh") for _ in range(6)) for _ in range(4000)]
    text, other = " ".join(words[:2000]), " ".join(words[2000:])
    near = text[:3000] + " something new " + text[3000:]
    alike, half, apart = likenesses([(fingerprint(text), fingerprint(t)) for t in (near, text[:7000] + other[:7000], other)])
    assert alike > 0.9 > half > 0.3 and apart == 0
    assert likenesses([(fingerprint(None), fingerprint(""))]).tolist() == [1]
    assert fingerprint("a" * 5000).count(":") == 2


def test_report_follows_the_order_of_ids(spark):
    rows = [r for r in passages(5) if r[0] != 907] + [(907, "same row"), (907, "same row")]
    report = fingerprint_report(table(spark, rows)).collect()
    ordered = sorted(((-1 if i is None else i, t or "") for i, t in rows), reverse=True)
    expected = []
    for (i, text), (_, following) in zip(ordered, ordered[1:] + ordered[:1]):
        third = len(text) // 3
        edited = text[:len(text) - third] + following[:third]
        expected.append((i, len(text), hashlib.sha256(edited.encode()).hexdigest(), fingerprint(text), fingerprint(edited)))
    got = [(-1 if r.doc_id is None else r.doc_id, r.n_chars, r.edited_sha256, r.fingerprint, r.edited_fingerprint) for r in report]
    assert sorted(got) == sorted(expected)
    assert all(0 <= r.near_next <= 1 and 0 <= r.near_edited <= 1 for r in report)
    assert fingerprint_report(table(spark, [])).count() == 0
    assert fingerprint_report(table(spark, [(1, "only one")])).first().near_next == 1
