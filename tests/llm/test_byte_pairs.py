"""Byte-level BPE ids against the tokenizers library and a plain merge loop, and the exact round trip."""

from __future__ import annotations

import base64
import hashlib
import os
import random

import numpy as np
import pytest
import regex

from clickpulse.llm.byte_pairs import LONG_RUN, LONG_TEXT, SPLIT, BytePairs, encoded_texts, safe_parts, token_report
from tests.llm.corpus import passages, table

RANKS = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def tokens():
    return BytePairs(RANKS)


@pytest.fixture(scope="module")
def ranks():
    with open(RANKS, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def plain_ids(text: str, ranks: dict[bytes, int]) -> list[int]:
    """Merge the neighbours of lowest rank in each match, the leftmost first, until none is left."""
    ids = []
    for match in regex.findall(SPLIT, text):
        parts = [bytes([b]) for b in match.encode()]
        while len(parts) > 1:
            pairs = [ranks.get(a + b, 1 << 30) for a, b in zip(parts, parts[1:])]
            at = pairs.index(min(pairs))
            if pairs[at] == 1 << 30:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        ids += [ranks[p] for p in parts]
    return ids


def test_ids_equal_a_plain_merge_loop(tokens, ranks):
    rng = random.Random(3)
    letters = "aaeeiinnrrsstthh  \n\t.,'sdé漢🙂019\x00\x1c\x85　<|endoftext|>"
    texts = ["".join(rng.choice(letters) for _ in range(rng.randint(0, 80))) for _ in range(1500)]
    for text in [*texts, "<|endoftext|>", "it's we'll 'S", " ", "x  "]:
        ids = tokens.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == plain_ids(text, ranks), repr(text)
        assert tokens.decode(ids) == text.encode()


def test_cuts_change_no_match():
    rng = random.Random(4)
    for _ in range(300):
        text = "".join(rng.choice(["a", "'s", " ", "  ", "\n", "7", "!", "é", "　", " " * LONG_RUN]) for _ in range(rng.randint(1, 60)))
        parts = list(safe_parts(text, 5))
        assert "".join(part for part, _ in parts) == text
        matches = [m for part, blank in parts for m in ([part] if blank else regex.findall(SPLIT, part))]
        assert matches == regex.findall(SPLIT, text)


def test_very_long_texts(tokens, ranks):
    words = "word l'été 漢字 " * LONG_TEXT
    short = tokens.encode("word l'été 漢字 " * 4)
    assert tokens.decode(tokens.encode(words)) == words.encode()
    assert tokens.encode(words)[:len(short) - 8] == short[:-8]
    for text in (" " * 2_000_000 + "end", "a" + "\n" * 1_500_000, "x" * 1_000_000, "漢字" * 300_000):
        assert tokens.decode(tokens.encode(text)) == text.encode()


def test_report_of_odd_rows(spark):
    rows = passages(5)
    got = token_report(table(spark, rows), RANKS).collect()
    digest = lambda text: hashlib.sha256((text or "").encode()).hexdigest()
    assert sorted(((r.doc_id, r.decoded_sha256) for r in got), key=repr) == sorted(((i, digest(t)) for i, t in rows), key=repr)
    empty = [r for r in got if r.doc_id in (900, 901)]
    assert len(empty) == 2 and all(r.n_tokens == 0 and r.ids_sha256 == digest("") for r in empty)
    ids = {r.doc_id: r.ids for r in encoded_texts(table(spark, rows), RANKS).collect()}
    assert all(r.n_tokens * 4 == len(ids[r.doc_id]) for r in got)
    assert token_report(table(spark, []), RANKS).count() == 0
