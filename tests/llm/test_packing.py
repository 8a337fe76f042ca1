"""Packing: token ids, cuts, gapless sequences, and how full they are."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
from tokenizers import Tokenizer

from clickpulse.llm.packing import Plan, default_vocabulary, encoding, packed_documents
from tests.llm.corpus import passages, table


def reference_ids(texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return [[*e.ids, 0] for e in tokenizer.encode_batch(texts, add_special_tokens=False)]


def test_ids_equal_the_other_library():
    rng = random.Random(8)
    odd = [chr(c) for c in (9, 10, 13, 32, 32, 32, 39, 115, 116, 0xA0, 0x2028, 0x3000, 0xE9, 0x301, 0x6F22, 0x1F642, 48, 0x661, 0xBD, 65, 36, 0)]
    texts = ["".join(rng.choice(odd) for _ in range(rng.randint(0, 40))) for _ in range(3000)]
    texts += ["it's I'LL we've  \n\n x", "<|endoftext|> <|endoftext|>", " " * 5000, "a" * 3000, "tab\t\tend  "]
    tokens = encoding(default_vocabulary())
    for text, ids in zip(texts, reference_ids(texts)):
        assert [*tokens.encode_ordinary(text), 0] == ids, repr(text)


def test_pieces_fill_sequences_without_gaps(spark):
    rows = passages(9) + [(800, "long text " * 5000)]
    got = packed_documents(table(spark, rows)).collect()
    expected = Counter()
    for (doc, _), ids in zip(rows, reference_ids([t or "" for _, t in rows])):
        starts = [0, *range(len(ids) % 2048 or 2048, len(ids), 2048)]
        for k, (a, b) in enumerate(zip(starts, [*starts[1:], len(ids)])):
            expected[doc, k, a, b - a, zlib.crc32(np.array(ids[a:b], "<u4").tobytes())] += 1
    assert Counter(tuple(r)[:5] for r in got) == expected
    sequences = defaultdict(list)
    for r in got:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 2048
    assert packed_documents(table(spark, [])).count() == 0


def test_plan_is_nearly_full_for_many_lengths():
    rng = np.random.default_rng(3)
    lengths = np.clip(rng.lognormal(6.2, 1.0, 60_000).astype(int), 1, 2048)
    histogram = dict(Counter(lengths.tolist()))
    plan = Plan(histogram, 2048)
    assert plan.sequences <= 1.01 * lengths.sum() / 2048
    runs = sorted(plan.runs)
    filled = np.zeros(plan.sequences, int)
    for i, (length, number, sequence) in enumerate(runs):
        end = runs[i + 1][1] if i + 1 < len(runs) and runs[i + 1][0] == length else histogram[length]
        filled[sequence:sequence + end - number] += length
    assert filled.sum() == lengths.sum() and filled.max() <= 2048
