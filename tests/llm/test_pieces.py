"""Piece ids against the SentencePiece library, and the round trip."""

from __future__ import annotations

import os
import random

import pytest
import sentencepiece

from clickpulse.llm.pieces import encoded_documents, piece_model
from tests.llm.corpus import passages, table

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")


@pytest.mark.parametrize("seed", [1, 2])
def test_ids_equal_the_library(seed):
    rng = random.Random(seed)
    letters = "aaeeiinnrrsstthhoolldu  \n\t.,éüß漢🙂0159\x00-_/A"
    texts = ["".join(rng.choice(letters) for _ in range(rng.randint(0, 60))) for _ in range(3000)]
    texts += ["The quick brown fox doesn't understand internationalisation.", " " * 77 + "x", "a  b   c    漢", "aaaaaaaaaaaaaaa bbbb", "x" * 700, " "]
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    model = piece_model(MODEL)
    for text, ids in zip(texts, model.encode(texts)):
        assert ids.tolist() == library.encode(text), repr(text)
        assert model.decode(ids) == text


def test_long_runs_without_blanks_equal_the_library():
    rng = random.Random(3)
    syllables = ["inter", "nation", "al", "the", "ing", "漢字", "かな", "é", "🙂", "0", "==", "a", "\n", "Qx"]
    texts = ["".join(rng.choice(syllables) for _ in range(n)) for n in (90, 300, 5_000, 150_000)]
    texts += ["=" * 100_000, "a" * 301, "short words before " + "b" * 400 + " and after"]
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    for text, ids in zip(texts, piece_model(MODEL).encode(texts)):
        assert ids.tolist() == library.encode(text), text[:80]


def test_documents_come_back(spark):
    rows = passages(41)
    got = encoded_documents(table(spark, rows), MODEL).collect()
    assert sorted(((r.doc_id, r.decoded) for r in got), key=repr) == sorted(rows, key=repr)
    assert encoded_documents(table(spark, []), MODEL).count() == 0
