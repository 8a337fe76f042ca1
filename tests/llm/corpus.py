"""Small documents invented for the tests: copies, shared passages, odd texts, repeated rows."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, anchor string, words string"


def odd_rows() -> list[tuple[int | None, str | None]]:
    return [(900, None), (901, ""), (902, " \n\t "), (903, "x"), (904, "é ß 漢字 🙂"), (905, "a" * 3000),
            (906, "ab " * 900), (907, "same row"), (907, "same row"), (None, "no id here"), (908, "\u0085   nbsp")]


def passages(seed: int = 1, docs: int = 40, words: int = 260) -> list[tuple[int | None, str | None]]:
    """Documents over a small vocabulary that share passages of many lengths, plus odd rows."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choice("abcdeéßo") for _ in range(rng.randint(1, 8))) for _ in range(400)]
    pool = [[rng.choice(vocabulary) for _ in range(150)] for _ in range(4)]
    rows = []
    for doc in range(docs):
        own = [rng.choice(vocabulary) for _ in range(rng.randint(1, words))]
        for _ in range(rng.randint(0, 3)):
            shared, at = rng.choice(pool), rng.randint(0, 90)
            here = rng.randint(0, len(own))
            own[here:here] = shared[at:at + rng.randint(20, 60)]
        rows.append((doc * 3 + 1, rng.choice([" ", "  ", "\n"]).join(own)))
    rows += [(500 + i, rows[i][1]) for i in range(4)]
    return rows + odd_rows()


def table(spark, rows):
    """The documents table with two more columns whose names operators also use inside."""
    full = [(i, t, "en", "src0", len(t or ""), "x", "y") for i, t in rows]
    return spark.createDataFrame(full, SCHEMA)
