"""Groups of similar documents against a comparison of all pairs."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from clickpulse.llm import jaccard_join
from clickpulse.llm.components import component_roots
from clickpulse.llm.jaccard_join import _most_common, one_of_each_group, outline, similar_documents
from clickpulse.llm.storage import stored
from tests.llm.corpus import odd_rows, passages, table


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 3]) for i in range(max(1, len(words) - 2))} if words else set()


def brute(rows):
    sets = [shingles(t) for _, t in rows]
    parent = list(range(len(rows)))

    def find(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, x in enumerate(sets):
        for j in range(i):
            if x and sets[j] and 100 * len(x & sets[j]) >= 90 * len(x | sets[j]):
                parent[find(i)] = find(j)
    ids = {}
    for i, (doc, _) in enumerate(rows):
        if doc is not None:
            ids[find(i)] = min(doc, ids.get(find(i), doc))
    return Counter((doc, len(sets[i]), ids.get(find(i))) for i, (doc, _) in enumerate(rows))


def edited_copies(seed):
    """Families whose members differ from their origin in none to many words."""
    rng = random.Random(seed)
    rows = passages(seed, docs=15)
    doc = 2000
    for _ in range(6):
        origin = [f"w{rng.randint(0, 3000)}" for _ in range(rng.choice([4, 12, 40, 150, 300]))]
        for _ in range(25):
            copy = list(origin)
            for _ in range(rng.randint(0, max(1, len(origin) // 25))):
                copy[rng.randrange(len(copy))] = f"edit{rng.randint(0, 10 ** 6)}"
            rows.append((doc + rng.randint(0, 9), " ".join(copy)))
            doc += 10
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("seed", [11, 12])
def test_groups_equal_all_pairs(spark, seed):
    rows = edited_copies(seed)
    expected = brute(rows)
    assert len({c for _, _, c in expected}) < len(rows) - 50
    assert Counter(map(tuple, similar_documents(table(spark, rows)).collect())) == expected


def test_no_step_shuffles_the_postings_twice(spark, monkeypatch):
    # Postings take more disk than the texts, so one copy of them must be gone before the next is made.
    plans = []

    def recorded(df):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return stored(df)

    monkeypatch.setattr(jaccard_join, "stored", recorded)
    similar_documents(table(spark, edited_copies(14)[:40]))
    assert max(plan.count("posexplode(") for plan in plans) == 1


def test_one_document_of_each_group_stays(spark):
    docs = table(spark, edited_copies(13) + [(5000, "same again"), (5001, "same again")])
    groups = similar_documents(docs)
    kept = one_of_each_group(docs)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.collect() if r.doc_id is not None]
    assert sorted(ids) == sorted({r.component_id for r in groups.collect()} - {None})
    assert 5000 in ids and 5001 not in ids and {i for i, _ in odd_rows()} - {None} <= set(ids)
    assert one_of_each_group(docs.limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(100, 140)] + [(7, 9), (9, 8)], "a long, b long")
    roots = dict(map(tuple, component_roots(links).collect()))
    assert roots == {**{i: 100 for i in range(101, 141)}, 8: 7, 9: 7}


def test_outlines_never_rule_out_common_shingles():
    rng = np.random.default_rng(3)
    for size in (0, 1, 50, 3_000, 60_000):
        common, left, right = (rng.integers(0, 1 << 63, n, dtype=np.uint64) for n in (size, 40, 900))
        sets = [outline(np.unique(np.concatenate([common, own]))) for own in (left, right)]
        assert _most_common.func(*(pd.Series([s]) for s in sets))[0] >= len(np.unique(common))


def test_outlines_tell_unrelated_sets_apart():
    a, b = np.random.default_rng(4).integers(0, 1 << 63, (2, 1_000), dtype=np.uint64)
    assert _most_common.func(pd.Series([outline(a)]), pd.Series([outline(b)]))[0] < 900
