"""Whitened vectors against a plain numpy version over the distinct vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest

from clickpulse.llm.whitening import whitened_vectors

# Columns that the operator uses inside, to see that the table's own don't get in the way.
SCHEMA = "vec_id long, embedding array<float>, label int, x string, copies string, weight string, _key1 long"


def table(spark, rows):
    return spark.createDataFrame([(i, v, 1, "x", "y", "z", 5) for i, v in rows], SCHEMA)


def expected(rows, count_copies=False):
    """Every value by definition, with exact integers where they are asked for."""
    kept = [(i, tuple(math.floor(256 * float(np.float32(c))) for c in v)) for i, v in rows
            if v is not None and all(c is not None and math.isfinite(c) for c in v)]
    fit = [x for _, x in kept] if count_copies else sorted({x for _, x in kept})
    n, sums = len(fit), [sum(c) for c in zip(*fit)]
    centred = np.array(fit, float) - np.array(sums, float) / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1][:4], axes[:, ::-1][:, :4]
    trace = np.trace(centred.T @ centred / n)
    result = {}
    for i, x in kept:
        white = (np.array(x, float) - np.array(sums, float) / n) @ axes / np.sqrt(values)
        for k in range(4):
            result.setdefault((i, k + 1), []).append((n, sum((n * a - s) ** 2 for a, s in zip(x, sums)), white[k], values[k] / trace))
    return result


def random_rows(seed, count=300, size=7):
    rng = np.random.default_rng(seed)
    scale = np.arange(1, size + 1) / size
    vectors = (rng.normal(size=(count, size)) * scale + rng.normal(size=size)).astype(np.float32).tolist()
    hot = vectors[0]
    rows = [(i, v) for i, v in enumerate(vectors)] + [(1000 + i, hot) for i in range(count // 2)]
    odd = [(2000, None), (2001, [None] * size), (2002, [math.nan] * size), (2003, [math.inf] + [0.0] * (size - 1)),
           (7, vectors[7]), (7, vectors[7]), (None, vectors[3]), (2004, [0.0, -0.0] * (size // 2) + [0.0] * (size % 2)), (2005, [])]
    return rows + odd


@pytest.mark.parametrize("count_copies", [False, True])
def test_equals_the_definition(spark, count_copies):
    rows = random_rows(1)
    got = whitened_vectors(table(spark, rows), count_copies=count_copies).collect()
    want = expected([r for r in rows if r[1] != []], count_copies)
    assert len(got) == sum(map(len, want.values()))
    signs = {}
    for r in got:
        n, deviation, white, explained = want[r.vec_id, r.component][0]
        sign = signs.setdefault(r.component, np.sign(white) * np.sign(r.whitened))
        assert (r.n, r.deviation) == (n, deviation)
        assert r.whitened * sign == pytest.approx(white, abs=1e-8)
        assert r.explained == pytest.approx(explained, rel=1e-9)
        assert r.identity_error < 1e-9


def test_tables_without_variance_and_lengths_apart(spark):
    assert whitened_vectors(table(spark, [])).count() == 0
    assert whitened_vectors(table(spark, [(1, None)])).count() == 0
    same = whitened_vectors(table(spark, [(1, [1.0, 2.0]), (2, [1.0, 2.0]), (3, [5.0])])).collect()
    assert sorted((r.vec_id, r.component, r.n, r.deviation, r.whitened) for r in same) == [
        (1, 1, 1, 0, None), (1, 2, 1, 0, None), (2, 1, 1, 0, None), (2, 2, 1, 0, None), (3, 1, 1, 0, None)]


def test_huge_entries_stay_exact_or_null(spark):
    got = whitened_vectors(table(spark, [(1, [2.0 ** 20, 0.0]), (2, [0.0, 1.0]), (3, [-3e38, 1.0]), (4, [3e38, 2.0])])).collect()
    assert len(got) == 8
    assert {r.vec_id for r in got if r.deviation is None} == {3, 4}
    small = whitened_vectors(table(spark, [(1, [2.0 ** 20, 0.0]), (2, [0.0, 1.0])])).collect()
    assert {r.deviation for r in small} == {(1 << 28) ** 2 + 256 ** 2}
