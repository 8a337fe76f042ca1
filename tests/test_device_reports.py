"""Sessions, funnels, retention and lost rows against plain loops over random events made up for the tests."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from clickpulse.operators.journeys import device_retention, purchase_funnel
from clickpulse.operators.sessions import device_sessions
from clickpulse.plans import app_reports
from tests.conftest import rows_of

SCHEMA = "seq long, device string, device_type string, event string, time long, product struct<category:string,name:string>"
DAY = 86_400_000


def random_events(seed, count=400, step=7):
    """Few devices, products and times, so that ties, repeats and nulls are common."""
    rng = random.Random(seed)
    rows = []
    for seq in range(count):
        product = rng.choice([None, (None, "p"), ("a", "p"), ("a", "q"), ("b", None)])
        rows.append((seq, rng.choice(["d1", "d1", "d2", "D2", "d3", None]), rng.choice(["phone", "PHONE", None]),
                     rng.choice(["startup", "Startup", "view", "add_cart", "purchase", None]),
                     rng.choice([None, 0, -5, rng.randint(1, 60) * step, rng.randint(1, 60) * step, rng.randint(1, 60) * step]), product))
    return rows + rows[:20]


@pytest.mark.parametrize("seed, gap", [(1, 7), (2, 20), (3, 50)])
def test_sessions_equal_a_loop(spark, seed, gap):
    events = random_events(seed, count=90)
    times = defaultdict(list)
    for _, device, _, event, time, _ in events:
        if device is not None and time is not None and time > 0:
            times[device].append((time, event == "purchase"))
    expected = []
    for device, own in times.items():
        sessions = []
        for time, bought in sorted(own):
            if not sessions or time - sessions[-1][1] > gap:
                sessions.append([time, time, 0, 0])
            sessions[-1][1:] = [time, sessions[-1][2] + 1, sessions[-1][3] + bought]
        expected += [(device, k, *s) for k, s in enumerate(sessions, 1)]
    assert rows_of(device_sessions(spark.createDataFrame(events, SCHEMA), gap)) == sorted(expected, key=repr)


@pytest.mark.parametrize("seed", [4, 5])
def test_funnel_equals_every_combination(spark, seed):
    events = random_events(seed, count=150)
    steps = defaultdict(lambda: defaultdict(set))
    for _, device, _, event, time, product in events:
        if device is not None and product and product[1] is not None and time is not None and time > 0:
            steps[product, device][event].add(time)
    expected = defaultdict(lambda: [0, 0, 0])
    for (product, _), own in steps.items():
        carts = {c for c in own["add_cart"] if any(c > v for v in own["view"])}
        if own["view"]:
            reached = [True, bool(carts), any(p > c for p in own["purchase"] for c in carts)]
            expected[product] = [a + b for a, b in zip(expected[product], reached)]
    assert rows_of(purchase_funnel(spark.createDataFrame(events, SCHEMA))) == sorted(((*p, *n) for p, n in expected.items()), key=repr)


def test_retention_equals_a_loop(spark):
    events = random_events(6, step=DAY // 5)
    days = defaultdict(set)
    for _, device, device_type, event, time, _ in events:
        if event == "startup" and None not in (device, device_type, time) and time > 0:
            days[device_type, device].add(time // DAY)
    new, active = defaultdict(int), defaultdict(int)
    for (device_type, _), own in days.items():
        new[device_type, min(own)] += 1
        for day in own:
            active[device_type, min(own), day - min(own)] += 1
    expected = [(t, f"197001{first + 1:02}", after, new[t, first], n) for (t, first, after), n in active.items()]
    assert rows_of(device_retention(spark.createDataFrame(events, SCHEMA))) == sorted(expected, key=repr)


def test_batches_of_one_row_lose_what_a_row_at_a_time_loses(spark, sf0001):
    by_row = {r[:5]: r[5:] for r in rows_of(app_reports.late_rows_by_window(spark, sf0001))}
    lost, totals = defaultdict(int), {}
    for _, *key, count, total in rows_of(app_reports.late_rows_by_batch(spark, sf0001, batch_rows=1)):
        lost[tuple(key)] += count
        totals[tuple(key)] = total
    assert {key: (n, totals[key]) for key, n in lost.items()} == by_row
