"""Operators against direct row-by-row statements of their rules, on generated rows."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from clickpulse.operators.first_seen import mark_first_seen

KEYS = st.sampled_from(["t0", "t1", None])
DEVICES = st.sampled_from(["d1", "d2", "d3", None])


@settings(max_examples=6, deadline=None)
@given(st.lists(st.tuples(KEYS, DEVICES, st.sampled_from([0, 1, None])), min_size=1, max_size=40))
def test_first_seen_flags(spark, rows):
    df = spark.createDataFrame([(i, t, d, n) for i, (t, d, n) in enumerate(rows, start=1)],
                               "seq long, device_type string, device string, nu int")
    got = {r["seq"]: r["nu"] for r in mark_first_seen(df).collect()}
    seen = set()
    for seq, (t, d, n) in enumerate(rows, start=1):
        first = t is not None and d is not None and (t, d) not in seen
        if first:
            seen.add((t, d))
        assert got[seq] == (1 if first else (n or 0)), seq


READINGS = st.lists(
    st.tuples(st.sampled_from([1, 2, 7]), st.one_of(st.none(), st.sampled_from([99, 100, 150, -1, 5]))),
    min_size=1, max_size=40,
)


EVENTS = st.lists(
    st.tuples(st.sampled_from(["view", "click", "startup", None]), st.sampled_from(["p1", "p2", None]),
              st.one_of(st.none(), st.integers(min_value=-400_000, max_value=900_000))),
    min_size=1, max_size=40,
)


TEXT = st.one_of(st.none(), st.sampled_from(["a", "", "é雨", "x y"]), st.integers(min_value=0, max_value=9))
NUMBER = st.one_of(st.none(), st.integers(min_value=0, max_value=5), st.sampled_from(["1", "0", "x", "", "1.5", "07"]),
                   st.just(1.5))
PAYLOAD = st.fixed_dictionaries(
    {},
    optional={
        "device": TEXT, "deviceType": TEXT, "os": TEXT, "event": TEXT, "ip": TEXT,
        "nu": NUMBER, "nu2": NUMBER, "time": NUMBER,
        "product": st.one_of(st.none(), st.fixed_dictionaries({}, optional={"category": TEXT, "name": TEXT}),
                             st.just("p")),
        "extra": st.just([1, 2]),
    },
)
SHAPE = st.sampled_from(["plain", "blanks", "truncated", "list", "null"])


def _expected(payload, shape):
    """The parse rule stated directly: which payloads parse, and their typed fields."""
    import json

    if shape in ("truncated", "list", "null"):
        return None

    def number(v):
        if v is None:
            return 0, True
        if isinstance(v, bool) or isinstance(v, float):
            return None, False
        if isinstance(v, int):
            return v, True
        if isinstance(v, str) and v.isdigit() and v.isascii():
            return int(v), True
        return None, False

    def text(v):
        return None if v is None else (v if isinstance(v, str) else json.dumps(v))

    values = {}
    for k in ("nu", "nu2", "time"):
        v, ok = number(payload.get(k))
        if not ok:
            return None
        values[k] = v
    product = payload.get("product")
    if product is not None and not isinstance(product, dict):
        return None
    product = product or {}
    return (text(payload.get("device")), text(payload.get("deviceType")), text(payload.get("os")),
            text(payload.get("event")), text(payload.get("ip")), values["nu"], values["nu2"], values["time"],
            text(product.get("category")), text(product.get("name")))


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(PAYLOAD, SHAPE), min_size=1, max_size=30))
def test_event_parsing_follows_the_rule(spark, items):
    import json

    from clickpulse.operators.parsing import parse_events

    values = []
    for payload, shape in items:
        text = json.dumps(payload, ensure_ascii=False)
        if shape == "blanks":
            text = f"  {text}\n"
        elif shape == "truncated":
            text = text[:-1]
        elif shape == "list":
            text = json.dumps([payload])
        elif shape == "null":
            text = "null"
        values.append(text)
    df = spark.createDataFrame([("t", 0, i, v) for i, v in enumerate(values)],
                               "topic string, partition int, offset bigint, value string")
    got = {r["offset"]: (r["device"], r["device_type"], r["os"], r["event"], r["ip"], r["nu"], r["nu2"], r["time"],
                         r["category"], r["product"]) for r in parse_events(df).collect()}
    expected = {i: _expected(p, s) for i, (p, s) in enumerate(items)}
    assert got == {i: e for i, e in expected.items() if e is not None}


BODY = st.one_of(
    st.none(),
    st.sampled_from(['{"province":"P","city":"C"}', '{"province":null}', '{"city":""}', '<html>', 'null', '[]',
                     '{"province":"P"', '{"province":5,"city":"C"}', ' {"province":"Q","city":"R"} ']),
)
STATUS = st.sampled_from([200, 200, 429, 500, None])


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(STATUS, BODY), min_size=1, max_size=20))
def test_lookup_outcomes(spark, responses):
    import json

    from clickpulse.operators.geo import resolve_lookups

    df = spark.createDataFrame([(f"ip{i}", s, b) for i, (s, b) in enumerate(responses)],
                               "ip string, status int, body string")
    got = {r["ip"]: (r["matched"], r["province"], r["city"]) for r in resolve_lookups(df).collect()}
    for i, (status, body) in enumerate(responses):
        if status is None:
            expected = (False, None, None)
        else:
            try:
                parsed = json.loads(body) if body is not None else None
            except ValueError:
                parsed = None
            if status == 200 and isinstance(parsed, dict):
                def text(v):
                    return None if v is None else (v if isinstance(v, str) else json.dumps(v))
                expected = (True, text(parsed.get("province")), text(parsed.get("city")))
            else:
                expected = (True, "", "")
        assert got[f"ip{i}"] == expected, (status, body)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["x", "y", "z"]), st.integers(min_value=0, max_value=5)), min_size=1,
                max_size=30))
def test_latest_by_id(spark, rows):
    from clickpulse.operators.dedup import latest_by_id

    df = spark.createDataFrame([(k, f"{k}-{v}", v) for k, v in rows], "id string, value string, version int")
    got = {r["id"]: (r["value"], r["version"]) for r in latest_by_id(df, "id", "version").collect()}
    best = {}
    for k, v in rows:
        if k not in best or v > best[k]:
            best[k] = v
    assert got == {k: (f"{k}-{v}", v) for k, v in best.items()}


FIELD = st.sampled_from(["20250601000017", "+12", "-7", "12a", "", " 5 ", "\t3000\t", "3000.5", "-2.", ".5", "n/a",
                         "a.example", "A.EXAMPLE", " b ", "1e3"])


@settings(max_examples=8, deadline=None)
@given(st.lists(st.lists(FIELD, min_size=0, max_size=5), min_size=1, max_size=30),
       st.lists(st.booleans(), min_size=30, max_size=30))
def test_traffic_parsing_follows_the_rule(spark, field_lists, trailing):
    import re

    from clickpulse.operators.parsing import parse_traffic

    lines = [",".join(fields) + ("," if trail else "") for fields, trail in zip(field_lists, trailing)]
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "seq long, line string")
    got = {r["seq"]: (r["time"], r["domain"], r["traffic"]) for r in parse_traffic(df).collect()}

    def java_split(s):
        if s == "":
            return [""]
        parts = s.split(",")
        while parts and parts[-1] == "":
            parts.pop()
        return parts

    def trim(s):
        return re.sub(r"^[\x00-\x20]+|[\x00-\x20]+$", "", s)

    expected = {}
    for i, line in enumerate(lines):
        f = [trim(x) for x in java_split(line)]
        if (len(f) >= 3 and re.fullmatch(r"[+-]?[0-9]+", f[0])
                and re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", f[2])):
            expected[i] = (int(f[0]), f[1], float(f[2]))
    assert got == expected
