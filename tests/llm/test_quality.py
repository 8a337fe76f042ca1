"""Quality measures and licence places against plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from clickpulse.llm.license_rules import FAMILIES, PHRASES, SPDX_IDS, signatures
from clickpulse.llm.licenses import detected_licenses, license_report
from clickpulse.llm.quality import passing_documents, quality_report
from tests.llm.corpus import passages, table


def measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    seen = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(3)}
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed)


def test_measures_equal_brute_force(spark):
    rows = passages(3) + [(700, "a # b\n a # b\nc|d\na # b\n"), (701, "a b c a b c a b d " * 3)]
    report = quality_report(table(spark, rows))
    got = [(r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) for r in report.collect()]
    assert sorted(got, key=repr) == sorted(((i, *measures(t)) for i, t in rows), key=repr)


def test_common_lines_go_and_depleted_documents_too(spark):
    own = [" ".join(chr(97 + d) + chr(97 + k % 26) + chr(97 + k // 26) for k in range(60)) for d in range(20)]
    notice = " ".join(f"notice{k}" for k in range(55))
    rows = [(d, f"{notice} {d}\n{own[d]}") for d in range(20)] + [(50, notice), (51, own[0] + " copy"), (51, own[0] + " copy")]
    docs = table(spark, rows)
    kept = {r.doc_id: r for r in passing_documents(docs).collect()}
    assert passing_documents(docs).columns == docs.columns and set(kept) == {*range(20), 51}
    assert kept[3].text == own[3] and kept[51].text == own[0] + " copy"
    assert passing_documents(docs).count() == 22
    assert quality_report(docs).filter("not kept and not base_failed").select("doc_id").collect() == [(50,)]
    assert quality_report(docs.limit(0)).count() == passing_documents(docs.limit(0)).count() == 0


def test_lines_are_common_on_large_hosts_too(spark):
    own = ["\n".join(" ".join(f"{chr(97 + k)}{chr(97 + d % 26)}{chr(97 + d // 26)}{chr(97 + j)}" for j in range(20)) for k in range(4)) for d in range(600)]
    notice = "this site stores small files"
    rows = [(d, f"{text}\n{notice}" if d < 30 else text) for d, text in enumerate(own)]
    near_copies = [(1000 + i, f"{own[599]}\nedited {chr(97 + i)}") for i in range(20)]
    kept = {r.doc_id: r.text for r in passing_documents(table(spark, rows + near_copies)).collect()}
    assert kept == {**dict(enumerate(own)), **dict(near_copies)}


@pytest.mark.parametrize("footer_lines", [1, 2, 5, 10])
def test_boilerplate_of_any_length_goes(spark, footer_lines):
    own = ["\n".join(" ".join(f"{chr(97 + k)}{chr(97 + d % 26)}{chr(97 + d // 26)}{chr(97 + j)}" for j in range(20)) for k in range(4)) for d in range(300)]
    footer = "\n".join(f"footer part {chr(97 + k)} of this site" for k in range(footer_lines))
    rows = [(d, f"{text}\n{footer}" if d < 30 else text) for d, text in enumerate(own)]
    assert {r.doc_id: r.text for r in passing_documents(table(spark, rows)).collect()} == dict(enumerate(own))


def verdicts(rows):
    """Documents to keep, by the rule stated over plain lists of lines."""
    texts = {t for _, t in rows if t}
    lines = {t: [(re.sub(r"[^a-z]+", " ", x.lower()).strip(), len(x.split())) for x in t.split("\n") if x.strip()] for t in texts}
    holders = Counter(line for own in lines.values() for line in {n for n, _ in own})
    groups = {}
    for text, own in lines.items():
        frequent = [(n, w) for n, w in own if holders[n] > 10]
        is_copy = sum(w for _, w in frequent) > 0.8 * sum(w for _, w in own)
        for line, _ in frequent:
            groups.setdefault(line, set()).add(frozenset(n for n, _ in frequent) if is_copy else text)
    common = {line for line, found in groups.items() if len(found) > (10 if len(line.split()) >= 3 else 100)}
    return sorted(i for i, t in rows if not measures(t)[-1] and sum(w for n, w in lines[t] if n in common) <= 0.8 * len(t.split()))


def test_verdicts_equal_brute_force(spark):
    rng = random.Random(8)
    shared = ["".join(rng.choice("abcdefghijklm") for _ in range(9)) + f" {chr(97 + k)} shared line" * (k % 3) for k in range(12)]
    rows = []
    for doc in range(160):
        own = [" ".join("".join(rng.choice("nopqrstuvwxyz") for _ in range(6)) for _ in range(rng.randint(3, 30))) for _ in range(rng.randint(0, 4))]
        own += rng.sample(shared, rng.randint(0, 6)) + [" ".join(f"{x} {k}" for k in range(rng.randint(1, 9))) for x in rng.sample(shared[:4], 2)]
        rows.append((doc, "\n".join(rng.sample(own, len(own)))))
    copies = [(300 + k, rows[3][1] + f"\n{' '.join(rows[5][1].split()[:60])}\nedit {chr(97 + k)}") for k in range(20)]
    got = quality_report(table(spark, rows + copies)).filter("kept").select("doc_id").collect()
    assert sorted(r.doc_id for r in got) == verdicts(rows + copies)
    assert 0 < len(got) < len(rows + copies)


def base_places(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    found = [(i, label) for phrase, label in PHRASES for i in range(len(words)) if words[i:i + len(phrase.split())] == phrase.split()]
    starts = [i for i, _ in found]
    return len(words), len(found), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in found}))


def test_every_license_name_is_found_alone(spark, monkeypatch):
    named = [(label, name.replace("[sc]", "s")) for label, _, names, _ in FAMILIES for name in names.split("|")]
    named += [(label, f"SPDX-License-Identifier: {name}") for label, name, _ in SPDX_IDS]
    named += [("mit", "SPDX-License-Identifier: Apache-2.0 OR MIT"), ("epl-2.0", "SPDX-License-Identifier: EPL-2.0")]
    docs = table(spark, [(i, f"{name} anyway") for i, (_, name) in enumerate(named)])
    found = {r.doc_id: r.labels for r in license_report(docs).collect()}
    assert [name for i, (label, name) in enumerate(named) if label not in found[i].split(",")] == []
    ungated = [s._replace(gate="anyway", hint="anyway") for s in signatures()]
    monkeypatch.setattr("clickpulse.llm.licenses.signatures", lambda: ungated)
    assert {r.doc_id: r.labels for r in license_report(docs).collect()} == found


def test_license_places_equal_brute_force(spark):
    texts = ["This work is licensed under the GNU General Public License, version 3.", "Licensed under CC BY-NC 4.0.", "cc by cc by cc-by",
             "MIT License MIT license", "submit license", "É apache\nLICENSE, the Apache License, Version 2.0 - mit licensee", "K mit licenſe",
             "SPDX-License-Identifier: Apache-2.0", "gpl v2 or gpl 3.0; all rights reserved", "gnu general public license " * 50]
    rows = list(enumerate(texts)) + passages(4)
    report = {(r.doc_id, r.n_words): r for r in license_report(table(spark, rows)).collect()}
    for doc, text in rows:
        n_words, n_base, first, last, labels = base_places(text)
        r = report[doc, n_words]
        assert (r.n_base, r.first_word, r.last_word, r.base_labels) == (n_base, first, last, labels), text
        assert set(filter(None, labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1
    labels = [report[i, base_places(t)[0]].labels for i, t in enumerate(texts)]
    assert labels[0] == "gpl,gpl-3.0" and labels[1] == "cc-by,cc-by-nc-4.0" and labels[7] == "apache-2.0"
    assert labels[5] == "apache,apache-2.0" and labels[8] == "all-rights-reserved,gpl-2.0,gpl-3.0"
    assert detected_licenses(table(spark, [])).count() == 0
    assert len(signatures()) > 300
