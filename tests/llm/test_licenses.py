"""Licence detection against known texts and a plain search with the same rules."""

from __future__ import annotations

import re

import pytest
import regex

from clickpulse.llm.license_rules import signatures
from clickpulse.llm.licenses import detected_licenses, license_report

KNOWN = [
    ("Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software", "mit"),
    ("Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software", "boost"),
    ("Redistribution and use in source and binary forms, with or without\nmodification, are permitted", "bsd"),
    ("MIT licensed", "mit"), ("This code is licensed under MIT.", "mit"),
    ("https://creativecommons.org/licenses/by-sa/4.0/", "cc-by-sa-4.0"), ("https://creativecommons.org/licenses/by/3.0/", "cc-by-3.0"),
    ("MIT/Apache-2.0", "apache-2.0,mit"), ("Apache-2.0 OR MIT", "apache-2.0,mit"),
    ("The Apache helicopter landed", ""), ("Der Server läuft mit Apache 2.4", ""), ("Sie kam mit dem Zug.", ""),
    ("http://www.apache.org/licenses/LICENSE-2.0", "apache-2.0"), ("see <https://www.gnu.org/licenses/>", ""),
    ("the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or\n"
     "(at your option) any later version", "gpl,gpl-3.0-or-later"),
    ("You may not use this file except in compliance with the License.", "apache-2.0"),
    ("Unauthorized copying of this file, via any medium, is strictly prohibited", "proprietary"),
]


def test_known_texts(spark):
    rows = [(i, text) for i, (text, _) in enumerate(KNOWN)]
    found = {r.doc_id: r.labels for r in license_report(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [(text, found[i]) for i, (text, _) in enumerate(KNOWN)] == KNOWN


def resolved(places: list[tuple]) -> list[tuple]:
    """Widest first from the left; a place gives way to one that holds it or, where they only overlap, to the stronger."""
    kept: list[tuple] = []
    for first, last, priority, label in sorted(places, key=lambda p: (p[0], -p[1], p[2])):
        if not kept or first > kept[-1][1]:
            kept.append((first, last, priority, label))
        elif last > kept[-1][1] and priority < kept[-1][2]:
            kept[-1] = (first, last, priority, label)
    return kept


@pytest.mark.parametrize("joint", [" ", "\n\n", " and the "])
def test_places_equal_a_search_with_every_rule(spark, joint):
    """Gates and hints leave nothing out."""
    names = ["GNU GPL v2", "Apache License 2.0", "BSD 3-Clause", "CC BY-NC 4.0", "SPDX-License-Identifier: MIT", "all rights reserved", "Wörter"]
    texts = [t for t, _ in KNOWN] + [joint.join(KNOWN[(i * k) % len(KNOWN)][0] + joint + names[(i + k) % len(names)] for k in range(5)) for i in range(20)]
    rows = spark.createDataFrame([*enumerate(texts), (-1, None), (-2, "")], "doc_id long, text string")
    found = {r.doc_id: [(p.first, p.last, p.label) for p in r.licenses] for r in detected_licenses(rows).collect()}
    assert found[-1] == found[-2] == []
    rules = [(i, r.label, regex.compile(r.pattern)) for i, r in enumerate(signatures())]
    for i, text in enumerate(texts):
        words = " " + " ".join(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))) + " "
        places = [(words.count(" ", 0, m.start()), words.count(" ", 0, m.end()) - 1, priority, label)
                  for priority, label, pattern in rules for m in pattern.finditer(words)]
        assert found[i] == [(first, last, label) for first, last, _, label in resolved(places)], text


def test_every_gate_word_stands_in_every_match():
    """A rule whose gate isn't in its pattern would never be tried."""
    for rule in signatures():
        assert re.search(rf"\b{rule.gate}\b", rule.pattern.replace("?:", " ")), rule
