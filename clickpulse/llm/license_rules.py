"""Signatures of software and content licences, in order of priority.

A signature is a pattern over lower-case words separated by single spaces, with a
gate word that a text must hold for the pattern to be tried. Versions and wordings
multiply each family's names, most specific first. Licence texts, addresses and short
wordings have rules of their own.
"""

from __future__ import annotations

import re
from typing import NamedTuple

from clickpulse.llm.license_texts import ADDRESSES, TEXTS, WORDINGS


class Signature(NamedTuple):
    label: str
    gate: str
    pattern: str
    confidence: float
    #: A piece of text that every match holds. Most have the same, so few pieces are looked for.
    hint: str


#: Base phrases, found in any context: phrase and label.
PHRASES = [("gnu general public license", "gpl"), ("apache license", "apache"), ("cc by", "cc-by"), ("mit license", "mit")]

#: Label, gate word, names, versions ("" where a family has none that matter).
FAMILIES = [
    ("agpl", "affero", "gnu affero general public licen[sc]e|affero gpl", "3.0 1.0"),
    ("agpl", "agpl", "gnu agpl|agpl", "3.0 1.0"),
    ("lgpl", "lesser", "gnu lesser general public licen[sc]e", "3.0 2.1"),
    ("lgpl", "library", "gnu library general public licen[sc]e", "2.0"),
    ("lgpl", "lgpl", "gnu lgpl|lgpl", "3.0 2.1 2.0"),
    ("gfdl", "documentation", "gnu free documentation licen[sc]e", "1.3 1.2 1.1"),
    ("gpl", "gnu", "gnu general public licen[sc]e|gnu gpl", "3.0 2.0 1.0"),
    ("gpl", "gpl", "gpl", "3.0 2.0 1.0"),
    ("apache", "apache", "apache software licen[sc]e|apache licen[sc]e", "2.0 1.1 1.0"),
    ("mpl", "mozilla", "mozilla public licen[sc]e", "2.0 1.1 1.0"),
    ("mpl", "mpl", "mpl", "2.0 1.1 1.0"),
    ("epl", "eclipse", "eclipse public licen[sc]e", "2.0 1.0"),
    ("eupl", "european", "european union public licen[sc]e", "1.2 1.1 1.0"),
    ("cddl", "development", "common development and distribution licen[sc]e", "1.1 1.0"),
    ("artistic", "artistic", "artistic licen[sc]e|perl artistic licen[sc]e", "2.0 1.0"),
    ("ofl", "font", "sil open font licen[sc]e|open font licen[sc]e", "1.1 1.0"),
    ("odbl", "database", "open database licen[sc]e", "1.0"),
    ("boost", "boost", "boost software licen[sc]e", "1.0"),
    ("osl", "open", "open software licen[sc]e", "3.0 2.1 2.0 1.1 1.0"),
    ("afl", "academic", "academic free licen[sc]e", "3.0 2.1 2.0 1.2 1.1"),
    ("zpl", "zope", "zope public licen[sc]e", "2.1 2.0 1.1"),
    ("php", "php", "php licen[sc]e", "3.01 3.0"),
    ("lppl", "latex", "latex project public licen[sc]e", "1.3 1.2 1.1 1.0"),
    ("bsd-4-clause", "bsd", "bsd 4 clause|four clause bsd|original bsd licen[sc]e", ""),
    ("bsd-3-clause", "bsd", "bsd 3 clause|three clause bsd|new bsd licen[sc]e|modified bsd licen[sc]e", ""),
    ("bsd-2-clause", "bsd", "bsd 2 clause|two clause bsd|simplified bsd licen[sc]e", ""),
    ("bsd-2-clause", "freebsd", "freebsd licen[sc]e", ""),
    ("bsd", "bsd", "bsd licen[sc]e|bsd style licen[sc]e", ""),
    ("mit", "mit", "mit licen[sc]e|mit x11 licen[sc]e", ""),
    ("mit", "expat", "expat licen[sc]e", ""),
    ("isc", "isc", "isc licen[sc]e", ""),
    ("zlib", "zlib", "zlib licen[sc]e|zlib libpng licen[sc]e", ""),
    ("unlicense", "unlicense", "the unlicense|unlicense", ""),
    ("wtfpl", "wtfpl", "wtfpl", ""),
    ("cc0", "cc0", "cc0", "1.0"),
    ("public-domain", "domain", "released into the public domain|dedicated to the public domain", ""),
    ("all-rights-reserved", "reserved", "all rights reserved", ""),
]
#: Label, SPDX identifier and versions of families whose identifier alone names no licence elsewhere.
SPDX_IDS = [
    ("gfdl", "gfdl", "1.3 1.2 1.1"), ("epl", "epl", "2.0 1.0"), ("eupl", "eupl", "1.2 1.1 1.0"), ("cddl", "cddl", "1.1 1.0"),
    ("artistic", "artistic", "2.0 1.0"), ("ofl", "ofl", "1.1 1.0"), ("odbl", "odbl", "1.0"), ("boost", "bsl", "1.0"),
    ("osl", "osl", "3.0 2.1 2.0 1.1 1.0"), ("afl", "afl", "3.0 2.1 2.0 1.2 1.1"), ("zpl", "zpl", "2.1 2.0 1.1"), ("php", "php", "3.01 3.0"),
    ("lppl", "lppl", "1.3c 1.3a 1.2 1.1 1.0"), ("mit", "mit", ""), ("isc", "isc", ""), ("zlib", "zlib", ""),
]
#: What stands before an SPDX identifier: the tag, or the tag, another identifier and "AND" or "OR".
SPDX_TAG = ("(?:spdx licen[sc]e identifier |(?<=spdx licen[sc]e identifier [a-z]{1,12}[0-9 ]{1,6}"
            "(?:clause |only |or later )?(?:and|or) ))")
#: Terms that follow "CC" or "Creative Commons", and their words in full.
CC_TERMS = {
    "by-nc-sa": "attribution non ?commercial share ?alike", "by-nc-nd": "attribution non ?commercial no ?deriv(?:ative)?s",
    "by-nc": "attribution non ?commercial", "by-sa": "attribution share ?alike", "by-nd": "attribution no ?deriv(?:ative)?s",
    "by": "attribution",
}
CC_VERSIONS = "4.0 3.0 2.5 2.0 1.0"
#: Words around a name that turn a mention into a grant, with the confidence they give.
GRANTS = [("(?:licen[sc]ed|released|distributed|available|redistribute it) (?:\\S+ ){0,6}?under (?:the )?(?:terms of )?(?:the )?", 1.0),
          ("spdx licen[sc]e identifier ", 1.0), ("", 0.6)]


def _version(version: str) -> str:
    major, minor = version.split(".")
    return f" (?:licen[sc]e )?(?:version |v )?v?{major}" + (f"(?: {minor})?(?! \\d)" if minor == "0" else f" {minor}")


def _named(label: str, gate: str, names: str, versions: str, confidence: float, grant: str) -> list[Signature]:
    hint = "licen" if all("licen" in name for name in names.split("|")) else gate
    labels = [(f"{label}-{v}", _version(v)) for v in versions.split()] + [(label, "")]
    return [Signature(full, gate, f" {grant}(?:{names}){tail}(?= )", confidence, hint) for full, tail in labels]


def _written(label: str, gate: str, pattern: str, confidence: float) -> Signature:
    """A rule as it is written; its hint is "licen" if that stands outside all groups, which may be left out."""
    certain = re.sub(r"\((?:[^()]|\([^()]*\))*\)\??", "", pattern)
    return Signature(label, gate, f" (?:{pattern})(?= )", confidence, "licen" if "licen" in certain else gate)


def phrase_signatures() -> list[Signature]:
    return [Signature(label, phrase.split()[0], f" {phrase}(?= )", 1.0, "licen" if "licen" in phrase else phrase.split()[0])
            for phrase, label in PHRASES]


def signatures() -> list[Signature]:
    """All signatures, strongest first: texts, addresses, grants, mentions, short wordings; versions before bare names."""
    found = [_written(*rule, 1.0) for rule in TEXTS + ADDRESSES]
    for terms in CC_TERMS:
        address = f"creativecommons org licenses {terms.replace('-', ' ')}(?! (?:nc|sa|nd) )"
        found += _named(f"cc-{terms}", "creativecommons", address, CC_VERSIONS, 1.0, "")
    for grant, confidence in GRANTS:
        for terms, words in CC_TERMS.items():
            short = terms.replace("-", " ")
            found += _named(f"cc-{terms}", "cc", f"cc {short}(?! (?:nc|sa|nd) )", CC_VERSIONS, confidence, grant)
            found += _named(f"cc-{terms}", "commons", f"creative commons {words}", CC_VERSIONS, confidence, grant)
        for label, gate, names, versions in FAMILIES:
            found += _named(label, gate, names, versions, confidence, grant)
    for label, name, versions in SPDX_IDS:
        found += [s._replace(hint="licen") for s in _named(label, "spdx", name, versions, 1.0, SPDX_TAG)]
    return found + [_written(*rule, 0.8) for rule in WORDINGS]
