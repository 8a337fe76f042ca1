"""Licence detection with ordered signatures, in Spark's own functions.

Words are runs of a-z, 0-9 and characters beyond ASCII, after A-Z is lower-cased.
Only texts that hold one of a few hints, such as "licen", are normalised and searched, and
of the signatures only those whose gate word is there.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpulse.llm.license_rules import Signature, phrase_signatures, signatures

_BREAKS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_PLACE = "struct<first:int,last:int,priority:int,label:string,confidence:double>"


def _spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" ")))


def _places(words: Column, priority: Column, label: Column, pattern: Column, confidence: Column) -> Column:
    """Every match of ``pattern`` with its first and last word; ``words`` has a space before and after each word."""
    pieces = F.arrays_zip(F.split(words, pattern, -1).alias("before"), F.regexp_extract_all(words, pattern, F.lit(0)).alias("match"))

    def step(state: Column, piece: Column) -> Column:
        first = state["at"] + _spaces(piece["before"])
        end = first + F.coalesce(_spaces(piece["match"]), F.lit(0))
        place = F.struct(first.alias("first"), (end - 1).alias("last"), priority.alias("priority"),
                         label.alias("label"), confidence.alias("confidence")).cast(_PLACE)
        return F.struct(end.alias("at"), F.when(piece["match"].isNull(), state["found"])
                        .otherwise(F.array_append(state["found"], place)).alias("found"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{_PLACE}>").alias("found"))
    return F.aggregate(pieces, start, step, lambda state: state["found"])


def _search(words: Column, rules: list[Signature]) -> Column:
    """Places of all signatures; those of one gate word are tried only if the text holds it."""
    by_gate: dict[str, list[Column]] = {}
    for i, r in enumerate(rules):
        by_gate.setdefault(r.gate, []).append(F.struct(
            F.lit(i).alias("priority"), F.lit(r.label).alias("label"), F.lit(r.pattern).alias("pattern"), F.lit(r.confidence).alias("confidence")))
    table = F.array(*[F.struct(F.lit(f" {gate} ").alias("gate"), F.array(*own).alias("rules")) for gate, own in by_gate.items()])
    open_rules = F.flatten(F.transform(F.filter(table, lambda group: F.contains(words, group["gate"])), lambda group: group["rules"]))
    return F.flatten(F.transform(open_rules, lambda r: _places(words, r["priority"], r["label"], r["pattern"], r["confidence"])))


def _resolved(places: Column) -> Column:
    """Drop places inside another; of two that overlap otherwise, the one of lower priority."""
    order = F.array_sort(places, lambda a, b: F.when(a["first"] != b["first"], a["first"] - b["first"])
                         .when(a["last"] != b["last"], b["last"] - a["last"]).otherwise(a["priority"] - b["priority"]))

    def step(kept: Column, place: Column) -> Column:
        last = F.try_element_at(kept, F.lit(-1))
        return (F.when(last.isNull() | (place["first"] > last["last"]), F.array_append(kept, place))
                .when((place["last"] <= last["last"]) | (place["priority"] > last["priority"]), kept)
                .otherwise(F.array_append(F.slice(kept, 1, F.size(kept) - 1), place)))

    return F.aggregate(order, F.array().cast(f"array<{_PLACE}>"), step)


def detected_licenses(docs: DataFrame) -> DataFrame:
    """Licences named in each text.

    Returns per row ``doc_id``, ``n_words``, ``phrases`` (every place of a base phrase) and
    ``licenses`` (resolved signature matches), each place with first and last word,
    label and confidence. Null and empty texts have no words and no places. Other columns
    are ignored; repeated rows are judged alike.
    """
    rules = signatures()
    base = phrase_signatures()
    text = F.coalesce("text", F.lit(""))
    lower = F.lower(text)
    gated = F.lit(False)
    for hint in sorted({r.hint for r in rules + base}):
        gated = gated | F.contains(F.col("lower"), F.lit(hint))
    counted = docs.select("doc_id", text.alias("text"), lower.alias("lower"))
    plain = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    words = F.concat(F.lit(" "), F.trim(F.regexp_replace(plain, _BREAKS, " ")), F.lit(" "))
    named = counted.select("doc_id", F.regexp_count("text", F.lit(_WORD)).cast("long").alias("n_words"), F.when(gated, words).alias("words"))
    none = F.array().cast(f"array<{_PLACE}>")
    return named.select(
        "doc_id", "n_words", F.coalesce(_search(F.col("words"), base), none).alias("phrases"),
        F.coalesce(_resolved(_search(F.col("words"), rules)), none).alias("licenses"))


def license_report(docs: DataFrame) -> DataFrame:
    """Counts, labels and a score (the surest signature's confidence) of each document."""
    def joined(*places: str) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.concat(*[F.col(p)["label"] for p in places]))), ",")

    return detected_licenses(docs).select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min(F.col("phrases")["first"]).cast("long").alias("first_word"),
        F.array_max(F.col("phrases")["first"]).cast("long").alias("last_word"),
        joined("phrases").alias("base_labels"), joined("phrases", "licenses").alias("labels"),
        F.coalesce(F.array_max(F.concat(F.col("phrases"), F.col("licenses"))["confidence"]), F.lit(0.0)).alias("score"))
