"""Context-triggered piecewise hashes of documents, and their likeness.

A hash of the last seven bytes rolls over a text. Where it hits a value that depends
on the block size, a piece ends, and one letter stands for the piece. An insertion
changes only the letters around it. A fingerprint holds the letters at a block size
and at twice that size, so texts of somewhat different lengths can be compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.llm.hashing import BYTE_VALUES, prefix_sums, substring_hashes, text_bytes
from clickpulse.llm.repeats import small_batches
from clickpulse.llm.storage import id_key, public_id, text_key

_LETTERS = np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", np.uint8)
CONTEXT = 7
SMALLEST_BLOCK = 3
MOST_PIECES = 64
#: Two signatures are alike only if they share a run of this many letters.
COMMON_RUN = 4


def _letters(sums: np.ndarray, cuts: np.ndarray, size: int) -> bytes:
    bounds = np.concatenate([[0], cuts, [size]]) if not len(cuts) or cuts[-1] < size else np.concatenate([[0], cuts])
    return _LETTERS[(substring_hashes(sums, bounds[:-1], bounds[1:]) & np.uint64(63)).astype(int)].tobytes()


def fingerprint(text: str | None) -> str:
    """``block:letters:letters`` of a whole text; equal texts have equal fingerprints."""
    raw = text_bytes(text)
    if not len(raw):
        return f"{SMALLEST_BLOCK}::"
    sums = prefix_sums(BYTE_VALUES[raw])
    ends = np.arange(1, len(raw) + 1)
    rolling = substring_hashes(sums, np.maximum(ends - CONTEXT, 0), ends)
    block = np.uint64(SMALLEST_BLOCK)
    cuts = ends[rolling % block == block - np.uint64(1)]
    while len(cuts) >= MOST_PIECES:
        block *= np.uint64(2)
        cuts = cuts[rolling[cuts - 1] % block == block - np.uint64(1)]
    wide = block * np.uint64(2)
    fewer = cuts[rolling[cuts - 1] % wide == wide - np.uint64(1)]
    return f"{block}:{_letters(sums, cuts, len(raw)).decode()}:{_letters(sums, fewer, len(raw)).decode()}"


def _comparable(a: str, b: str) -> list[tuple[str, str]]:
    """Pairs of signatures made at the same block size."""
    (size_a, a1, a2), (size_b, b1, b2) = a.split(":"), b.split(":")
    first, second = int(size_a), int(size_b)
    pairs = [(a1, b1), (a2, b2)] if first == second else [(a1, b2)] if first == 2 * second else [(a2, b1)] if second == 2 * first else []
    return [(x, y) for x, y in pairs if _share_run(x, y)]


def _share_run(a: str, b: str) -> bool:
    run = min(COMMON_RUN, len(a), len(b))
    return run > 0 and not {a[i:i + run] for i in range(len(a) - run + 1)}.isdisjoint(b[i:i + run] for i in range(len(b) - run + 1))


def likenesses(pairs: list[tuple[str, str]]) -> np.ndarray:
    """Likeness from 0 to 1 of each pair of fingerprints: 1 less the share of letters to insert or delete."""
    result = np.array([float(a == b) for a, b in pairs])
    owner, left, right = [], [], []
    for i, (a, b) in enumerate(pairs):
        for x, y in _comparable(a, b) if a != b else ():
            owner.append(i)
            left.append(x)
            right.append(y)
    if owner:
        alike = 1 - _edit_distances(left, right) / np.array([len(x) + len(y) for x, y in zip(left, right)])
        np.maximum.at(result, owner, alike)
    return result


def _edit_distances(left: list[str], right: list[str]) -> np.ndarray:
    """Insertions and deletions between each pair of strings, all pairs at once, letter by letter."""
    def padded(strings: list[str]) -> tuple[np.ndarray, np.ndarray]:
        width = max(map(len, strings))
        return np.array([np.frombuffer(s.ljust(width).encode(), np.uint8) for s in strings]), np.array([len(s) for s in strings])

    (a, a_size), (b, b_size) = padded(left), padded(right)
    column = np.arange(b.shape[1] + 1, dtype=np.int16)
    row = np.repeat(column[None], len(a), 0)
    result = b_size.astype(np.int16)
    for i in range(a.shape[1]):
        fresh = row + 1
        np.minimum(fresh[:, 1:], np.where(b == a[:, i:i + 1], row[:, :-1], np.int16(9999)), out=fresh[:, 1:])
        row = np.minimum.accumulate(fresh - column, axis=1) + column
        ended = a_size == i + 1
        result[ended] = row[ended, b_size[ended]]
    return result


def with_next_text(docs: DataFrame) -> DataFrame:
    """Stream of texts in descending id, dealt out in ranges of ids.

    Each range (``stretch``) ends with a copy of the row that follows it, marked
    ``extra``; after the smallest id follows the largest.
    """
    rows = docs.select(id_key(), text_key(), F.coalesce("text", F.lit("")).alias("text"))
    stretches = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = rows.agg(F.percentile_approx("doc_id", [i / stretches for i in range(1, stretches)], 10 * stretches)).first()[0] or []
    limits = F.lit(sorted(set(cuts))) if cuts else F.array().cast("array<long>")
    rows = rows.withColumn("stretch", F.size(F.filter(limits, lambda limit: limit < F.col("doc_id"))))
    heads = rows.groupBy("stretch").agg(F.max("doc_id").alias("doc_id"), F.max_by("text_key", F.struct("doc_id", "text_key")).alias("text_key"))
    upward = Window.orderBy("stretch")
    everywhere = upward.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    # At most one row per stretch, so one task orders them.
    follows = heads.select("doc_id", "text_key", F.coalesce(F.lead("stretch").over(upward), F.min("stretch").over(everywhere)).alias("stretch"))
    extra = rows.drop("stretch").join(F.broadcast(follows), ["doc_id", "text_key"])
    return (rows.withColumn("extra", F.lit(False)).unionByName(extra.withColumn("extra", F.lit(True)))
            .repartition("stretch").sortWithinPartitions("stretch", "extra", F.desc("doc_id"), F.desc("text_key")))


def compared_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of each text and of an edited copy, and how alike they are.

    The edit replaces the last third of a text's characters by the first as many of the
    next document, in descending ``doc_id``. Returns per row ``doc_id``, ``text``, ``edited``,
    their fingerprints, and the likeness of the text's fingerprint to the edited one's and
    to the next document's. Null texts count as empty. Rows with equal ids follow each
    other in an order fixed by their texts; a null id sorts last. Other columns are ignored.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("text", pa.string()), ("edited", pa.string()), ("fingerprint", pa.string()),
                        ("edited_fingerprint", pa.string()), ("near_edited", pa.float64()), ("near_next", pa.float64())])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before: tuple | None = None
        for batch in batches:
            for part in small_batches(batch):
                rows = []
                for doc_id, text, stretch, extra in zip(*(part.column(c).to_pylist() for c in ("doc_id", "text", "stretch", "extra"))):
                    if before and before[2] == stretch and not before[3]:
                        third = len(before[1]) // 3
                        edited = before[1][:len(before[1]) - third] + text[:third]
                        rows.append((before[0], before[1], edited, before[4], fingerprint(edited), own := fingerprint(text)))
                    else:
                        own = fingerprint(text)
                    before = (doc_id, text, stretch, extra, own)
                if rows:
                    ids, texts, edits, prints, edit_prints, following = map(list, zip(*rows))
                    yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(
                        (ids, texts, edits, prints, edit_prints, likenesses(list(zip(prints, edit_prints))),
                         likenesses(list(zip(prints, following)))), schema.types)], schema=schema)

    return with_next_text(docs).mapInArrow(
        compare, "doc_id long, text string, edited string, fingerprint string, edited_fingerprint string, near_edited double, near_next double",
    ).withColumn("doc_id", public_id())


def fingerprint_report(docs: DataFrame) -> DataFrame:
    return compared_with_edits(docs).select(
        "doc_id", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        "fingerprint", "edited_fingerprint", "near_edited", "near_next")
