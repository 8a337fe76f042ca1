"""Byte-level BPE encoding and decoding with the tiktoken library and a local rank file.

The library splits a text with a regular expression and merges the bytes of each match. Its
engine backtracks over white space, and a run of a million blanks overflows its stack. Long
texts are therefore cut beforehand, only where a match ends whatever comes next:

- Between a character and the white space after it. No match crosses that border.
- Before the last character of a very long run of white space, which is a match of its own,
  or after it at the end of the text. Such a run is merged without the expression.

Decoding joins the bytes of the tokens. It never passes through characters, so ids that
split one come back right.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.llm.repeats import small_batches

#: How byte-level BPE vocabularies split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters up to which a text needs no cuts.
LONG_TEXT = 1 << 16
#: Characters from which a run of white space is merged on its own.
LONG_RUN = 1 << 12
# White space as Unicode defines it, which is what \s means in SPLIT but not in Python.
_BLANK = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_LONG_BLANK = re.compile(f"[{_BLANK}]{{{LONG_RUN},}}")
_BORDER = re.compile(f"[^{_BLANK}](?=[{_BLANK}])")


def _cut(text: str, size: int) -> Iterator[str]:
    """Parts of at least ``size`` characters that end before white space; the last may be shorter."""
    at = 0
    while len(text) - at > size and (border := _BORDER.search(text, at + size)):
        yield text[at:border.end()]
        at = border.end()
    yield text[at:]


def safe_parts(text: str, size: int = LONG_TEXT) -> Iterator[tuple[str, bool]]:
    """Parts of a text that can be encoded apart, and whether a part is one long run of white space."""
    at = 0
    for run in _LONG_BLANK.finditer(text):
        for part in _cut(text[at:run.start()], size):
            yield part, False
        at = run.end() - (run.end() < len(text))
        yield text[run.start():at], True
    for part in _cut(text[at:], size):
        yield part, False


class BytePairs:
    """Encoder and decoder of one rank file: a line per token with its bytes in base64 and its rank."""

    def __init__(self, rank_file: str) -> None:
        with open(rank_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._split = tiktoken.Encoding("split", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self._whole = tiktoken.Encoding("whole", pat_str="(?s).+", mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str | None) -> bytes:
        """Token ids as little-endian unsigned 32-bit integers."""
        if not text:
            return b""
        parts = [(text, False)] if len(text) <= LONG_TEXT else safe_parts(text)
        return b"".join(
            (self._whole if blank else self._split).encode_to_numpy(part, disallowed_special=()).astype("<u4").tobytes()
            for part, blank in parts)

    def decode(self, ids: bytes | None) -> bytes:
        return self._split.decode_bytes(np.frombuffer(ids or b"", "<u4").tolist())


@cache
def byte_pairs(rank_file: str) -> BytePairs:
    return BytePairs(rank_file)


def encoded_texts(docs: DataFrame, rank_file: str) -> DataFrame:
    """Encode every whole text by the ranks in ``rank_file``, a path that every machine can open.

    Returns per row ``doc_id`` and ``ids``: the token ids as little-endian unsigned 32-bit
    integers, as training programs read them from disk. A null or empty text has no ids.
    Texts of any length are encoded whole; strings that name special tokens are ordinary text.
    Repeated rows are encoded each, a null ``doc_id`` stays null, other columns are ignored.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = byte_pairs(rank_file)
        for batch in batches:
            for part in small_batches(batch):
                ids = [tokens.encode(text) for text in part.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(ids, pa.binary())], names=["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(encode, "doc_id long, ids binary")


def decoded_texts(encoded: DataFrame, rank_file: str) -> DataFrame:
    """Add ``decoded``, the UTF-8 bytes of the tokens in ``ids``, to the result of :func:`encoded_texts`."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = byte_pairs(rank_file)
        for batch in batches:
            for part in small_batches(batch):
                texts = [tokens.decode(ids) for ids in part.column("ids").to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.binary())], names=["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids binary, decoded binary")


def token_report(docs: DataFrame, rank_file: str) -> DataFrame:
    """Per row, the number of tokens and digests of the ids and of the decoded bytes.

    Comparing ``decoded_sha256`` with the digest of the text shows that nothing was lost.
    """
    return decoded_texts(encoded_texts(docs, rank_file), rank_file).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
