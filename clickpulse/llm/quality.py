"""Quality rules of documents: repetition inside a text, and lines common across a host's documents."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import LongType, StructField, StructType

from clickpulse.llm.hashing import IS_SPACE, shingle_hashes, text_bytes, word_hashes
from clickpulse.llm.storage import id_key, public_id, stored, text_key

MIN_WORDS = 50
#: A line is common when more than so many documents hold it, of which near copies count as one.
COMMON_TEXTS = 10
#: The same for lines of fewer than ``SEVERAL_WORDS`` words, which may recur by chance.
COMMON_TEXTS_SHORT = 100
SEVERAL_WORDS = 3
#: A document is depleted when common lines hold more than this share of its words.
DEPLETED_SHARE = 0.8

_IS_SYMBOL = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
_WORD = r"[^\x20\x09-\x0D]+"


def repeated_words(words: np.ndarray, size: int = 3) -> int:
    """Words that lie in a window of ``size`` words found at least twice."""
    if len(words) < size:
        return 0
    _, group, count = np.unique(shingle_hashes(words, size), return_inverse=True, return_counts=True)
    change = np.zeros(len(words) + 1, np.int64)
    at = np.flatnonzero(count[group] > 1)
    np.add.at(change, at, 1)
    np.add.at(change, at + size, -1)
    return int((np.cumsum(change) > 0).sum())


_MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


@pandas_udf(StructType([StructField(name, LongType()) for name in _MEASURES]))
def text_measures(texts: pd.Series) -> pd.DataFrame:
    """Counts over each whole text; a null text counts as empty."""
    rows = []
    for text in texts:
        text = text or ""
        raw = text_bytes(text)
        words = word_hashes(raw)
        lines = [line for line in text.split("\n") if line.strip(" \t\r\x0b\x0c")]
        rows.append((len(words), len(text) - int(IS_SPACE[raw].sum()), int(_IS_SYMBOL[raw].sum()),
                     len(lines) - len(set(lines)), repeated_words(words)))
    return pd.DataFrame(rows, columns=_MEASURES, dtype="int64")


def _lines(docs: DataFrame, host: str) -> DataFrame:
    """One row per line that holds a word: its normalised hash, number and words, and the words of its text.

    ``several`` tells whether the normalised line has ``SEVERAL_WORDS``.
    """
    def read(line: Column, number: Column) -> Column:
        normal = F.trim(F.regexp_replace(F.lower(line), r"[\s\d\p{Punct}]+", " "))
        return F.struct(number.alias("line_no"), F.regexp_count(line, F.lit(_WORD)).alias("words"), normal.alias("normal"))

    def hashed(line: Column) -> Column:
        blanks = F.length(line["normal"]) - F.length(F.replace(line["normal"], F.lit(" ")))
        return F.struct(line["line_no"], line["words"], F.xxhash64(line["normal"]).alias("line"), (blanks >= SEVERAL_WORDS - 1).alias("several"))

    texts = docs.select(id_key(), text_key(host), F.col(host).alias("host"), F.transform(F.split("text", "\n"), read).alias("lines"))
    texts = texts.withColumn("lines", F.transform(F.filter("lines", lambda line: line["words"] > 0), hashed))
    texts = texts.withColumn("text_words", F.aggregate("lines", F.lit(0), lambda total, line: total + line["words"]))
    # The plain form makes Spark filter by the whole expression first, and so read every line twice.
    return texts.select("doc_id", "text_key", "host", "text_words", F.inline_outer("lines")).filter("line is not null")


def common_lines(docs: DataFrame, host: str = "source") -> DataFrame:
    """Per document that has any: numbers of its common lines, and the words they hold.

    Lines are compared in lower case without digits and punctuation. A line is common from a fixed number
    of its host's documents on, however large the host and however many lines recur together. Documents
    are counted as distinct texts. Near copies of one document count once: nearly all of their words lie in
    lines that many texts hold, and they go by the first of these lines. Rows without a host form one host
    of their own.
    """
    lines = _lines(docs, host)
    frequent = (lines.select("host", "line", "text_key").distinct().groupBy(F.col("host").alias("frequent_host"), F.col("line").alias("frequent_line"))
                .count().filter(F.col("count") > COMMON_TEXTS))
    hits = stored(lines.join(frequent, lines["host"].eqNullSafe(frequent["frequent_host"]) & (lines["line"] == frequent["frequent_line"]))
                  .select(lines["*"]).dropDuplicates(["doc_id", "text_key", "line_no"]))
    same_text = Window.partitionBy("doc_id", "text_key")
    is_copy = F.sum("words").over(same_text) > DEPLETED_SHARE * F.col("text_words")
    holders = hits.select("host", "line", "several", F.when(is_copy, F.min("line").over(same_text)).otherwise(F.col("text_key")).alias("holder"))
    limit = F.when(F.col("several"), COMMON_TEXTS).otherwise(COMMON_TEXTS_SHORT)
    common = (holders.distinct().groupBy(F.col("host").alias("common_host"), F.col("line").alias("common_line"), "several")
              .count().filter(F.col("count") > limit).drop("several", "count"))
    found = hits.join(common, hits["host"].eqNullSafe(common["common_host"]) & (hits["line"] == common["common_line"]))
    return found.groupBy("doc_id", "text_key").agg(F.collect_list("line_no").alias("common_line_numbers"), F.sum("words").alias("common_words"))


def _fails(measures: Column) -> Column:
    words = measures["n_words"]
    return (words < MIN_WORDS) | (100 * measures["n_repeat_words"] > 50 * words)


def _depleted(measures: Column) -> Column:
    return F.coalesce(F.col("common_words"), F.lit(0)) > DEPLETED_SHARE * measures["n_words"]


def quality_report(docs: DataFrame, host: str = "source") -> DataFrame:
    """Measures and verdict of each document row.

    Columns: ``doc_id``, the counts of ``text_measures``, ``common_words``, ``base_failed``
    (too short or too repetitive) and ``kept``. A document is kept if it passes and isn't
    depleted, that is, mostly made of lines common on its host. Null texts fail.
    """
    measured = docs.select(id_key(), text_key(host), text_measures("text").alias("measures"))
    judged = measured.join(common_lines(docs, host), ["doc_id", "text_key"], "left")
    measures = F.col("measures")
    return judged.select(
        public_id(), "measures.*", F.coalesce("common_words", F.lit(0)).cast("long").alias("common_words"),
        _fails(measures).alias("base_failed"), (~_fails(measures) & ~_depleted(measures)).alias("kept"))


def passing_documents(docs: DataFrame, host: str = "source") -> DataFrame:
    """The documents that pass, in their own columns, with common lines taken out of ``text``."""
    rows = docs.select(F.struct("*").alias("row"), id_key(), text_key(host), text_measures("text").alias("measures"))
    judged = rows.join(common_lines(docs, host), ["doc_id", "text_key"], "left")
    measures, common = F.col("measures"), F.col("common_line_numbers")
    lines = F.filter(F.split("row.text", "\n"), lambda line, number: ~F.array_contains(common, number))
    text = F.when(common.isNull(), F.col("row.text")).otherwise(F.array_join(lines, "\n"))
    return (judged.filter(~_fails(measures) & ~_depleted(measures))
            .select(F.col("row").withField("text", text).alias("row")).select("row.*"))
