"""Jobs over text lines of tokens (table ``word_lines``: ``seq, line, arrived_at``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.config import STOP_WORDS, WORD_COUNTS_HASH
from clickpulse.operators import counts, ordered, tokens
from clickpulse.sinks.kv_hash import hash_rows
from clickpulse.sources.tables import read_table


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "word_lines")


def line_tokens(spark: SparkSession, folder: str, delimiter: str = ",") -> DataFrame:
    """One row per delimited token: ``seq, pos, token``."""
    return tokens.explode_tokens(_lines(spark, folder), delimiter)


def kept_tokens(spark: SparkSession, folder: str, stop_words: tuple[str, ...] = STOP_WORDS) -> DataFrame:
    """Trimmed comma tokens without stop words and empty tokens."""
    toks = tokens.explode_tokens(_lines(spark, folder), ",", trim=True)
    return tokens.filter_tokens(toks, stop_words)


def count_words(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Lower-cased, comma-split, trimmed word counts of text lines (empty tokens count as '')."""
    toks = tokens.explode_tokens(lines, ",", trim=True, lower=True, line_col=line_col, keep=())
    return counts.word_counts(toks)


def word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts of the table's lines."""
    return count_words(_lines(spark, folder))


def running_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """For each token occurrence, how many times its word was seen so far."""
    toks = tokens.explode_tokens(_lines(spark, folder), ",", trim=True).withColumnRenamed("token", "word")
    return ordered.running_count(toks)


# Tokenizers of the streaming word counts.

def semicolon_words(lines: DataFrame, line_col: str = "value") -> DataFrame:
    """Lower-cased, ``;``-split, trimmed, non-empty words."""
    toks = tokens.explode_tokens(lines, ";", trim=True, lower=True, line_col=line_col, keep=())
    return toks.filter(F.length("token") > 0).select(F.col("token").alias("word"))


def comma_words(lines: DataFrame, line_col: str = "value", lower: bool = False, trim: bool = True) -> DataFrame:
    """``,``-split words, optionally lower-cased and trimmed; empty words kept."""
    toks = tokens.explode_tokens(lines, ",", trim=trim, lower=lower, line_col=line_col, keep=())
    return toks.select(F.col("token").alias("word"))


def space_words(lines: DataFrame, line_col: str = "value") -> DataFrame:
    """Words split on one space, untrimmed and case kept."""
    toks = tokens.explode_tokens(lines, " ", line_col=line_col, keep=())
    return toks.select(F.col("token").alias("word"))


def count_hash(word_counts_df: DataFrame, hash_key: str = WORD_COUNTS_HASH) -> DataFrame:
    """Hash rows: field the word, value its count."""
    return hash_rows(word_counts_df, hash_key, F.col("word"), F.col("cnt"))
