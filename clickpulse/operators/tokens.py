"""Tokenizing text lines into one row per token."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.functions.text import tokens_with_position


def explode_tokens(
    lines: DataFrame,
    delimiter: str = ",",
    trim: bool = False,
    lower: bool = False,
    line_col: str = "line",
    keep: tuple[str, ...] = ("seq",),
) -> DataFrame:
    """One row per token: the ``keep`` columns, the 0-based ``pos`` and the ``token``.

    Lines are split with Java rules; optionally lower-cased (before splitting)
    and trimmed (each token).  The explode is a ``Generate`` inside the scan's
    stage, so tokenizing adds no shuffle.
    """
    toks = tokens_with_position(F.col(line_col), delimiter, trim=trim, lower=lower)
    return lines.select(*keep, F.inline(toks))


def filter_tokens(tokens: DataFrame, stop_words: tuple[str, ...] = ("spam",), token_col: str = "token") -> DataFrame:
    """Drop stop words (case-sensitive) and empty tokens."""
    keep = (F.length(token_col) > 0) & ~F.col(token_col).isin(list(stop_words))
    return tokens.filter(keep)
