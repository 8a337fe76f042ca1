"""Records written as UTF-8 text lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpulse.functions.text import null_as_text


def tab_line(columns: list[str], prefix: str | None = None) -> Column:
    """``prefix> `` followed by the columns joined by tabs, a null written as ``null``."""
    body = F.concat_ws("\t", *[null_as_text(F.col(c)) for c in columns])
    return body if prefix is None else F.concat(F.lit(f"{prefix}> "), body)


def write_lines(lines: DataFrame, folder: str, mode: str = "overwrite") -> None:
    """Write a one-column DataFrame of strings as text files under ``folder``."""
    lines.write.mode(mode).option("lineSep", "\n").text(folder)


def print_rows(rows: DataFrame, folder: str, columns: list[str] | None = None) -> None:
    """Write rows as tab-separated text lines (a null written ``null``): the job's printed output."""
    write_lines(rows.select(tab_line(columns or rows.columns).alias("value")), folder)
