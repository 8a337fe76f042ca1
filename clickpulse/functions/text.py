"""String rules of the event producers, expressed as Spark column expressions.

Producers split lines the way Java's ``String.split`` does and trim the way
Java's ``String.trim`` does.  Spark's ``split`` keeps trailing empty tokens and
its ``trim`` leaves tabs, so both are rebuilt here from ``regexp_replace`` and
``split``; everything stays inside whole-stage codegen.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters up to U+0020 that a Java trim removes.
_TRIM_PATTERN = r"^[\x00-\x20]+|[\x00-\x20]+\z"


def java_trim(col: Column) -> Column:
    """Strip leading and trailing characters up to U+0020 (control characters and blanks)."""
    return F.regexp_replace(col, _TRIM_PATTERN, "")


def java_split(col: Column, delimiter: str) -> Column:
    """Split on a literal delimiter with Java's rules.

    Trailing empty tokens are dropped, an empty string gives one empty token, a
    string made only of delimiters gives no token, and leading or inner empty
    tokens stay.  A null string gives a null array.
    """
    pattern = re.escape(delimiter)
    stripped = F.regexp_replace(col, rf"(?:{pattern})+\z", "")
    return (
        F.when(col == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, pattern, -1))
    )


def trim_all(tokens: Column) -> Column:
    """Java-trim every element of a string array."""
    return F.transform(tokens, java_trim)


def tokens_with_position(line: Column, delimiter: str, trim: bool = False, lower: bool = False) -> Column:
    """Array of ``struct(pos, token)`` for a line, positions 0-based before any filtering."""
    src = F.lower(line) if lower else line
    parts = java_split(src, delimiter)
    if trim:
        parts = trim_all(parts)
    return F.transform(parts, lambda t, i: F.struct(i.cast("int").alias("pos"), t.alias("token")))


def null_as_text(col: Column) -> Column:
    """Render a value as Java string concatenation does: a null prints as ``null``."""
    return F.coalesce(col.cast("string"), F.lit("null"))
