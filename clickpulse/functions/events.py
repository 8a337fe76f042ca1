"""Predicates and defaults of app events."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickpulse.config import STARTUP


def is_startup(event: Column | None = None) -> Column:
    """True when the event name equals ``startup`` exactly (case and blanks matter).

    A null event gives null, which a filter drops; the plain equality reaches the
    parquet scan as a pushed filter.
    """
    event = F.col("event") if event is None else event
    return event == F.lit(STARTUP)


def is_not_startup(event: Column | None = None) -> Column:
    """True for every event but ``startup``, events without a name included (null-safe)."""
    event = F.col("event") if event is None else event
    return ~event.eqNullSafe(F.lit(STARTUP))


def flag_or_zero(col: Column) -> Column:
    """A new-user flag that is absent counts as 0."""
    return F.coalesce(col, F.lit(0)).cast("int")
