"""Row filters on app events and traffic records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.functions.events import is_not_startup, is_startup


def startups(events: DataFrame) -> DataFrame:
    """Keep events named ``startup`` exactly; ``Startup``, `` startup`` and null are dropped."""
    return events.filter(is_startup())


def non_startups(events: DataFrame, time_col: str | None = None) -> DataFrame:
    """Drop events named ``startup`` exactly, keeping events without a name.

    On a stream the dropped startups must still advance the event-time
    watermark.  Catalyst would push a plain filter below the watermark node, so
    when ``time_col`` is given the predicate also mentions the event-time
    column, which keeps it above the watermark.
    """
    keep = is_not_startup()
    if time_col is not None:
        keep = keep | F.col(time_col).isNull()
    return events.filter(keep)


def traffic_above(records: DataFrame, threshold: float = 3000.0) -> DataFrame:
    """Keep traffic records whose traffic is strictly above ``threshold``."""
    return records.filter(F.col("traffic") > F.lit(threshold))
