"""Collapse replayed rows to one per id, keeping the latest version (a replacing table on read)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_by_id(rows: DataFrame, id_col: str = "id", version_col: str = "version") -> DataFrame:
    """One row per id: the row with the greatest version.

    A ``groupBy`` with ``max_by`` over a struct of the other columns aggregates
    partially before the shuffle, so a replayed id costs one row per task, and
    no window has to sort a whole key group.
    """
    others = [c for c in rows.columns if c != id_col]
    latest = F.max_by(F.struct(*others), F.col(version_col))
    return rows.groupBy(id_col).agg(latest.alias("_row")).select(id_col, "_row.*")
