"""Literal rows as a table, with their listed order kept as an explicit ``seq`` column.

Spark has no row order, so operators that depend on arrival order read it from
``seq``; numbering literal rows here lets small inline inputs feed them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def rows_in_order(spark: SparkSession, rows: Sequence[tuple], schema: str, first_seq: int = 1) -> DataFrame:
    """A DataFrame of ``rows`` (given as tuples of ``schema``) with ``seq`` numbering them from ``first_seq``."""
    numbered = [(first_seq + i, *row) for i, row in enumerate(rows)]
    return spark.createDataFrame(numbered, f"seq long, {schema}")
