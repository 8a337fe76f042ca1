"""Relational tables read over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def scan_people(table: DataFrame) -> DataFrame:
    """Keep ``id, name, age`` of a person table; a null integer age reads as 0."""
    return table.select(
        F.col("id").cast("long").alias("id"),
        F.col("name").cast("string").alias("name"),
        F.coalesce(F.col("age").cast("int"), F.lit(0)).alias("age"),
    )


def read_table(
    spark: SparkSession,
    url: str,
    table: str,
    columns: tuple[str, ...] = ("id", "name", "age"),
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """One full scan of ``table``; only ``columns`` are selected in the query sent to the database."""
    props = dict(properties or {})
    query = f"(SELECT {', '.join(columns)} FROM {table}) t"
    return spark.read.jdbc(url, query, properties=props)


def key_ranges(key: str, low: int | None, high: int | None, readers: int) -> list[str]:
    """SQL conditions that give each reader its own range of ``key`` between ``low`` and ``high``.

    Together they hold for every row exactly once: the first range also takes what is below it and null keys, the last
    what is above. An empty table, without bounds, has one range.
    """
    if low is None or high is None:
        return ["1 = 1"]
    edges = sorted({low + (high + 1 - low) * k // readers for k in range(1, readers)} - {low})
    if not edges:
        return ["1 = 1"]
    inner = [f"{key} >= {a} AND {key} < {b}" for a, b in zip(edges, edges[1:])]
    return [f"{key} < {edges[0]} OR {key} IS NULL", *inner, f"{key} >= {edges[-1]}"]


def read_table_parallel(
    spark: SparkSession,
    url: str,
    table: str,
    key: str = "id",
    readers: int = 3,
    columns: tuple[str, ...] = ("id", "name", "age"),
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Scan ``table`` with ``readers`` parallel connections, each over its own range of ``key``.

    The key bounds come from one ``min/max`` query pushed to the database; each
    row is read exactly once, rows that arrive outside the bounds included.
    """
    props = dict(properties or {})
    bounds = spark.read.jdbc(url, f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) b", properties=props)
    query = f"(SELECT {', '.join(columns)} FROM {table}) t"
    return spark.read.jdbc(url, query, predicates=key_ranges(key, *bounds.first(), readers), properties=props)
