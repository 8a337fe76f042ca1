"""Rule-based placement of records into a fixed number of partitions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpulse.config import PARTITION_COUNT, PARTITION_RULE


def rule_partition(domain: Column, rule: dict[str, int] | None = None, count: int = PARTITION_COUNT) -> Column:
    """Partition number of a domain: the rule's entry, or the last partition for anything else."""
    rule = PARTITION_RULE if rule is None else rule
    expr = None
    for name, part in rule.items():
        expr = (F.when(domain == name, F.lit(part)) if expr is None else expr.when(domain == name, F.lit(part)))
    other = F.lit(count - 1)
    return other if expr is None else expr.otherwise(other)


def partition_by_rule(
    records: DataFrame, key_col: str = "domain", rule: dict[str, int] | None = None, count: int = PARTITION_COUNT
) -> DataFrame:
    """Place each record in exactly the in-memory partition its rule names (``count`` partitions).

    Every partition is one task, so a domain holding a large share of the
    records makes its partition as large; for big inputs prefer
    :func:`write_routed`, which stores the same placement as folders.
    """
    return records.repartitionById(count, rule_partition(F.col(key_col), rule, count))


def write_routed(
    records: DataFrame,
    folder: str,
    key_col: str = "domain",
    rule: dict[str, int] | None = None,
    count: int = PARTITION_COUNT,
    out_col: str = "partition",
) -> None:
    """Store each record under ``folder/<out_col>=<n>`` for the partition its rule names.

    All tasks write in parallel; the rule decides only the folder, so a hot
    domain does not concentrate work in one task.  Reading ``folder`` back gives
    ``out_col`` from the folder that holds each record.
    """
    routed = records.withColumn(out_col, rule_partition(F.col(key_col), rule, count))
    routed.write.mode("overwrite").partitionBy(out_col).parquet(folder)


def with_partition_id(df: DataFrame, out_col: str = "partition") -> DataFrame:
    """Tag each row with the number of the partition that physically holds it."""
    return df.withColumn(out_col, F.spark_partition_id())
