"""Two-input operators: bag union and mapping two differently typed inputs to one stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.config import LINE_TEXT_PREFIX, TRAFFIC_TEXT_PARTS
from clickpulse.operators.tokens import explode_tokens


def union_all(left: DataFrame, right: DataFrame) -> DataFrame:
    """Bag union by column name; no deduplication."""
    return left.unionByName(right)


def java_double_text(col: F.Column) -> F.Column:
    """A double as Java prints it (``2000.0``, ``2000.5``, ``-3000.0``)."""
    return col.cast("string")


def traffic_as_text(records: DataFrame) -> DataFrame:
    """Render traffic records the way the record class prints itself."""
    before_time, before_domain, before_traffic, end = TRAFFIC_TEXT_PARTS
    text = F.concat(
        F.lit(before_time), F.coalesce(F.col("time").cast("string"), F.lit("null")),
        F.lit(before_domain), F.coalesce(F.col("domain"), F.lit("null")),
        F.lit(before_traffic), F.coalesce(java_double_text(F.col("traffic")), F.lit("null")),
        F.lit(end),
    )
    return records.select(text.alias("value"))


def co_map(records: DataFrame, lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Traffic records and text lines mapped to one stream of text values."""
    right = lines.select(F.concat(F.lit(LINE_TEXT_PREFIX), F.col(line_col)).alias("value"))
    return traffic_as_text(records).unionByName(right)


def co_flat_map(
    left_lines: DataFrame, right_lines: DataFrame, left_delimiter: str = " ", right_delimiter: str = ","
) -> DataFrame:
    """Tokens of two line inputs split with different delimiters, tagged by side."""
    left = explode_tokens(left_lines, left_delimiter).select(F.lit("left").alias("side"), "seq", "pos", "token")
    right = explode_tokens(right_lines, right_delimiter).select(F.lit("right").alias("side"), "seq", "pos", "token")
    return left.unionByName(right)
