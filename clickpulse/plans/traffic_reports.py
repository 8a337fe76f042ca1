"""Jobs over CDN traffic lines (table ``traffic_log``: ``seq, line``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickpulse.operators import combine, filters, ordered, partitioning
from clickpulse.operators.parsing import first_three_fields, parse_traffic, traffic_rejects
from clickpulse.sources.tables import read_table


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "traffic_log")


def traffic_records(spark: SparkSession, folder: str) -> DataFrame:
    """``seq, time, domain, traffic`` of every line that parses."""
    return parse_traffic(_lines(spark, folder))


def unparsed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that do not parse as traffic records, with their ``seq``."""
    return traffic_rejects(_lines(spark, folder))


def split_and_store(spark: SparkSession, folder: str, parsed_path: str, rejects_path: str) -> None:
    """Parse every line; write the records and the unparsed lines (with their seq) to their own tables."""
    lines = _lines(spark, folder)
    parse_traffic(lines).write.parquet(parsed_path)
    traffic_rejects(lines).write.parquet(rejects_path)


def heavy_traffic(spark: SparkSession, folder: str, threshold: float = 3000.0) -> DataFrame:
    """Traffic records strictly above ``threshold``."""
    return filters.traffic_above(traffic_records(spark, folder), threshold)


def cumulative_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Running traffic total per domain after every record, with the domain's first time."""
    return ordered.running_sum(traffic_records(spark, folder))


def doubled_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every traffic record twice (a stream unioned with itself)."""
    records = traffic_records(spark, folder)
    return combine.union_all(records, records)


def records_and_lines_as_text(spark: SparkSession, folder: str) -> DataFrame:
    """Traffic records rendered as text, followed by the word lines with a marker prefix."""
    return combine.co_map(traffic_records(spark, folder), read_table(spark, folder, "word_lines"))


def tokens_of_both_inputs(spark: SparkSession, folder: str) -> DataFrame:
    """Word lines split on spaces and traffic lines split on commas, as one token stream."""
    return combine.co_flat_map(read_table(spark, folder, "word_lines"), _lines(spark, folder))


def routed_records(spark: SparkSession, folder: str) -> DataFrame:
    """Each record with the number of the partition that holds it after rule-based routing."""
    routed = partitioning.partition_by_rule(traffic_records(spark, folder).select("seq", "domain"))
    return partitioning.with_partition_id(routed)


def three_field_rows(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows ``seq, c1, c2, c3`` of lines with at least three fields, rejected short lines)."""
    split = first_three_fields(lines)
    rows = split.filter("_parsed").select("seq", "c1", "c2", "c3")
    rejects = split.filter("NOT _parsed").select("seq", "line")
    return rows, rejects
