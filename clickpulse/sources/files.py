"""Text files: one row per line, read in batch or as a stream of landing files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of every file in ``folder`` as ``value``, byte for byte (no trimming, no merging)."""
    return spark.read.option("lineSep", "\n").text(folder)


def read_line_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Lines of files landing in ``folder`` as an unbounded stream.

    The query's checkpoint records which files were read, so a restart neither
    repeats nor misses a file.
    """
    reader = spark.readStream.option("lineSep", "\n")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.text(folder)


def read_socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Lines from a socket, for interactive debugging only (not fault tolerant)."""
    return spark.readStream.format("socket").option("host", host).option("port", port).load()
