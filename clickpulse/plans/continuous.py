"""Continuous jobs wired to their external systems.

Each function starts a streaming query from a streaming input (a topic
subscription or a landing folder) and writes to the system the job feeds.
The Spark side of every sink is idempotent or writes totals, so replays after
a failure never double count.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickpulse.config import (
    ETL_BATCH_ROWS,
    FLUSH_INTERVAL,
    LINES_BATCH_ROWS,
    OS_COUNTS_HASH,
    PROVINCE_COUNTS_HASH,
    WORD_COUNTS_HASH,
)
from clickpulse.operators.dedup import latest_by_id
from clickpulse.operators.parsing import parse_events
from clickpulse.plans import message_jobs, traffic_reports, word_reports
from clickpulse.sinks import jdbc, kv_hash
from clickpulse.streaming import jobs, runner

CHECKPOINT_INTERVAL = "5 seconds"


def resumable_word_count(lines: DataFrame, output: str, checkpoint: str, available_now: bool = False,
                         restart_delay_seconds: float = 5.0) -> StreamingQuery:
    """Lower-cased comma word counts; totals and input position resume from ``checkpoint``.

    Micro-batches run every 5 s (each one commits offsets and state to the
    checkpoint), or once over everything available; after a failure the query
    is started again up to 2 times, ``restart_delay_seconds`` apart.  Totals are
    appended per batch and read back with ``runner.read_latest_totals``.
    """

    def start() -> StreamingQuery:
        writer = (
            jobs.lower_comma_word_count_stream(lines).writeStream.outputMode("update")
            .foreachBatch(runner.latest_totals_writer(output))
            .option("checkpointLocation", checkpoint)
        )
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=CHECKPOINT_INTERVAL)
        return writer.start()

    return runner.run_with_restarts(start, restarts=2, delay_seconds=restart_delay_seconds)


def publish_word_counts(lines: DataFrame, bootstrap_servers: str, topic: str, checkpoint: str) -> StreamingQuery:
    """Comma word counts (trimmed, case kept); every updated count goes to ``topic`` as ``word : n``, without a key."""
    messages = jobs.word_count_messages_stream(lines).select("value")
    return (
        messages.writeStream.format("kafka").outputMode("update")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .option("checkpointLocation", checkpoint)
        .start()
    )


def _start(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=FLUSH_INTERVAL)).start()


def print_lines(batch: DataFrame, columns: list[str], log_folder: str, batch_id: int) -> None:
    """Append the batch's rows as tab-separated text under ``log_folder/batch=<id>`` (the job's printed output)."""
    line = F.concat_ws("\t", *[F.coalesce(F.col(c).cast("string"), F.lit("null")) for c in columns])
    batch.select(line.alias("value")).write.mode("append").text(f"{log_folder}/batch={batch_id}")


def _hash_and_print(make_client: Callable[[], object], log_folder: str | None):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        kv_hash.write_with_client(batch, make_client)
        if log_folder:
            print_lines(batch, ["hash_key", "field", "value"], log_folder, batch_id)
        batch.unpersist()

    return write


def hash_word_counts(
    lines: DataFrame, make_client: Callable[[], object], checkpoint: str, hash_key: str = WORD_COUNTS_HASH,
    available_now: bool = False,
) -> StreamingQuery:
    """Space-split word counts kept as totals in a key-value hash (last write wins per word)."""
    counts = jobs.space_word_count_stream(lines)
    rows = word_reports.count_hash(counts, hash_key)
    writer = rows.writeStream.outputMode("update").foreachBatch(_hash_and_print(make_client, None))
    return _start(writer, checkpoint, available_now)


def hash_os_startup_counts(
    records: DataFrame,
    make_client: Callable[[], object],
    checkpoint: str,
    log_folder: str | None = None,
    hash_key: str = OS_COUNTS_HASH,
    available_now: bool = False,
) -> StreamingQuery:
    """Startup counts per ``(os, nu)`` of message records, written as totals to a hash and printed as text."""
    counts = message_jobs.startup_counts_by_os(parse_events(records))
    rows = message_jobs.os_counts_as_hash(counts, hash_key)
    writer = rows.writeStream.outputMode("update").foreachBatch(_hash_and_print(make_client, log_folder))
    return _start(writer, checkpoint, available_now)


def hash_province_startup_counts(
    records: DataFrame,
    lookups: DataFrame,
    make_client: Callable[[], object],
    checkpoint: str,
    hash_key: str = PROVINCE_COUNTS_HASH,
    available_now: bool = False,
) -> StreamingQuery:
    """Startup counts per located ``(province, nu)`` written as totals to a hash.

    The lookup table is joined stream-static, so each distinct IP is resolved
    once, by the lookup table, not once per event.
    """
    counts = message_jobs.startup_counts_by_province(parse_events(records), lookups)
    rows = message_jobs.province_counts_as_hash(counts, hash_key)
    writer = rows.writeStream.outputMode("update").foreachBatch(_hash_and_print(make_client, None))
    return _start(writer, checkpoint, available_now)


def print_new_flag_counts(records: DataFrame, log_folder: str, checkpoint: str,
                          available_now: bool = False) -> StreamingQuery:
    """Startup counts per new-user flag of message records; every updated total is printed as text."""
    counts = message_jobs.startup_counts_by_new_flag(parse_events(records))

    def write(batch: DataFrame, batch_id: int) -> None:
        print_lines(batch, ["nu", "cnt"], log_folder, batch_id)

    return _start(counts.writeStream.outputMode("update").foreachBatch(write), checkpoint, available_now)


def read_printed_totals(spark, log_folder: str, names: list[str], types: list[str]) -> DataFrame:
    """The last printed total per key: lines are ``key ... <TAB> total`` under ``batch=<id>`` folders."""
    printed = spark.read.text(log_folder)
    parts = F.split(F.col("value"), "\t")
    cols = [F.when(parts[i] != "null", parts[i]).cast(t).alias(n) for i, (n, t) in enumerate(zip(names, types))]
    rows = printed.select(*cols, F.col("batch").cast("long").alias("_batch"))
    keyed = rows.withColumn("_key", F.struct(*names[:-1]))
    return latest_by_id(keyed.drop(*names[:-1]), "_key", "_batch").select("_key.*", names[-1])


def load_lines_to_table(
    lines: DataFrame, url: str, table: str, rejects_folder: str, checkpoint: str, properties: dict | None = None
) -> StreamingQuery:
    """Insert the first three trimmed comma fields of each line (key ``seq``) in batches of 3 rows, every 1 s.

    Lines with fewer than three fields are appended to ``rejects_folder`` instead
    of failing the job; rows already stored are not inserted again on a replay.
    """
    insert = jdbc.idempotent_jdbc_writer(url, table, "seq", LINES_BATCH_ROWS, properties)

    def write(batch: DataFrame, batch_id: int) -> None:
        rows, rejects = traffic_reports.three_field_rows(batch)
        insert(rows, batch_id)
        rejects.write.mode("append").parquet(rejects_folder)

    return (
        lines.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
        .trigger(processingTime=FLUSH_INTERVAL).start()
    )


def load_rows_to_table(
    rows: DataFrame, url: str, table: str, key: str, checkpoint: str, properties: dict | None = None
) -> StreamingQuery:
    """Append rows to an existing table in batches of 50 inserts, every 1 s, never inserting a key twice."""
    return (
        rows.writeStream.foreachBatch(jdbc.idempotent_jdbc_writer(url, table, key, ETL_BATCH_ROWS, properties))
        .option("checkpointLocation", checkpoint)
        .trigger(processingTime=FLUSH_INTERVAL).start()
    )
