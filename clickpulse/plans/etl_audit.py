"""The event ETL with an account of every message: loaded, skipped or rejected.

One micro-batch feeds three tables below one folder, and may be repeated at any point after a failure:

- ``loaded``, the analytics table of startups. A repeated row has the id of the first.
- ``rejected``, the messages that don't parse, with their raw text. Only ids that it lacks are added.
- ``received``, every delivery with its outcome, counted per batch. A repeated batch repeats its
  numbers, and readers take them once.

So loaded and rejected rows are counted where they were written, and must add up with the skipped
ones to what was received.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickpulse.functions.events import is_startup
from clickpulse.operators.parsing import with_parsed_event
from clickpulse.plans import etl
from clickpulse.sources import kafka
from clickpulse.streaming.runner import run_with_restarts

REJECTED = "id string, topic string, partition int, offset long, raw string"
RECEIVED = "batch long, topic string, partition int, offset long, outcome string, deliveries long"


def add_missing(rows: DataFrame, path: str, schema: str) -> None:
    """Append the rows whose ``id`` the table lacks, each once.

    Only stored rows with offsets in the range of these are read, which skips most files.
    """
    spark = rows.sparkSession
    span = rows.agg(F.min("offset").alias("low"), F.max("offset").alias("high")).first()
    if span.low is None:
        return
    stored = spark.read.schema(schema).parquet(path).filter(F.col("offset").between(span.low, span.high))
    rows.dropDuplicates(["id"]).join(stored.select("id"), "id", "left_anti").write.mode("append").parquet(path)


def audited_writer(spark: SparkSession, lookups: DataFrame, folder: str) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function that loads, rejects and accounts for a batch of topic records."""
    load = etl.parquet_table_writer(f"{folder}/loaded")
    for table, schema in (("rejected", REJECTED), ("received", RECEIVED)):
        spark.createDataFrame([], schema).write.mode("ignore").parquet(f"{folder}/{table}")

    def write(batch: DataFrame, batch_id: int) -> None:
        text = batch.withColumn("value", F.col("value").cast("string")).withColumn("id", kafka.record_id())
        outcome = F.when(~F.col("_parsed"), "rejected").when(is_startup(), "loaded").otherwise("skipped")
        parsed = with_parsed_event(text).withColumn("outcome", outcome).persist()
        try:
            rejected = parsed.filter(F.col("outcome") == "rejected")
            add_missing(rejected.select("id", "topic", "partition", "offset", F.col("value").alias("raw")), f"{folder}/rejected", REJECTED)
            load(etl.startup_rows(spark, parsed.filter("_parsed"), lookups), batch_id)
            received = parsed.groupBy("topic", "partition", "offset", "outcome").agg(F.count(F.lit(1)).alias("deliveries"))
            received.select(F.lit(batch_id).cast("long").alias("batch"), "*").write.mode("append").parquet(f"{folder}/received")
        finally:
            parsed.unpersist()

    return write


def run(spark: SparkSession, settings: etl.EtlSettings, lookups: DataFrame, folder: str, records: DataFrame | None = None,
        available_now: bool = False, restart_delay_seconds: float = 5.0,
        write_batch: Callable[[DataFrame, int], None] | None = None) -> StreamingQuery:
    """Run the ETL until it is stopped, or over what is available now; after a failure, start it again up to 2 times.

    Each start resumes from the checkpoint in ``settings``. ``records`` defaults to a subscription of the configured
    topics, ``write_batch`` to :func:`audited_writer`.
    """
    write = write_batch or audited_writer(spark, lookups, folder)

    def start() -> StreamingQuery:
        source = records if records is not None else settings.read_topics(spark)
        writer = source.writeStream.foreachBatch(write).option("checkpointLocation", settings.checkpoint)
        return settings.triggered(writer, available_now).start()

    return run_with_restarts(start, restarts=2, delay_seconds=restart_delay_seconds)


def message_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic and partition: deliveries, distinct messages, and how many were loaded, skipped and rejected."""
    message = ["topic", "partition", "offset"]
    received = spark.read.schema(RECEIVED).parquet(f"{folder}/received")
    once = received.groupBy("batch", *message).agg(F.max("deliveries").alias("deliveries"), F.max("outcome").alias("outcome"))
    messages = once.groupBy(*message).agg(F.sum("deliveries").alias("deliveries"), F.max("outcome").alias("outcome"))
    totals = messages.groupBy("topic", "partition").agg(
        F.sum("deliveries").alias("deliveries"), F.count(F.lit(1)).alias("messages"), F.count_if(F.col("outcome") == "skipped").alias("skipped"))
    ids = etl.read_table(spark, f"{folder}/loaded").select("id").distinct()
    place = r"^(.*)_([0-9]+)_[0-9]+\z"
    loaded = ids.groupBy(F.regexp_extract("id", place, 1).alias("topic"), F.regexp_extract("id", place, 2).cast("int").alias("partition")).agg(
        F.count(F.lit(1)).alias("loaded"))
    rejected = spark.read.schema(REJECTED).parquet(f"{folder}/rejected").groupBy("topic", "partition").agg(F.count(F.lit(1)).alias("rejected"))
    joined = totals.join(loaded, ["topic", "partition"], "left").join(rejected, ["topic", "partition"], "left")
    return joined.select("topic", "partition", "deliveries", "messages", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("loaded", "skipped", "rejected")])
