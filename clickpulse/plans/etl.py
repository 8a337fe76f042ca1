"""Event ETL: topic records -> id -> parse -> startups -> date/hour -> location -> analytics table.

The stream reads records from the earliest offset, gives each a replay-stable
id (``topic_partition_offset``), keeps parsed startups, adds calendar fields
and IP location, and appends micro-batches to the analytics table with their
write time.  A replayed micro-batch or a redelivered record appends rows with
an id the table already has; reading the table back keeps, per id, the row
written last, as a replacing table does.  The lookup table is joined
stream-static, so no state is kept per event.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from clickpulse.config import (
    DEFAULT_GROUP_ID,
    DEFAULT_OFFSET_RESET,
    ETL_BATCH_ROWS,
    PROP_BROKERS,
    PROP_CHECKPOINT,
    PROP_GROUP_ID,
    PROP_OFFSET_RESET,
    PROP_TOPICS,
)
from clickpulse.functions.timefmt import date_string, hour_string
from clickpulse.operators import filters, geo
from clickpulse.operators.dedup import latest_by_id
from clickpulse.operators.parsing import parse_events
from clickpulse.schemas import ETL_COLUMNS, ETL_TABLE
from clickpulse.sources import kafka


@dataclass(frozen=True)
class EtlSettings:
    """Connection settings of the ETL job, read from a Java-style properties file.

    Micro-batches run every ``trigger_interval`` (1 s), so rows reach the table
    within a second in inserts of at most ``ETL_BATCH_ROWS`` rows; each
    micro-batch also commits the offsets to the checkpoint.
    """

    bootstrap_servers: str
    topics: str
    group_id: str = DEFAULT_GROUP_ID
    checkpoint: str = ""
    starting_offsets: str = DEFAULT_OFFSET_RESET
    trigger_interval: str = "1 second"

    @staticmethod
    def parse(text: str) -> "EtlSettings":
        props: dict[str, str] = {}
        for raw in text.splitlines():
            line = raw.strip()
            if not line or line.startswith(("#", "!")):
                continue
            sep = min((i for i in (line.find("="), line.find(":")) if i >= 0), default=-1)
            if sep < 0:
                continue
            props[line[:sep].strip()] = line[sep + 1:].strip()
        return EtlSettings(
            bootstrap_servers=props[PROP_BROKERS],
            topics=props[PROP_TOPICS],
            group_id=props.get(PROP_GROUP_ID, DEFAULT_GROUP_ID),
            checkpoint=props.get(PROP_CHECKPOINT, ""),
            starting_offsets=props.get(PROP_OFFSET_RESET, DEFAULT_OFFSET_RESET),
        )

    @staticmethod
    def from_file(spark: SparkSession, path: str) -> "EtlSettings":
        """Read the properties file through Spark, so it may live on any file system Spark reads."""
        lines = spark.read.text(path).collect()
        return EtlSettings.parse("\n".join(r.value for r in lines))

    def read_topics(self, spark: SparkSession) -> DataFrame:
        """A subscription of the configured topics."""
        return kafka.read_topics(spark, self.bootstrap_servers, self.topics, self.starting_offsets, group_id_prefix=self.group_id)

    def triggered(self, writer: DataStreamWriter, available_now: bool) -> DataStreamWriter:
        """Micro-batches at the configured interval, or until what is available now is processed."""
        return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=self.trigger_interval)


def load_rows(spark: SparkSession, records: DataFrame, lookups: DataFrame, zone: str = "UTC") -> DataFrame:
    """Analytics rows of topic records (batch or stream), without the write time."""
    return startup_rows(spark, parse_events(records.withColumn("id", kafka.record_id()), keep=("id",)), lookups, zone)


def startup_rows(spark: SparkSession, events: DataFrame, lookups: DataFrame, zone: str = "UTC") -> DataFrame:
    """Analytics rows of the startups among parsed events with an ``id``, without the write time."""
    located = geo.enrich_geo(filters.startups(events), lookups)
    return located.withColumn("date", date_string(spark, F.col("time"), zone)).withColumn(
        "hour", hour_string(spark, F.col("time"), zone)
    ).select(*[c for c in ETL_COLUMNS if c != "written_ms"])


def stamped(rows: DataFrame) -> DataFrame:
    """Add the load time in epoch ms (constant within one write)."""
    return rows.withColumn("written_ms", F.unix_millis(F.current_timestamp())).select(*ETL_COLUMNS)


def jdbc_table_writer(url: str, table: str, batch_rows: int = ETL_BATCH_ROWS, properties: dict | None = None):
    """``foreachBatch`` function appending stamped rows with batched inserts of ``batch_rows`` rows."""
    props = {"batchsize": str(batch_rows), **(properties or {})}

    def write(batch: DataFrame, batch_id: int) -> None:
        stamped(batch).write.mode("append").jdbc(url, table, properties=props)

    return write


def parquet_table_writer(path: str, writers_per_hour: int = 4) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function appending stamped rows to a parquet table partitioned by ``date`` and ``hour``,
    so reports over a few hours read only their folders.

    Each batch is spread by ``(date, hour)`` and a hash of the id into
    ``writers_per_hour`` groups, so an hour folder receives at most that many
    files per batch (instead of one per task), and a busy hour still has several
    writers.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = stamped(batch)
        spread = rows.repartition("date", "hour", F.pmod(F.xxhash64("id"), F.lit(writers_per_hour)))
        spread.write.mode("append").partitionBy("date", "hour").parquet(path)

    return write


def start(
    spark: SparkSession,
    settings: EtlSettings,
    lookups: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    records: DataFrame | None = None,
    available_now: bool = False,
):
    """Start the ETL stream; ``records`` defaults to a subscription of the configured topics."""
    if records is None:
        records = settings.read_topics(spark)
    writer = (
        load_rows(spark, records, lookups).writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", settings.checkpoint)
    )
    return settings.triggered(writer, available_now).start()


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """The analytics table as written, with its declared schema (partition folders are not re-typed)."""
    return spark.read.schema(ETL_TABLE).parquet(path)


def read_back(table: DataFrame) -> DataFrame:
    """One row per id: the latest write wins.

    A replayed record keeps its id and event time, hence its date and hour
    folder, so copies of an id always meet in the same partition folder.
    """
    return latest_by_id(table, "id", "written_ms").select(*ETL_COLUMNS)
