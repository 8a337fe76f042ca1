"""Intermediate tables in the shared checkpoint folder, and keys of document rows."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.config import checkpoint_root


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder. Only a local session may lack one; it gets a temporary folder."""
    try:
        return checkpoint_root(spark)
    except RuntimeError:
        if not spark.sparkContext.master.startswith("local"):
            raise
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="clickpulse-"))
        return checkpoint_root(spark)


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet in the shared folder and return the table read back.

    Later steps then depend on replicated files rather than on executors, and
    are not computed twice. The shuffle files behind ``df`` are of no more use;
    Spark deletes them once its session has collected its garbage, which can
    take half an hour, and is asked to do so here.
    """
    spark = df.sparkSession
    path = f"{shared_folder(spark)}/tables/{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    spark.sparkContext._jvm.System.gc()
    return spark.read.schema(df.schema).parquet(path)


#: Bytes of texts that a Python worker receives at once.
TRANSFER_BYTES = 2 << 20


def send_small_batches(spark: SparkSession) -> None:
    """Hand rows to Python workers in batches of ``TRANSFER_BYTES`` from now on in this session.

    A batch holds whole rows, up to 64 MB of them by default. Workers of several steps live
    side by side on a machine, and each keeps the memory of its largest batch.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(TRANSFER_BYTES))


#: Stands for a null ``doc_id`` in keys; it sorts before every real id.
NO_ID = -(1 << 63)


def id_key() -> Column:
    """``doc_id`` without nulls."""
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id")


def text_key(*columns: str) -> Column:
    """Tells rows apart that share a ``doc_id``; rows equal in id and key are interchangeable."""
    return F.xxhash64("text", *columns).alias("text_key")


def keyed_texts(docs: DataFrame) -> DataFrame:
    return docs.select(id_key(), text_key(), "text")


def public_id() -> Column:
    """``doc_id`` with its nulls restored."""
    return F.when(F.col("doc_id") != NO_ID, F.col("doc_id")).alias("doc_id")
