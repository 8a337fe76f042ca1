"""From raw documents to training sequences, in five stages.

Each stage reads what the one before wrote. All but the last return the columns of
``documents``; ``n_chars`` follows the text where a stage shortens it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.llm.jaccard_join import one_of_each_group
from clickpulse.llm.language_id import identified_documents
from clickpulse.llm.packing import packed_documents
from clickpulse.llm.passage_dedup import deduplicated_documents
from clickpulse.llm.quality import passing_documents
from clickpulse.llm.storage import send_small_batches, stored
from clickpulse.sources.tables import read_table

#: Near copies have this percentage of their shingles, of so many words each, in common.
NEAR_COPY_WORDS = 5
NEAR_COPY_PERCENT = 80


def _counted(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose language is recognised."""
    send_small_batches(spark)
    return identified_documents(docs)


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules, without the lines common on their host."""
    send_small_batches(spark)
    return _counted(passing_documents(docs))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    send_small_batches(spark)
    return one_of_each_group(docs, NEAR_COPY_WORDS, NEAR_COPY_PERCENT)


def remove_known_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without the passages that an earlier one holds."""
    send_small_batches(spark)
    return _counted(deduplicated_documents(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The place of every document's tokens in sequences of equal length."""
    send_small_batches(spark)
    return packed_documents(docs)


STAGES = [
    ("language", keep_known_languages),
    ("quality", keep_good_quality),
    ("near copies", keep_one_of_similar),
    ("passages", remove_known_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder))
    return STAGES[-1][1](spark, docs, folder)
