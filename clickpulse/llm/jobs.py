"""Jobs over the corpus tables of a folder: each applies one corpus operator to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from clickpulse.llm.byte_pairs import token_report
from clickpulse.llm.byte_repeats import byte_repeat_report
from clickpulse.llm.fingerprints import fingerprint_report
from clickpulse.llm.jaccard_join import similar_documents
from clickpulse.llm.language_id import language_report
from clickpulse.llm.lexical_search import ranked_documents
from clickpulse.llm.licenses import license_report
from clickpulse.llm.likelihood import likelihood_report
from clickpulse.llm.packing import packed_documents
from clickpulse.llm.passage_dedup import passage_report
from clickpulse.llm.pieces import encoded_documents
from clickpulse.llm.quality import quality_report
from clickpulse.llm.whitening import whitened_vectors
from clickpulse.sources.tables import read_table


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """How probable each document is under a language model of the corpus."""
    return likelihood_report(read_table(spark, folder, "documents"))


def similar_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups by word shingles."""
    return similar_documents(read_table(spark, folder, "documents"))


def repeated_byte_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without repeated 200-byte strings."""
    return byte_repeat_report(read_table(spark, folder, "documents"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that documents name."""
    return license_report(read_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without 50-word passages of earlier documents."""
    return passage_report(read_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Places of all documents' tokens in training sequences."""
    return packed_documents(read_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of each document."""
    return language_report(read_table(spark, folder, "documents"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Piecewise hashes of documents and of edited copies, compared."""
    return fingerprint_report(read_table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures of each document and whether it is kept."""
    return quality_report(read_table(spark, folder, "documents"))


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of each document, by the 32k byte-pair model in the folder ``TOKENIZER_DIR`` names."""
    return encoded_documents(read_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def document_byte_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Byte-level BPE ids of each document, by the multilingual 50k ranks in the folder ``TOKENIZER_DIR`` names."""
    return token_report(read_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Embeddings projected on the leading components of all distinct ones, scaled to unit variance."""
    return whitened_vectors(read_table(spark, folder, "embeddings"))


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that have most in common with each benchmark item, as a first look for leaked test data."""
    return ranked_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
