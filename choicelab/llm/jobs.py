"""Corpus jobs: each reads its tables from a folder and applies one operator to all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from choicelab.llm import (credentials, decontaminate, exact_dedup, line_dedup, packing, pii, quality, simhash,
                           suffix_dedup, toxicity, vector_codes, warc_store)
from choicelab.session import fresh_dir
from choicelab.sources.tables import read_table


def secret_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Credentials in every document."""
    return credentials.secret_report(read_table(spark, source_dir, "documents"))


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from the labelled ones."""
    return toxicity.toxicity_report(read_table(spark, source_dir, "documents"),
                                    read_table(spark, source_dir, "labels"))


def benchmark_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Benchmark passages in every document."""
    return decontaminate.contamination_report(read_table(spark, source_dir, "documents"),
                                              read_table(spark, source_dir, "benchmark"))


def page_archive(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all pages into a new archive, read it back and describe every record."""
    folder = fresh_dir(spark, "page_archive")
    warc_store.write_archive(read_table(spark, source_dir, "pages"), folder)
    return warc_store.describe_records(warc_store.read_records(spark, folder))


def exact_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of equal texts among all documents, and the row of each that stays."""
    return exact_dedup.exact_duplicates(read_table(spark, source_dir, "documents"))


def personal_data_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data in every document."""
    return pii.personal_data_report(read_table(spark, source_dir, "documents"))


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents as token sequences with the corpus's own mixture of sources."""
    return packing.pack(read_table(spark, source_dir, "documents"))


def repeated_line_removal(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document without the runs of lines that stand earlier in the corpus."""
    docs = read_table(spark, source_dir, "documents")
    return line_dedup.drop_repeated_lines(docs).select("doc_id", "n_lines", "n_removed", "text")


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """SimHash fingerprint and group of near-duplicates of every document."""
    return simhash.near_duplicates(read_table(spark, source_dir, "documents"))


def repeated_string_removal(spark: SparkSession, source_dir: str) -> DataFrame:
    """What every document loses when strings that occur elsewhere are removed."""
    return suffix_dedup.removal_report(read_table(spark, source_dir, "documents"))


def vector_compression(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every embedding as a short code, with the error it makes."""
    return vector_codes.compression_report(read_table(spark, source_dir, "embeddings"))


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labelled ones."""
    return quality.quality_report(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "labels"))
