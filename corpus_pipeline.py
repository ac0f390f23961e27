"""Clean a document corpus and pack it into training sequences.

``STAGES`` lists the stages in order. Each takes (spark, docs, source_dir) and
returns the documents that are left, with the same columns; the last one
returns token sequences. ``run`` applies them to the documents table and writes
every stage to the shared folder, so that a stop costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from choicelab.llm import decontaminate, line_dedup, packing, simhash, toxicity
from choicelab.session import fresh_dir, write_table
from choicelab.sources.tables import read_table


def without_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that the toxicity model rejects."""
    return toxicity.drop_toxic(docs, read_table(spark, source_dir, "labels"))


def without_repeated_lines(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Cut runs of lines that an earlier document has."""
    return line_dedup.drop_repeated_lines(docs).select(*docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.one_of_each_group(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that consist of benchmark passages to a notable part."""
    return decontaminate.drop_contaminated(docs, read_table(spark, source_dir, "benchmark"))


def as_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Pack what is left into token sequences."""
    return packing.pack(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("line_dedup", without_repeated_lines),
    ("simhash_near_dedup", without_near_duplicates),
    ("decontamination", without_benchmarks),
    ("packing", as_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``source_dir`` and return the sequences."""
    docs = read_table(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, source_dir), fresh_dir(spark, f"corpus_{name}"))
    return docs
