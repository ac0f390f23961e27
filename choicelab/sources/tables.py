"""Readers for the admissions tables stored as Parquet.

Each table lives at ``<folder>/<name>.parquet``. The readers return lazy
DataFrames, so projections and filters applied later reach the Parquet scan
(column pruning and predicate pushdown are done by Catalyst).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

APPLICANTS = "applicants"
APPLICANT_FILES = "applicant_files"
SCHOOL_DIRECTORY = "school_directory"
DISTRICTS = "districts"
CHOICE_COEFS = "choice_coefs"
PROGRAM_SEATS = "program_seats"

N_SLOTS = 6

# Wide applicant layout: one row per student, ranked list stored in six slots.
APPLICANT_SCHEMA = T.StructType(
    [T.StructField("student_id", T.LongType()),
     T.StructField("score", T.IntegerType()),
     T.StructField("age", T.IntegerType()),
     T.StructField("male", T.IntegerType())]
    + [T.StructField(f"school_code_{k}", T.LongType()) for k in range(1, N_SLOTS + 1)]
    + [T.StructField(f"program_{k}", T.StringType()) for k in range(1, N_SLOTS + 1)]
    + [T.StructField("home_district", T.StringType()),
       T.StructField("placement", T.IntegerType())])


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def applicants(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, APPLICANTS)


def applicant_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, APPLICANT_FILES)


def school_directory(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, SCHOOL_DIRECTORY)


def districts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, DISTRICTS)


def choice_coefs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, CHOICE_COEFS)


def program_seats(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, PROGRAM_SEATS)
