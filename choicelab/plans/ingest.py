"""Batch ingestion of raw applicant CSV lines into a typed applicant table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from choicelab.operators.admissions import school_changes
from choicelab.operators.choices import distinct_students
from choicelab.session import fresh_dir, write_table
from choicelab.sources import tables
from choicelab.sources.applicant_files import latest_per_student, parse_applicant_lines


def ingest_applicant_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parse ``applicant_files`` lines, write the typed table and the quarantine, return the table.

    Output folder (below ``spark.checkpoint.dir``) holds ``applicants`` (one
    row per student, declared 18-column schema) and ``quarantine``
    (file_name, line_no, line of every malformed record).
    """
    parsed = parse_applicant_lines(tables.applicant_files(spark, source_dir))
    out = fresh_dir(spark, "applicant_ingest")
    write_table(parsed.quarantine, f"{out}/quarantine")
    return write_table(latest_per_student(parsed.records), f"{out}/applicants")


def merge_applicants(held: DataFrame, arrived: DataFrame) -> DataFrame:
    """One row per student: the row that arrived where there is one, else the row held so far.

    ``arrived`` has one row per student. Merging the same rows again changes nothing.
    """
    others = distinct_students(held.select(*arrived.columns)).join(arrived.select("student_id"), "student_id", "left_anti")
    return others.unionByName(arrived)


def applicant_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge newly received files into the applicants and show how every school changes.

    The merged table is written below the shared folder, beside the quarantine
    of the malformed lines.
    """
    held = tables.applicants(spark, source_dir)
    merged = write_table(merge_applicants(held, ingest_applicant_files(spark, source_dir)),
                         fresh_dir(spark, "applicant_refresh"))
    return school_changes(held, merged)
