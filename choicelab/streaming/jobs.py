"""Incremental jobs over a folder of arriving files, one function per job.

Each job takes ``(spark, source_dir)``. Its streaming state and change logs
live in a folder below ``spark.checkpoint.dir`` that depends only on the job
and the source folder, so running the job again after a stop resumes from the
last committed batch and only processes files that arrived since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from choicelab.session import fresh_dir, stable_dir, write_table
from choicelab.sources.tables import APPLICANT_FILES, APPLICANTS
from choicelab.streaming import incremental as inc


def school_stats_stream(spark: SparkSession, source_dir: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Per-school size, cutoff and quality, kept current as applicant files arrive."""
    state = stable_dir(spark, "school_stats_stream", source_dir)
    return inc.run_keyed_stream(spark, inc.table_glob(source_dir, APPLICANTS), state,
                                inc.school_stats_updates, ["school_code"],
                                inc.SCHOOL_STATS_SCHEMA, max_files_per_trigger)


def first_choice_demand_stream(spark: SparkSession, source_dir: str,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Running count of students per first-choice school as applicant files arrive."""
    state = stable_dir(spark, "first_choice_demand_stream", source_dir)
    return inc.run_keyed_stream(spark, inc.table_glob(source_dir, APPLICANTS), state,
                                inc.first_choice_updates, ["school_code"],
                                inc.FIRST_CHOICE_SCHEMA, max_files_per_trigger)


def applicant_ingest_stream(spark: SparkSession, source_dir: str,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Typed applicant rows parsed from raw CSV lines as they arrive; the typed table is written and returned."""
    state = stable_dir(spark, "applicant_ingest_stream", source_dir)
    applicants, _ = inc.ingest_lines_stream(spark, inc.table_glob(source_dir, APPLICANT_FILES),
                                            state, max_files_per_trigger)
    return write_table(applicants, fresh_dir(spark, "applicant_ingest_stream"))
