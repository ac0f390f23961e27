"""End-to-end admissions study: every report and model output, resumable after a stop.

Each step's result is written once, below a folder that depends on the source
files: their names, sizes and times. A step that finishes appends a line to the
run's manifest. A restarted run reads the manifest and skips finished steps, so
a stop costs at most the step that was running; after new data has arrived,
everything is computed again. A retried step writes to a new attempt folder,
never over an earlier one. Steps may build on the tables of earlier ones, so
the estimation sample and the large fit are computed once, and copies of
students are looked for once, not by every report.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from choicelab.operators import admissions as adm
from choicelab.operators import choices
from choicelab.plans import models, reports
from choicelab.session import read_if_written, stable_dir
from choicelab.sources import tables

MANIFEST_SCHEMA = "step string, path string, n_rows bigint"
SOURCES = (tables.APPLICANTS, tables.SCHOOL_DIRECTORY, tables.DISTRICTS)


def _repeated_students(spark: SparkSession, source_dir: str) -> DataFrame:
    return choices.repeated_students(tables.applicants(spark, source_dir))


def _students(spark: SparkSession, source_dir: str, repeated: DataFrame) -> DataFrame:
    return choices.one_row_each(tables.applicants(spark, source_dir), repeated)


def _duplicate_rows(spark: SparkSession, source_dir: str, repeated: DataFrame) -> DataFrame:
    return adm.duplicate_applicant_rows(tables.applicants(spark, source_dir).join(repeated, "student_id", "left_semi"))


def _over(operator: Callable[..., DataFrame], *sources: str, **options) -> Callable[..., DataFrame]:
    """A job that applies ``operator`` to the stored students and the named source tables."""
    def job(spark: SparkSession, source_dir: str, students: DataFrame, *results: DataFrame) -> DataFrame:
        return operator(students, *[tables.read_table(spark, source_dir, name) for name in sources], *results, **options)

    return job


def _fit_summary(spark: SparkSession, source_dir: str, sample: DataFrame, fitted: DataFrame) -> DataFrame:
    return models.fit_summary(sample, fitted)


SCHOOLS, PLACES = tables.SCHOOL_DIRECTORY, tables.DISTRICTS
# Tables that only serve later steps; the manifest returned leaves them out.
PREPARED = ("repeated_students", "students")

# Name, job and the earlier steps whose tables the job takes.
STEPS = [
    ("repeated_students", _repeated_students),
    ("students", _students, "repeated_students"),
    ("canonical_schools", reports.canonical_school_rows),
    ("directory_conflicts", reports.directory_conflict_report),
    ("unknown_school_codes", _over(adm.unknown_school_codes, SCHOOLS), "students"),
    ("duplicate_applicant_rows", _duplicate_rows, "repeated_students"),
    ("invalid_placements", _over(adm.invalid_placements), "students"),
    ("admissions_overview", _over(adm.admissions_overview, SCHOOLS), "students"),
    ("school_stats", _over(adm.school_stats), "students"),
    ("admitted_with_school_stats", _over(adm.admitted_with_school_stats), "students", "school_stats"),
    ("school_profile", _over(adm.school_profile, SCHOOLS), "students"),
    ("program_profile", _over(adm.program_profile, SCHOOLS), "students"),
    ("top_scorers_by_school", _over(adm.top_scorers_by_school, k=10), "students"),
    ("application_distance", _over(adm.application_distance, SCHOOLS, PLACES), "students"),
    ("admitted_distance_stats", _over(adm.admitted_distance_stats, SCHOOLS, PLACES), "students"),
    ("distance_by_slot", _over(adm.distance_by_slot, SCHOOLS, PLACES), "students"),
    ("district_summary", _over(adm.district_summary, SCHOOLS, PLACES), "students"),
    ("district_school_flows", _over(adm.district_school_flows, SCHOOLS), "students"),
    ("school_demand", _over(adm.school_demand), "students"),
    ("program_demand", _over(adm.program_demand), "students"),
    ("choice_list_lengths", _over(adm.choice_list_lengths), "students"),
    ("placement_outcomes", _over(adm.placement_outcomes), "students"),
    ("placement_by_score_band", _over(adm.placement_by_score_band), "students"),
    ("collapsed_choice_stats", _over(adm.collapsed_choice_stats), "students"),
    ("group_quality_pivot", _over(adm.group_quality_pivot), "students"),
    ("estimation_sample", _over(adm.estimation_sample, k=models.SAMPLE_SIZE), "students"),
    ("multinomial_logit", models.multinomial_logit_study, "estimation_sample"),
    ("mnl_fit_summary", _fit_summary, "estimation_sample", "multinomial_logit"),
    ("conditional_logit", models.conditional_logit_study, "estimation_sample"),
    ("clogit_fit", models.clogit_fit_row, "estimation_sample"),
    ("restricted_choice_shares", models.restricted_choice_shares, "estimation_sample"),
]


def source_version(spark: SparkSession, source_dir: str) -> str:
    """Changes whenever a file of the source tables is added, replaced or removed."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(
        [tables.table_path(source_dir, name) for name in SOURCES])
    mark = F.xxhash64("path", "length", F.col("modificationTime").cast("string")).cast("decimal(38,0)")
    n, total = files.agg(F.count(F.lit(1)), F.sum(mark)).first()
    return f"{n}:{total}"


def run_study(spark: SparkSession, source_dir: str, steps: list[tuple] = STEPS) -> DataFrame:
    """Run every step not yet finished for ``source_dir``; return the manifest (step, path, n_rows)."""
    root = stable_dir(spark, "choice_study_run", f"{source_dir} {source_version(spark, source_dir)}")
    manifest = f"{root}/manifest"
    done = {r["step"]: r["path"] for r in read_if_written(spark, manifest, MANIFEST_SCHEMA).collect()}
    for name, job, *needs in steps:
        if name in done:
            continue
        done[name] = f"{root}/{name}/{uuid.uuid4().hex}"
        job(spark, source_dir, *[spark.read.parquet(done[n]) for n in needs]).write.parquet(done[name])
        n_rows = spark.read.parquet(done[name]).count()
        (spark.createDataFrame([(name, done[name], n_rows)], MANIFEST_SCHEMA)
         .write.mode("append").parquet(manifest))
    ranks = spark.createDataFrame([(s[0], k) for k, s in enumerate(steps)], "step string, position int")
    return (spark.read.parquet(manifest).where(~F.col("step").isin(*PREPARED)).dropDuplicates(["step"]).join(ranks, "step", "left")
            .orderBy("position").drop("position"))


def choice_study_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole study over the tables in ``source_dir`` (see ``run_study``)."""
    return run_study(spark, source_dir)
