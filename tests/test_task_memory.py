"""Tasks that read the applicants pass rows on: a hash table of them would grow with the size of the files."""

import contextlib
import io

import pytest

from choicelab.operators import admissions as adm
from choicelab.operators.choices import distinct_students, ranked_choices
from choicelab.operators.cutoffs import placed_applications, program_levels
from choicelab.plans.ingest import merge_applicants
from choicelab.sources.tables import APPLICANT_SCHEMA

DIRECTORY = "row_id bigint, school_code bigint, school_name string, school_district string, school_lon double, school_lat double"
DISTRICTS = "row_id bigint, district string, home_lon double, home_lat double"
JOBS = {
    "refresh": lambda apps, schools, districts: adm.school_changes(
        apps, merge_applicants(apps, apps.sparkSession.createDataFrame([], APPLICANT_SCHEMA))),
    "ranked choices": lambda apps, schools, districts: ranked_choices(distinct_students(apps)),
    "cutoff jump": lambda apps, schools, districts: placed_applications(
        apps, program_levels(apps.sparkSession.createDataFrame([], "school_code bigint, program string, score int"))),
    "repeated rows": lambda apps, schools, districts: adm.duplicate_applicant_rows(apps),
    "distances": adm.application_distance,
    "distance by slot": adm.distance_by_slot,
    "collapsed choices": lambda apps, schools, districts: adm.collapse_choices(apps),
    "unknown codes": lambda apps, schools, districts: adm.unknown_school_codes(apps, schools),
    "outcomes": lambda apps, schools, districts: adm.choice_outcomes(apps),
}


def above_the_applicants(frame):
    """For each scan of applicants, the steps between it and the first shuffle."""
    with contextlib.redirect_stdout(io.StringIO()) as text:
        frame.explain()
    lines = text.getvalue().splitlines()
    for k, line in enumerate(lines):
        if "Scan" in line and "student_id" in line:
            steps = []
            while "Exchange" not in lines[k - 1]:
                k -= 1
                steps.append(lines[k])
                assert k, "no shuffle"
            yield steps


@pytest.mark.parametrize("job", JOBS)
def test_copies_are_looked_for_after_the_shuffle(spark, scratch, job):
    spark.createDataFrame([], APPLICANT_SCHEMA).write.parquet(f"{scratch}/applicants")
    frame = JOBS[job](spark.read.parquet(f"{scratch}/applicants"), spark.createDataFrame([], DIRECTORY),
                      spark.createDataFrame([], DISTRICTS))
    found = list(above_the_applicants(frame))
    assert found and not any("Aggregate" in step for steps in found for step in steps)


@pytest.mark.parametrize("job", ["collapsed choices", "unknown codes", "distance by slot", "distances", "cutoff jump", "ranked choices", "outcomes"])
def test_copies_are_dropped_without_a_table_of_students(spark, scratch, job):
    spark.createDataFrame([], APPLICANT_SCHEMA).write.parquet(f"{scratch}/applicants")
    frame = JOBS[job](spark.read.parquet(f"{scratch}/applicants"), spark.createDataFrame([], DIRECTORY),
                      spark.createDataFrame([], DISTRICTS))
    with contextlib.redirect_stdout(io.StringIO()) as text:
        frame.explain()
    assert "row_number" in text.getvalue() and "Aggregate(keys=[student_id" not in text.getvalue()
