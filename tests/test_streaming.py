import os

import pytest
from pyspark.sql import functions as F

from choicelab.operators import admissions as adm
from choicelab.sources.tables import APPLICANT_SCHEMA
from choicelab.streaming import incremental as inc


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def applicants(spark, data_root):
    return spark.read.parquet(os.path.join(data_root, "odd", "applicants.parquet"))


def _write_parts(applicants, folder, parts):
    """Split the table into files; the last part re-sends some rows of the first."""
    bucketed = applicants.withColumn("_b", F.abs(F.xxhash64("student_id")) % parts)
    for b in range(parts):
        part = bucketed.where(F.col("_b") == b).drop("_b")
        if b == parts - 1:
            part = part.unionByName(bucketed.where(F.col("_b") == 0).drop("_b").limit(50))
        part.coalesce(1).write.parquet(os.path.join(folder, f"batch-{b}"))


def test_stream_equals_batch_and_resumes(spark, applicants, scratch):
    source = os.path.join(scratch, "incoming")
    _write_parts(applicants, source, 3)
    state = os.path.join(scratch, "state")
    # First run sees two files, then the third arrives and the job is run again.
    first = inc.run_keyed_stream(spark, os.path.join(source, "batch-[01]"), state,
                                 inc.school_stats_updates, ["school_code"],
                                 inc.SCHOOL_STATS_SCHEMA, max_files_per_trigger=1)
    assert first.count() > 0
    final = inc.run_keyed_stream(spark, os.path.join(source, "batch-*"), state,
                                 inc.school_stats_updates, ["school_code"],
                                 inc.SCHOOL_STATS_SCHEMA, max_files_per_trigger=1)
    assert _rows(final) == _rows(adm.school_stats(applicants))
    again = inc.run_keyed_stream(spark, os.path.join(source, "batch-*"), state,
                                 inc.school_stats_updates, ["school_code"],
                                 inc.SCHOOL_STATS_SCHEMA, max_files_per_trigger=1)
    assert _rows(again) == _rows(final)


def test_first_choice_stream_counts_students_once(spark, applicants, scratch):
    source = os.path.join(scratch, "incoming")
    _write_parts(applicants, source, 2)
    out = inc.run_keyed_stream(spark, os.path.join(source, "batch-*"), os.path.join(scratch, "s"),
                               inc.first_choice_updates, ["school_code"], inc.FIRST_CHOICE_SCHEMA,
                               max_files_per_trigger=1)
    assert _rows(out) == _rows(adm.first_choice_demand(applicants))


def test_ingest_stream_equals_batch(spark, data_root, scratch):
    from choicelab.sources.applicant_files import latest_per_student, parse_applicant_lines

    lines = spark.read.parquet(os.path.join(data_root, "sf0.01", "applicant_files.parquet"))
    source = os.path.join(scratch, "lines")
    # Files arrive out of order: the later half of the lines first.
    lines.where("line_no > 1500").coalesce(1).write.parquet(os.path.join(source, "a"))
    lines.where("line_no <= 1500").coalesce(1).write.parquet(os.path.join(source, "b"))
    typed, quarantine = inc.ingest_lines_stream(spark, os.path.join(source, "*"),
                                                os.path.join(scratch, "state"), 1)
    parsed = parse_applicant_lines(lines)
    assert _rows(typed) == _rows(latest_per_student(parsed.records))
    assert _rows(quarantine) == _rows(parsed.quarantine)
    assert typed.schema.names == APPLICANT_SCHEMA.names


def test_a_read_error_is_not_taken_for_an_empty_result(spark, scratch):
    assert inc.latest_by_key(spark, os.path.join(scratch, "none"), ["school_code"], inc.FIRST_CHOICE_SCHEMA).count() == 0
    broken = os.path.join(scratch, "broken")
    os.makedirs(broken)
    with open(os.path.join(broken, "part-0.parquet"), "w") as out:
        out.write("not a table")  # made up for the test
    with pytest.raises(Exception, match="CANNOT_READ_FILE_FOOTER|not a Parquet file|FAILED_READ_FILE"):
        inc.latest_by_key(spark, broken, ["school_code"], inc.FIRST_CHOICE_SCHEMA).count()


def test_ingest_job_returns_a_stored_table(spark, data_root):
    from choicelab.streaming.jobs import applicant_ingest_stream

    typed = applicant_ingest_stream(spark, os.path.join(data_root, "sf0.001"))
    assert typed.inputFiles() and typed.count() == spark.read.parquet(os.path.dirname(typed.inputFiles()[0])).count()
