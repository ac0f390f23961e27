import contextlib
import io
import os

from pyspark.sql import functions as F

from choicelab.operators.choices import distinct_students, one_row_each, repeated_students
from choicelab.plans import reports, study
from choicelab.session import write_table
from choicelab.sources.tables import APPLICANT_SCHEMA


def test_study_resumes_after_a_stop(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    calls = []

    def failing(spark_, source_dir):
        calls.append("fail")
        raise RuntimeError("stopped")  # stands in for a lost job

    def counting(spark_, source_dir):
        calls.append("ok")
        return reports.school_stats_table(spark_, source_dir)

    steps = [("canonical_schools", reports.canonical_school_rows), ("school_stats", failing)]
    # A fresh source key per test run keeps earlier runs' manifests out of the way.
    source = folder + "/" + os.urandom(4).hex() + "/.."
    try:
        study.run_study(spark, source, steps)
    except RuntimeError:
        pass
    steps = [("canonical_schools", reports.canonical_school_rows), ("school_stats", counting)]
    manifest = study.run_study(spark, source, steps)
    rows = {r["step"]: r for r in manifest.collect()}
    assert calls == ["fail", "ok"]
    assert set(rows) == {"canonical_schools", "school_stats"}
    assert rows["school_stats"]["n_rows"] == spark.read.parquet(rows["school_stats"]["path"]).count()
    again = study.run_study(spark, source, steps)
    assert calls == ["fail", "ok"] and again.count() == 2
    assert manifest.where(F.col("n_rows") > 0).count() == 2


def test_changed_sources_are_computed_anew(spark, data_root, scratch):
    for table in ("applicants", "school_directory", "districts"):
        spark.read.parquet(os.path.join(data_root, "sf0.001", f"{table}.parquet")).write.parquet(
            os.path.join(scratch, f"{table}.parquet"))
    calls = []

    def counting(spark_, source_dir):
        calls.append(source_dir)
        return reports.canonical_school_rows(spark_, source_dir)

    def dependent(spark_, source_dir, schools):
        return schools.limit(3)

    steps = [("canonical_schools", counting), ("few", dependent, "canonical_schools")]
    assert [r["step"] for r in study.run_study(spark, scratch, steps).collect()] == ["canonical_schools", "few"]
    study.run_study(spark, scratch, steps)
    assert len(calls) == 1
    spark.read.parquet(os.path.join(data_root, "sf0.001", "districts.parquet")).write.mode("append").parquet(
        os.path.join(scratch, "districts.parquet"))
    study.run_study(spark, scratch, steps)
    assert len(calls) == 2


def test_stored_students_are_not_brought_together_again(spark, scratch):
    # Made-up students; the second stands on two rows.
    rows = [(i, 300 + i, 17, 1, *[100 + i] * 6, *["Business"] * 6, "North", 1) for i in (1, 2, 2, 3)]
    applicants = spark.createDataFrame(rows, APPLICANT_SCHEMA)
    students = write_table(one_row_each(applicants, repeated_students(applicants)), f"{scratch}/students")
    assert sorted(students.collect()) == sorted({*rows})
    with contextlib.redirect_stdout(io.StringIO()) as text:
        distinct_students(students, ["score"]).explain()
    assert "Exchange" not in text.getvalue()
    assert all("students" in needs or "estimation_sample" in needs or name in study.PREPARED or job in (
        reports.canonical_school_rows, reports.directory_conflict_report) or needs == ["repeated_students"]
        for name, job, *needs in study.STEPS)
