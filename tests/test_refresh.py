"""Merging new applicants, with changes of the schools worked out by hand."""

from choicelab.operators import admissions as adm
from choicelab.plans.ingest import merge_applicants
from choicelab.sources.tables import APPLICANT_SCHEMA
from tests.edge_tables import _student, frames


def test_new_records_replace_old_ones(spark):
    apps, _, _ = frames(spark, repeat_rows=(2, 7))
    arrived = spark.createDataFrame(
        [_student(7, None, "North", 1, (10101, "Business")), _student(9, 310, "South", 1, (50501, "Business"))],
        APPLICANT_SCHEMA)
    merged = merge_applicants(apps, arrived)
    assert sorted(r["student_id"] for r in merged.collect()) == list(range(1, 10))
    again = merge_applicants(merged, arrived)
    assert sorted(map(str, again.collect())) == sorted(map(str, merged.collect()))

    rows = {r["school_code"]: tuple(r)[1:] for r in adm.school_changes(apps, merged).collect()}
    # Student 7 leaves 20201 for 10101 and has no score any more; student 9 opens 50501.
    assert rows[10101] == (1, 400, 400.0, 2, None, None)
    assert rows[20201] == (3, 320, 350.0, 2, 350, 365.0)
    assert rows[50501] == (0, None, None, 1, 310, 310.0)
    assert rows[10102] == (2, None, None, 2, None, None)
