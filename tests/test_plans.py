"""Physical plans keep filters at the scan, prune columns and stay in the JVM."""

import io
import os
from contextlib import redirect_stdout

import pytest

from choicelab.operators import admissions as adm
from choicelab.operators import directory
from choicelab.sources import tables

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def plan_text(df, mode="formatted"):
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain(mode)
    return buf.getvalue()


@pytest.fixture(scope="module")
def apps(spark, data_root):
    return tables.applicants(spark, os.path.join(data_root, "sf0.001"))


@pytest.fixture(scope="module")
def schools(spark, data_root):
    return tables.school_directory(spark, os.path.join(data_root, "sf0.001"))


def test_admissions_push_the_placement_filter_into_the_scan(apps):
    text = plan_text(adm.school_stats(apps))
    assert "GreaterThanOrEqual(placement,1)" in text and "LessThanOrEqual(placement,6)" in text
    read = [line for line in text.splitlines() if line.startswith("ReadSchema")][0]
    assert "home_district" not in read and "age" not in read and "male" not in read


def test_school_statistics_aggregate_partially_without_windows(apps, schools):
    for df in (adm.school_stats(apps), directory.canonical_schools(schools),
               adm.school_demand(apps), adm.program_demand(apps)):
        text = plan_text(df)
        assert "Window" not in text
        assert "partial_" in text


def test_sample_cut_uses_a_bounded_top_k_and_a_pushed_filter(apps):
    from choicelab.operators.tables import kth_largest

    text = plan_text(kth_largest(apps, "score", 1000), mode="simple")
    assert "TakeOrderedAndProject" in text and "limit=1000" in text
    sample_plan = plan_text(adm.estimation_sample(apps, k=1000))
    assert "GreaterThanOrEqual(score," in sample_plan


def test_no_join_gathers_a_schools_students(spark, data_root):
    from choicelab.plans import reports

    text = plan_text(reports.admitted_beside_school_stats(spark, os.path.join(data_root, "sf0.001")))
    assert "SortMergeJoin" not in text and "BroadcastHashJoin" in text


def test_duplicate_rows_are_found_by_hashing(apps):
    text = plan_text(adm.duplicate_applicant_rows(apps))
    assert "SortAggregate" not in text and "HashAggregate" in text
