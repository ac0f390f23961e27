from pyspark.sql import functions as F
import os
import math

import pytest

from choicelab.operators import admissions as adm
from choicelab.operators import choices, directory
from tests.edge_tables import frames


@pytest.fixture(scope="module")
def market(spark):
    # Students 1 and 6 arrive twice: repeated rows must not change any result.
    return frames(spark, repeat_rows=(1, 6))


def by_key(df, key):
    return {r[key]: r for r in df.collect()}


def test_ranked_choices_has_six_rows_per_student(market):
    apps, _, _ = market
    students = choices.distinct_students(apps)
    long = choices.ranked_choices(students)
    assert long.count() == 48
    assert long.where("student_id = 4 AND slot = 1").first()["program"] == "Business"


def test_canonical_schools_pick_longest_name_then_first_row(market):
    _, schools, _ = market
    rows = directory.canonical_schools(schools).collect()
    assert sorted(r["row_id"] for r in rows) == [2, 4, 5, 6]


def test_market_counts(market):
    apps, schools, _ = market
    r = adm.market_counts(apps, schools).first()
    assert (r["n_students"], r["n_schools"], r["n_programs"], r["n_school_programs"]) == (8, 4, 6, 9)


def test_home_district_uses_every_directory_row(market):
    apps, schools, _ = market
    assert adm.home_district_applicants(apps, schools).first()["n_students"] == 5


def test_school_stats_propagate_and_skip(market):
    apps, _, _ = market
    prop = by_key(adm.school_stats(apps), "school_code")
    assert tuple(prop[10101][1:]) == (1, 400, 400.0)
    assert tuple(prop[10102][1:]) == (2, None, None)
    assert tuple(prop[20201][1:]) == (3, 320, 350.0)
    skip = by_key(adm.school_stats(apps, nulls="skip"), "school_code")
    assert tuple(skip[10102][1:]) == (2, 380, 380.0)


def test_school_stats_summary(market):
    apps, _, _ = market
    r = adm.school_stats_summary(apps).first()
    assert r["lowest_cutoff"] is None and r["mean_quality"] is None
    assert r["lowest_cutoff_skip"] == 320
    assert r["mean_quality_skip"] == pytest.approx(376.666667, abs=1e-6)


def test_three_placement_bases_differ_on_gaps(market):
    apps, _, _ = market
    slot = by_key(choices.admitted_choice(apps, "slot"), "student_id")
    complete = by_key(choices.admitted_choice(apps, "complete"), "student_id")
    listed = by_key(choices.admitted_choice(apps, "has_school"), "student_id")
    assert slot[3]["slot"] == 2 and complete[3]["slot"] == 3 and listed[3]["slot"] == 2
    assert slot[4]["slot"] == 2 and complete[4]["slot"] == 3 and listed[4]["slot"] == 3
    assert set(slot) == {1, 2, 3, 4, 7, 8}


def test_program_profile(market):
    apps, schools, _ = market
    rows = by_key(adm.program_profile(apps, schools), "choice")
    assert tuple(rows["10101,General Arts"][3:6]) == (2, 380, 390.0)
    assert tuple(rows["10102,General Arts"][3:6]) == (1, 380, 380.0)
    assert tuple(rows["10102,Technical"][3:6]) == (2, None, None)
    assert tuple(rows["20201,Business"][3:6]) == (1, 320, 320.0)
    assert rows["10101,General Arts"]["school_district"] == "North"


def test_application_distance(market):
    apps, schools, districts = market
    miles = {(r["student_id"], r["slot"]): r["miles"]
             for r in adm.application_distance(apps, schools, districts).collect()}
    assert len(miles) == 48
    assert miles[(1, 1)] == pytest.approx(0.0)
    assert miles[(1, 2)] == pytest.approx(207.516, abs=1e-6)
    assert miles[(2, 2)] == pytest.approx(285.1397, abs=1e-4)
    assert miles[(3, 2)] == pytest.approx(69.172, abs=1e-6)
    assert miles[(4, 3)] == pytest.approx(68.3205, abs=1e-4)
    assert all(miles[(s, k)] is None for s in (5, 6) for k in range(1, 7))


def test_collapsed_choice_stats(market):
    apps, _, _ = market
    rows = by_key(adm.collapsed_choice_stats(apps), "alt")
    assert tuple(rows["101 Arts"][1:]) == (380, 390.0)
    assert tuple(rows["101 Others"][1:]) == (None, None)
    assert tuple(rows["202 Economics"][1:]) == (320, 320.0)
    assert tuple(rows["202 Science"][1:]) == (380, 380.0)


def test_estimation_sample_keeps_ties(market):
    apps, _, _ = market
    small = by_key(adm.estimation_sample(apps, k=2), "student_id")
    assert set(small) == {1, 2, 3}
    assert small[3]["alt"] == "101 Others" and small[3]["quality"] is None
    assert small[1]["quality"] == pytest.approx(390.0)
    everyone = by_key(adm.estimation_sample(apps, k=7), "student_id")
    assert set(everyone) == {1, 2, 3, 4, 5, 7}
    assert everyone[4]["alt"] == "202 Economics"
    assert everyone[5]["alt"] == "202 Others" and everyone[5]["quality"] is None


def test_top_scorers_rank_counts_strictly_higher(spark):
    from tests.edge_tables import APPLICANT_SCHEMA, _student
    # Twelve invented students admitted to one school; scores tie around the 10th place.
    scores = [500, 490, 490, 480, 470, 460, 450, 440, 430, 430, 430, 420]
    rows = [_student(i + 1, s, "North", 1, (10101, "Business")) for i, s in enumerate(scores)]
    apps = spark.createDataFrame(rows, APPLICANT_SCHEMA)
    got = {r["student_id"]: r["rank"] for r in adm.top_scorers_by_school(apps, k=10).collect()}
    assert len(got) == 11
    assert got[1] == 1 and got[2] == 2 and got[3] == 2 and got[4] == 4 and got[11] == 9
    assert 12 not in got


def test_reports_count_each_student_once(market):
    apps, schools, districts = market
    outcomes = by_key(adm.placement_outcomes(apps), "outcome")
    assert sum(r["n_students"] for r in outcomes.values()) == 8
    assert outcomes["unplaced"]["n_students"] == 2
    lengths = by_key(adm.choice_list_lengths(apps), "n_listed")
    assert sum(r["n_students"] for r in lengths.values()) == 8
    demand = by_key(adm.school_demand(apps), "school_code")
    assert tuple(demand[20201][1:]) == (5, 3, 3)
    summary = by_key(adm.district_summary(apps, schools, districts), "home_district")
    assert summary["East"]["known"] is False and summary["North"]["n_home_applicants"] == 2
    dupes = by_key(adm.duplicate_applicant_rows(apps), "student_id")
    assert set(dupes) == {1, 6} and all(r["identical"] for r in dupes.values())


def test_quantiles_and_reach_stay_within_bounds(market):
    apps, _, _ = market
    q = by_key(adm.school_score_quantiles(apps), "school_code")
    assert q[20201]["n_scored"] == 3 and q[20201]["p50"] == 350
    reach = by_key(adm.school_applicant_reach(apps), "school_code")
    assert reach[20201]["approx_students"] == 5 and reach[10101]["approx_students"] == 3


def test_flat_miles_formula_constants():
    # One degree of latitude at the equator is 69.172 miles on this approximation.
    assert 69.172 * math.cos(0 / 57.3) == pytest.approx(69.172)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_reach_estimates_stay_near_the_exact_count(spark, data_root, folder):
    apps = spark.read.parquet(os.path.join(data_root, folder, "applicants.parquet"))
    codes = apps.select("student_id", F.explode(F.array(*[f"school_code_{k}" for k in range(1, 7)])).alias("school_code"))
    exact = codes.where("school_code IS NOT NULL").groupBy("school_code").agg(F.count_distinct("student_id").alias("n"))
    both = adm.school_applicant_reach(apps).join(exact, "school_code", "full").collect()
    assert all(abs(r["approx_students"] - r["n"]) <= 0.05 * r["n"] for r in both)


def _market(spark, lists):
    """Students with made-up lists: (student_id, placement, [(school, program), ...])."""
    from tests.edge_tables import APPLICANT_SCHEMA

    rows = []
    for student, placement, pairs in lists:
        pairs = [*pairs, *[(None, "")] * (6 - len(pairs))]
        rows.append((student, 300, 15, 1, *[c for c, _ in pairs], *[p for _, p in pairs], "North", placement))
    return spark.createDataFrame(rows, APPLICANT_SCHEMA)


def test_capacity_of_programs(spark):
    apps = _market(spark, [(1, 1, [(101, "Arts")]), (1, 1, [(101, "Arts")]), (2, 1, [(101, "Arts")]),
                           (3, 2, [(101, "Arts"), (102, "Arts")]), (4, 1, [(101, "")]), (5, 99, [(101, "Arts")])])
    seats = spark.createDataFrame([(1, 101, "Arts", 1), (2, 101, "Arts", None), (3, 103, "Arts", 5), (4, 104, "Arts", None)],
                                  "grant_id long, school_code long, program string, seats int")
    got = {r["school_code"]: tuple(r)[2:] for r in adm.school_program_capacity(apps, seats).collect()}
    assert got == {101: (1, 2, -1), 102: (None, 1, None), 103: (5, 0, 5), 104: (None, 0, None)}


def test_schools_that_share_students(spark):
    apps = _market(spark, [(1, 1, [(5, "a"), (3, "a"), (5, "b")]), (2, 1, [(3, "a"), (None, "x"), (5, "a"), (9, "a")]),
                           (2, 1, [(3, "a"), (None, "x"), (5, "a"), (9, "a")]), (3, 1, [(7, "a")])])
    got = sorted(tuple(r) for r in adm.school_head_to_head(apps).collect())
    assert got == [(3, 5, 2, 1, 1), (3, 9, 1, 1, 0), (5, 9, 1, 1, 0)]
