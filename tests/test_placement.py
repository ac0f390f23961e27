"""Placement in rounds against serving students one by one."""

import contextlib
import io
import random

from choicelab.operators.placement import _new_limits, extra_seat_effects, place_students, students_by_turn
from choicelab.sources.tables import APPLICANT_SCHEMA
from tests.edge_tables import _student

SEATS = "grant_id bigint, school_code bigint, program string, seats int"


def one_by_one(students, seats):
    left = {}
    for _, code, program, n in seats:
        left[code, program] = left.get((code, program), 0) + (n or 0)
    result = {}
    for s in sorted(set(students), key=lambda s: (s[1] is None, -(s[1] or 0), s[0])):
        result[s[0]] = (None, None, None)
        for k, pair in enumerate(zip(s[4:10], s[10:16], strict=True), 1):
            if left.get(pair, 0) > 0:
                left[pair] -= 1
                result[s[0]] = (k, *pair)
                break
    return result


def market():
    """Invented students with ties, gaps, missing scores and listings that no seats exist for."""
    rng = random.Random(5)
    pairs = [(code, program) for code in (101, 102, 103, None) for program in ("Business", "Technical", "", None)]
    students = [_student(i, rng.choice([None, 300, 310, 320, 330]), "North", rng.choice([None, 1, 2, 99]),
                         *[(101, "Business")] * rng.randint(0, 1), *rng.sample(pairs, rng.randint(0, 5)))
                for i in range(400)]
    seats = [(1, 101, "Business", 40), (2, 101, "Business", 5), (3, 101, "Technical", 30), (4, 102, "Business", 20),
             (5, 102, "Technical", None), (6, 103, "Business", 0), (7, 103, "Technical", 1), (8, 101, "", 50)]
    return students, seats


def test_rounds_give_the_placement_by_turns(spark):
    students, seats = market()
    placed = place_students(spark.createDataFrame(students + students[:30], APPLICANT_SCHEMA).repartition(5),
                            spark.createDataFrame(seats, SEATS)).collect()
    expected = one_by_one(students, [s for s in seats if s[2]])
    assert len(placed) == len(students)
    assert {r["student_id"]: (r["new_slot"], r["school_code"], r["program"]) for r in placed} == expected


def test_without_seats_nobody_is_placed(spark):
    students = spark.createDataFrame([_student(1, 300, "North", 1, (101, "Business"))], APPLICANT_SCHEMA)
    assert [tuple(r) for r in place_students(students, spark.createDataFrame([], SEATS)).collect()] == [
        (1, 300, 1, None, None, None)]


def test_extra_seats_against_placing_everyone_again(spark):
    students, seats = market()
    scarce = [(g, code, program, n and n // 4) for g, code, program, n in seats if program]
    seats = [*scarce, (9, 104, "Unlisted", 3), (10, 102, "Technical ", None), (11, 102, "Technical", 12),
             (12, 103, "Business", 9)]
    base = one_by_one(students, seats)
    expected = {}
    for code, program in {(s[1], s[2]) for s in seats if s[3] is not None}:
        again = one_by_one(students, [*seats, (0, code, program, 1)])
        moved = [i for i in base if again[i][1:] != base[i][1:]]
        expected[code, program] = (sum(s[3] or 0 for s in seats if s[1:3] == (code, program)), len(moved),
                                   sum(base[i][0] is None for i in moved))
    got = extra_seat_effects(spark.createDataFrame(students + students[:30], APPLICANT_SCHEMA).repartition(5),
                             spark.createDataFrame(seats, SEATS)).collect()
    assert {(r[0], r[1]): tuple(r[2:]) for r in got} == expected
    assert len(got) == len(expected)
    assert max(n for _, n, _ in expected.values()) > 1
    assert {new for _, _, new in expected.values()} == {0, 1}


def test_requests_stay_where_they_are(spark):
    """Students asking for a seat are many; only the few places where seats run out are sent about."""
    requests = spark.range(20).selectExpr("id AS turn", "0 AS pair")
    capacity = spark.createDataFrame([(0, 7)], "pair int, seats bigint")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        limits = _new_limits(requests, capacity)
        with contextlib.redirect_stdout(io.StringIO()) as plan:
            limits.explain()
        assert [tuple(r) for r in limits.collect()] == [(0, 6)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plan.getvalue()


def test_students_are_brought_together_once(spark, scratch):
    """Whole lists are sent about once, to drop copies; sorting by turn sends one number for each wish."""
    spark.createDataFrame([], APPLICANT_SCHEMA).write.parquet(f"{scratch}/applicants")
    spark.createDataFrame([(1, "Arts", 5, 0)], "school_code bigint, program string, seats bigint, pair int").write.parquet(
        f"{scratch}/capacity")
    with contextlib.redirect_stdout(io.StringIO()) as plan:
        students_by_turn(spark.read.parquet(f"{scratch}/applicants"), spark.read.parquet(f"{scratch}/capacity")).explain()
    assert plan.getvalue().count("Exchange hashpartitioning") == 1
    assert plan.getvalue().count("Exchange rangepartitioning") == 1
