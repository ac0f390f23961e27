"""Seat swaps: everyone in a ring gains, programs keep their numbers, and no ring is left."""

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from choicelab.operators import swaps
from choicelab.operators.swaps import close_rings, ring_groups, seat_swaps
from choicelab.plans import competition
from choicelab.sources.tables import APPLICANT_SCHEMA
from tests.edge_tables import _student


def complete_slots(row):
    pairs = [(row[f"school_code_{k}"], row[f"program_{k}"]) for k in range(1, 7)]
    return [p if p[0] is not None and p[1] else None for p in pairs]


def check_swaps(applicants, result):
    """Every rule of the result, from the ranked lists alone; returns the number of rings."""
    lists = {r["student_id"]: (complete_slots(r), r["placement"]) for r in applicants}
    held = {i: slots[p - 1] for i, (slots, p) in lists.items() if p in range(1, 7) and slots[p - 1]}
    assert {r["student_id"]: (r["school_code"], r["program"]) for r in result} == held
    assert len(result) == len(held)

    rings, wants = defaultdict(list), defaultdict(set)
    for r in result:
        old, new, slots = held[r["student_id"]], (r["new_school_code"], r["new_program"]), lists[r["student_id"]][0]
        if r["ring"] is None:
            assert new == old
        else:
            assert slots.index(new) < slots.index(old)
            rings[r["ring"]].append((old, new))
        wants[new] |= {p for p in slots[:slots.index(new)] if p}
    for members in rings.values():
        # One closed way through different programs: each seat goes to one other member.
        following = dict(members)
        at, steps = following[members[0][0]], 1
        while at != members[0][0]:
            at, steps = following[at], steps + 1
        assert steps == len(members) == len(following)

    holders = {p for p in wants}
    while holders:  # without a ring, some program is always wanted by nobody who could give one in return
        free = {p for p in holders if not wants[p] & holders}
        assert free, "a ring is left"
        holders -= free
    return len(rings)


def test_rings_by_hand(spark):
    a, b, c, d = (1, "Arts"), (2, "Arts"), (3, "Arts"), (4, "Arts")
    students = [
        _student(1, 300, "North", 2, b, a), _student(2, 300, "North", 2, c, b), _student(3, 300, "North", 2, a, c),
        _student(4, 300, "North", 2, a, d),       # nobody wants d
        _student(5, 300, "North", 1, a, b),       # has the first choice
        _student(6, 300, "North", 3, a, b, a),    # the program held already stands first
        _student(7, 300, "North", 99, a), _student(8, 300, "North", 2, a, (2, "")),
    ]
    result = seat_swaps(spark.createDataFrame(students + students[:2], APPLICANT_SCHEMA)).collect()
    new = {r["student_id"]: (r["new_school_code"], r["ring"] is not None) for r in result}
    assert new == {1: (2, True), 2: (3, True), 3: (1, True), 4: (4, False), 5: (1, False), 6: (1, False)}
    assert len({r["ring"] for r in result} - {None}) == 1


@pytest.mark.parametrize("opposite", [0, 300])
def test_no_ring_is_left_in_random_markets(spark, opposite):
    rng = random.Random(7)
    pairs = [(code, program) for code in (1, 2, 3, 4, None) for program in ("Arts", "arts", "Science", "")]
    students = [_student(i, None, "North", rng.choice([None, 0, 1, 2, 2, 3, 4, 5, 6, 99]),
                         *[rng.choice(pairs) for _ in range(rng.randint(0, 6))]) for i in range(600)]
    # Many students who each hold what another one wants most: direct swaps come first, so all of them swap.
    two = [(1, "Arts"), (2, "Science")]
    students += [_student(1000 + i, None, "North", 2, *(two if i % 2 else two[::-1])) for i in range(opposite)]
    table = spark.createDataFrame(students, APPLICANT_SCHEMA)
    assert check_swaps(table.collect(), seat_swaps(table).collect()) >= max(1, opposite // 2)


def test_without_holders(spark):
    assert seat_swaps(spark.createDataFrame([], APPLICANT_SCHEMA)).count() == 0


def test_requests_left_after_closing_form_no_ring():
    rng = random.Random(3)
    requests = Counter((a, b) for a, b in ((rng.randrange(12), rng.randrange(12)) for _ in range(400)) if a != b)
    left = Counter(requests)
    for ring, times in close_rings(requests):
        assert len(set(ring)) == len(ring) and times > 0
        for step in zip(ring, ring[1:] + ring[:1], strict=True):
            left[step] -= times
    assert min(left.values()) >= 0
    edges = {step for step, n in left.items() if n}
    while edges:
        givers = {a for a, _ in edges}
        kept = {(a, b) for a, b in edges if b in givers}
        assert len(kept) < len(edges), "a ring is left"
        edges = kept


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stored_students(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    applicants = spark.read.parquet(f"{path}/applicants.parquet").collect()
    rings = check_swaps(applicants, competition.seat_swap_rings(spark, path).collect())
    assert rings or folder == "odd"


def test_programs_that_can_reach_each_other_form_a_group():
    held, wanted = np.array([(0, 1), (1, 2), (2, 0), (2, 3), (3, 4), (4, 3), (4, 5), (6, 0)]).T
    groups = ring_groups(held, wanted, 8).tolist()
    assert groups[0] == groups[1] == groups[2] and groups[3] == groups[4]
    assert len(set(groups)) == 5


def test_few_rounds_find_all_rings(spark, monkeypatch):
    """Each program's students would like the next better one; one of them would also take the next worse one."""
    programs = [(code, "Arts") for code in range(1, 13)]
    lists = [programs[k - 1:k + 1] for k in range(1, 12) for _ in range(3 * (12 - k))]
    lists += [[*programs[max(k - 1, 0):k], programs[k + 1], programs[k]] for k in range(11)]
    students = [_student(i, 300, "North", len(wishes), *wishes) for i, wishes in enumerate(lists)]
    written = Counter()
    monkeypatch.setattr(swaps, "fresh_dir", lambda session, name, make=swaps.fresh_dir: written.update([name]) or make(session, name))
    table = spark.createDataFrame(students, APPLICANT_SCHEMA)
    assert check_swaps(table.collect(), seat_swaps(table).collect())
    assert 1 <= written["seat_requests"] <= 4
