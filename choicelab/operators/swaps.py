"""Rings of placed students who would all be better off by passing their seats round.

A student wants every program they rank above the one they hold. A ring is a
cycle in that graph, so only wishes between programs that can reach each other
matter. Rings are closed in rounds, until no such wish is left:

1. Every student with such wishes asks for the least sought-after program among
   them. Rings are scarce because few students want to leave a popular program
   for a less popular one. Those who do are thus heard at once, and nearly all
   rings are closed in the first rounds.
2. These requests, counted per pair of programs, are closed to rings, until no
   ring is left among them. Each program left is held by somebody who asks for
   another one, so there is always a ring to close.
3. Students in a ring now hold the program they asked for. They keep their wishes
   for better ones and may move up again.

In the end every program has as many students as before. The way from the first
program held to the last is therefore made up of rings again, in which everybody
who moved takes part once.

The driver holds counts per pair of programs, whose number depends on the
programs offered and not on the students.
"""

from __future__ import annotations

import logging
from collections import defaultdict
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from choicelab.operators.choices import distinct_students, is_complete, placed_entry, slot_entries
from choicelab.session import fresh_dir, write_table
from choicelab.sources.tables import N_SLOTS

log = logging.getLogger(__name__)

# Students with one request are numbered in this many parts, so that no task gets all of them.
PARTS = 256


def seat_holders(applicants: DataFrame) -> DataFrame:
    """Students placed at a complete entry, and their complete entries down to that one as ``listed``."""
    return distinct_students(applicants.where(is_complete(placed_entry("slot"))).select(
        "student_id", F.filter(slot_entries(), lambda e: is_complete(e) & (e["slot"] <= F.col("placement"))).alias("listed")))


def _seats(holders: DataFrame, programs: DataFrame) -> DataFrame:
    """Every holder's program as ``held`` and those they want more as ``better``, both as numbers.

    Programs that nobody holds are left out. The program held may also stand in
    a higher slot; only those above the first such slot are better.
    """
    pairs = (holders.select("student_id", F.inline("listed")).join(programs, ["school_code", "program"])
             .groupBy("student_id").agg(F.array_sort(F.collect_list(F.struct("slot", "pair"))).alias("listed"))
             .select("student_id", F.col("listed.pair").alias("listed"), F.element_at("listed.pair", -1).alias("held")))
    return pairs.select("student_id", "held", _above("listed", "held").alias("better"))


def _above(wishes: str, program: str) -> Column:
    """The wishes ranked above ``program``."""
    return F.slice(wishes, 1, F.array_position(wishes, F.col(program)).cast("int") - 1)


def ring_groups(held: np.ndarray, wanted: np.ndarray, n: int) -> np.ndarray:
    """Number ``n`` programs so that two get the same number if wishes lead from each to the other."""
    own = np.arange(n)
    group = np.full(n, -1)
    while len(held):
        # The highest program from which each can be reached, and those that lead back to it.
        source = own
        while True:
            further = source.copy()
            np.maximum.at(further, wanted, source[held])
            if np.array_equal(further, source):
                break
            source = further
        same = source[held] == source[wanted]
        back = source == own
        while True:
            further = back.copy()
            further[held[same & back[wanted]]] = True
            if np.array_equal(further, back):
                break
            back = further
        found = back & (group < 0)
        group[found] = source[found]
        left = ~back[held] & ~back[wanted]
        held, wanted = held[left], wanted[left]
    return np.where(group < 0, own, group)


def close_rings(requests: dict[tuple[int, int], int]) -> list[tuple[list[int], int]]:
    """Rings of programs and how often each is closed, until the requests left form no ring.

    ``requests`` counts the students by program held and program asked for.
    Direct swaps between two programs come first, as short rings are easier to carry out.
    """
    left: dict[int, dict[int, int]] = defaultdict(dict)
    for (held, asked), n in sorted(requests.items()):
        left[held][asked] = n
    rings = []

    def close(ring: list[int]) -> None:
        steps = list(zip(ring, ring[1:] + ring[:1], strict=True))
        times = min(left[a][b] for a, b in steps)
        rings.append((ring, times))
        for a, b in steps:
            left[a][b] -= times
            if not left[a][b]:
                del left[a][b]

    for a, b in sorted(requests):
        if a < b and b in left[a] and a in left[b]:
            close([a, b])

    # Follow requests until the way meets itself; a program without any left is a dead end.
    for start in sorted(left):
        way, place = [start], {start: 0}
        while way:
            asked = next(iter(left[way[-1]]), None) if way[-1] in left else None
            if asked is None:
                end = way.pop()
                del place[end]
                left.pop(end, None)
                if way:
                    del left[way[-1]][end]
            elif asked in place:
                ring = way[place[asked]:]
                close(ring)
                for program in ring[1:]:
                    del place[program]
                del way[place[asked] + 1:]
            else:
                place[asked] = len(way)
                way.append(asked)
    return rings


def _ring_shares(rings: list[tuple[list[int], int]]) -> pd.DataFrame:
    """By request: up to which place students join a ring, and what turns their place into its number."""
    taken: dict[tuple[int, int], list[tuple[int, int]]] = defaultdict(list)
    first = 0
    for ring, times in rings:
        for step in zip(ring, ring[1:] + ring[:1], strict=True):
            before = taken[step][-1][0] if taken[step] else 0
            taken[step].append((before + times, first - before))
        first += times
    return pd.DataFrame([(held, asked, [s[0] for s in shares], [s[1] for s in shares])
                         for (held, asked), shares in taken.items()], columns=["held", "asked", "upto", "shift"])


def _numbered(students: DataFrame) -> DataFrame:
    """Give the students of one request the places 0, 1, 2, ..."""
    parts = students.withColumn("part", F.pmod(F.xxhash64("student_id"), F.lit(PARTS)))
    request = ["held", "asked"]
    earlier = Window.partitionBy(*request).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = (parts.groupBy(*request, "part").agg(F.count(F.lit(1)).alias("n"))
              .select(*request, "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")))
    within = F.row_number().over(Window.partitionBy(*request, "part").orderBy("student_id"))
    return (parts.withColumn("within", within).join(before, [*request, "part"])
            .withColumn("place", F.col("before") + F.col("within") - 1).drop("part", "before", "within"))


def _asking(students: DataFrame, group: np.ndarray, demand: np.ndarray) -> DataFrame:
    """Students with the wishes that may be part of a ring, and the least sought-after of these as ``asked``."""
    row = students.sparkSession.createDataFrame([(group.tolist(), demand.tolist())], "g array<int>, d array<double>")
    groups, demands = row.select("g").scalar(), row.select("d").scalar()
    wishes = [F.get("better", F.lit(k)) for k in range(N_SLOTS - 1)]
    useful = F.array_compact(F.array(*[
        F.when(F.get(groups, pair) == F.get(groups, F.col("held")),
               F.struct(F.get(demands, pair).alias("demand"), pair.alias("pair"))) for pair in wishes]))
    return (students.withColumn("useful", useful)
            .select("student_id", "first", "held", F.col("useful.pair").alias("better"),
                    F.array_min("useful")["pair"].alias("asked")))


def _counts(rows: DataFrame, *by: str) -> pd.DataFrame:
    return rows.groupBy(*by).agg(F.count(F.lit(1)).alias("n")).toArrow().to_pandas()


def _rings(counts: pd.DataFrame) -> list[tuple[list[int], int]]:
    return close_rings({(h, a): n for h, a, n in zip(*[counts[c].tolist() for c in counts], strict=True)})


def _ring_members(students: DataFrame, rings: list[tuple[list[int], int]]) -> DataFrame:
    """The students who take part in ``rings``, each with the number of their ``ring``."""
    spark = students.sparkSession
    shares = write_table(spark.createDataFrame(
        _ring_shares(rings), "held int, asked int, upto array<bigint>, shift array<bigint>"), fresh_dir(spark, "ring_shares"))
    turn = F.size(F.filter("upto", lambda last: last <= F.col("place")))
    return (_numbered(students.join(shares.select("held", "asked"), ["held", "asked"]))
            .join(shares, ["held", "asked"]).withColumn("ring", F.col("place") + F.get("shift", turn))
            .where(F.col("ring").isNotNull()).drop("place", "upto", "shift"))


def _final_seats(seats: DataFrame) -> DataFrame:
    """Where students end up who move up once or more: ``held`` at first and ``asked`` for last."""
    spark = seats.sparkSession
    students = seats.where(F.size("better") > 0).withColumn("first", F.col("held"))
    moves = []
    while True:
        wishes = _counts(students.select("held", F.explode("better").alias("wanted")), "held", "wanted")
        held, wanted = wishes["held"].to_numpy(int), wishes["wanted"].to_numpy(int)
        n = max(held.max(initial=-1), wanted.max(initial=-1)) + 1
        group = ring_groups(held, wanted, n)
        useful = group[held] == group[wanted]
        log.info("%d wishes may be part of a ring", wishes["n"][useful].sum())
        if not useful.any():
            break
        seekers, leavers = (np.bincount(side[useful], wishes["n"][useful], n) for side in (wanted, held))
        asking = write_table(_asking(students, group, (seekers + 1) / (leavers + 1)),
                             fresh_dir(spark, "seat_requests")).where("asked IS NOT NULL")
        members = _ring_members(asking.select("student_id", "first", "held", "asked"),
                                _rings(_counts(asking, "held", "asked")))
        moved = write_table(members.select("student_id", "first", F.col("asked").alias("got")),
                            fresh_dir(spark, "seat_moves"))
        moves.append(moved.withColumn("round", F.lit(len(moves))))
        students = (asking.join(moved.drop("first"), "student_id", "left")
                    .select("student_id", "first", F.coalesce("got", "held").alias("held"),
                            F.when(F.col("got").isNull(), F.col("better")).otherwise(_above("better", "got")).alias("better")))
    if not moves:
        return students.select("student_id", "held", F.col("held").alias("asked")).limit(0)
    return (reduce(DataFrame.unionAll, moves).groupBy("student_id")
            .agg(F.first("first").alias("held"), F.max_by("got", "round").alias("asked")))


def seat_swaps(applicants: DataFrame) -> DataFrame:
    """One row per student who holds a seat: the ring they are in, if any, and the program held afterwards.

    Every member of a ring gets a program that they rank above their own, and
    every program keeps its number of students. ``ring`` is NULL for students
    who keep their seat. Placements at an incomplete entry hold no seat.
    """
    spark = applicants.sparkSession
    order = Window.orderBy("school_code", "program")  # one row per program held
    programs = write_table(applicants.select(placed_entry("slot").alias("own")).where(is_complete(F.col("own")))
                           .select("own.school_code", "own.program").distinct()
                           .withColumn("pair", F.row_number().over(order) - 1), fresh_dir(spark, "programs_held"))
    seats = write_table(_seats(seat_holders(applicants), programs), fresh_dir(spark, "seats"))
    final = write_table(_final_seats(seats), fresh_dir(spark, "final_seats"))
    new = write_table(_ring_members(final, _rings(_counts(final, "held", "asked")))
                      .select("student_id", "ring", F.col("asked").alias("new")), fresh_dir(spark, "seat_rings"))
    after = programs.select(F.col("pair").alias("new"), F.col("school_code").alias("new_school_code"),
                            F.col("program").alias("new_program"))
    return (seats.select("student_id", F.col("held").alias("pair")).join(new, "student_id", "left")
            .withColumn("new", F.coalesce("new", "pair")).join(programs, "pair").join(after, "new")
            .select("student_id", "school_code", "program", "ring", "new_school_code", "new_program"))
