"""Place students from their ranked lists, their scores and the seats of each program.

Students are served from the highest score down, and each takes the first
program of their list that has a seat left. Serving them one by one would be a
single task. The same placement is reached by rounds that all students take
part in: everybody asks for the first program that has not refused them; a
program with more requests than seats keeps those who are served first and from
then on refuses everybody after the last one it kept. Its limit can only move
forward, so the rounds end, and they end at the placement by turns.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from choicelab.operators.choices import LIST_COLS, distinct_students, is_complete, slot_entries
from choicelab.session import fresh_dir, write_table
from choicelab.sources.tables import N_SLOTS

log = logging.getLogger(__name__)

# The upper part of a turn is the number of the sorted partition that a student is in.
PARTITION_BITS = 33


WISHES = [f"wish_{k}" for k in range(1, N_SLOTS + 1)]


def program_capacity(program_seats: DataFrame) -> DataFrame:
    """Seats of each (school, program) with a number of seats on record, numbered from 0 as ``pair``."""
    seats = (program_seats.groupBy("school_code", "program").agg(F.sum("seats").alias("seats"))
             .where(F.col("seats").isNotNull()))
    order = Window.orderBy("school_code", "program")  # one row per program offered
    return seats.withColumn("pair", F.row_number().over(order) - 1)


def students_by_turn(applicants: DataFrame, capacity: DataFrame) -> DataFrame:
    """Every student with ``turn``, which grows in the order of service, and their wishes.

    ``wish_k`` is the pair in slot k, or NULL where the entry is incomplete or not in ``capacity``.
    """
    by = ["student_id", "score", "placement"]
    listed = distinct_students(applicants, [*by, *LIST_COLS]).select(*by, F.inline(slot_entries()))
    wish = F.when(is_complete({c: F.col(c) for c in ("school_code", "program")}), F.col("pair"))
    return (listed.join(capacity.drop("seats"), ["school_code", "program"], "left").groupBy(*by)
            .agg(*[F.max(F.when(F.col("slot") == k, wish)).alias(name) for k, name in enumerate(WISHES, 1)])
            .orderBy(F.col("score").desc_nulls_last(), "student_id")
            .withColumn("turn", F.monotonically_increasing_id()))


def _request(limits: DataFrame) -> Column:
    """Slot and pair of the first wish whose program still takes this student's turn."""
    last = limits.select(F.transform(F.array_sort(F.collect_list(F.struct("pair", "last"))),
                                     lambda r: r["last"])).scalar()
    return F.coalesce(*[F.when(F.col("turn") <= F.get(last, F.col(wish)),
                               F.struct(F.lit(k).alias("slot"), F.col(wish).alias("pair")))
                        for k, wish in enumerate(WISHES, 1)])


def _new_limits(requests: DataFrame, capacity: DataFrame) -> DataFrame:
    """Turn of the last student kept by each program that has more requests than seats.

    Requests are first counted per sorted partition. Only the partition in
    which a program's seats run out is then looked at student by student, so a
    program that very many ask for is no burden to a single task.
    """
    part = F.shiftright("turn", PARTITION_BITS)
    counts = requests.groupBy("pair", part.alias("part")).agg(F.count(F.lit(1)).alias("n"))
    running = Window.partitionBy("pair").orderBy("part")
    full = (counts.withColumn("upto", F.sum("n").over(running))
            .withColumn("total", F.sum("n").over(Window.partitionBy("pair")))
            .join(capacity.select("pair", "seats"), "pair")
            .where((F.col("total") > F.col("seats")) & (F.col("upto") >= F.col("seats"))
                   & (F.col("upto") - F.col("n") < F.col("seats")))
            .select("pair", "part", (F.col("seats") - F.col("upto") + F.col("n")).alias("place")))
    # At most one row per program, so the requests stay where they are.
    at_edge = requests.withColumn("part", part).join(F.broadcast(full), ["pair", "part"])
    return (at_edge.withColumn("rank", F.row_number().over(Window.partitionBy("pair").orderBy("turn")))
            .where(F.col("rank") == F.col("place")).select("pair", F.col("turn").alias("last")))


def _placed(applicants: DataFrame, program_seats: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Students by turn with the slot and pair they ``got``, and the capacity of the programs.

    Only the limits of the programs, one number each, pass through the driver between rounds.
    """
    spark = applicants.sparkSession
    capacity = write_table(program_capacity(program_seats), fresh_dir(spark, "program_capacity"))
    students = write_table(students_by_turn(applicants, capacity), fresh_dir(spark, "students_by_turn"))
    last = {r["pair"]: 2 ** 63 - 1 if r["seats"] > 0 else -1 for r in capacity.select("pair", "seats").collect()}
    while True:
        limits = spark.createDataFrame(list(last.items()), "pair int, last bigint")
        placed = students.withColumn("got", _request(limits))
        requests = placed.where(F.col("got").isNotNull()).select("turn", F.col("got.pair").alias("pair"))
        moved = {r["pair"]: r["last"] for r in _new_limits(requests, capacity).collect()}
        log.info("%d programs had more requests than seats", len(moved))
        if not moved:
            return placed, capacity
        last |= moved


def place_students(applicants: DataFrame, program_seats: DataFrame) -> DataFrame:
    """One row per student: the placement on record beside the slot, school and program they get.

    Students without a score are served last, equal scores by the smaller
    ``student_id``. The last three columns are NULL for a student who gets
    no seat.
    """
    placed, capacity = _placed(applicants, program_seats)
    return (placed.select("student_id", "score", "placement", F.col("got.slot").alias("new_slot"),
                          F.col("got.pair").alias("pair"))
            .join(capacity, "pair", "left")
            .select("student_id", "score", "placement", "new_slot", "school_code", "program"))


def extra_seat_effects(applicants: DataFrame, program_seats: DataFrame) -> DataFrame:
    """What one more seat would change, for each program with a number of seats on record.

    The seat goes to the first student in the order of service who ranks the
    program above the one they got. That student leaves a seat, which goes to
    the first who would rather have that one, and so on. A program refuses
    nobody before its seats run out, so whoever moves up into a freed seat is
    served after the student who left it: the chain ends, and the first student
    to ask for each program is all there is to know about it. ``n_moved``
    counts the students along the chain; ``n_newly_placed`` is 1 if the last of
    them had no seat before.
    """
    placed, capacity = _placed(applicants, program_seats)
    got = F.coalesce("got.slot", F.lit(N_SLOTS + 1))
    above = F.array_compact(F.array(*[F.when(got > k, F.col(wish)) for k, wish in enumerate(WISHES, 1)]))
    first = (placed.select("turn", F.col("got.pair").alias("left"), F.explode(above).alias("pair"))
             .groupBy("pair").agg(F.min(F.struct("turn", "left")).alias("first")))
    # One row per program offered. Later students come first, so the rest of each chain is known.
    rows = (capacity.join(first, "pair", "left").orderBy(F.col("first.turn").desc_nulls_first())
            .select("pair", "school_code", "program", "seats", "first").collect())
    moved: dict[int, tuple[int, int]] = {}
    for r in rows:
        if r["first"] is None:
            moved[r["pair"]] = (0, 0)
        else:
            left = r["first"]["left"]
            n_moved, n_new = (0, 1) if left is None else moved[left]
            moved[r["pair"]] = (n_moved + 1, n_new)
    return applicants.sparkSession.createDataFrame(
        [(r["school_code"], r["program"], r["seats"], *moved[r["pair"]]) for r in rows],
        "school_code bigint, program string, seats bigint, n_moved bigint, n_newly_placed bigint")
