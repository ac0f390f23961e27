"""Ranked choice lists: de-duplicated students, slot arrays, placements.

A student row stores the ranked list wide: ``school_code_k`` and ``program_k``
for slots k = 1..6. Most questions about one student's list (the p-th complete
entry, the first listed school, the number of listed schools) only need that
one row, so they are answered with array expressions on the wide row - no
explode, no window, no shuffle. The list is exploded to one row per slot only
when a job really needs long data.

Repeated rows of a student (a re-sent batch) are exact copies, so removing
duplicate rows leaves one row per student. The projected rows are dealt out by
``student_id`` and sorted there, and the first of equal rows stays. Copies are few,
so looking for them before the shuffle would only fill the memory of the tasks
that read the files, and hash tables after it would hold nearly every row twice;
what is grouped or joined by student afterwards needs
no further shuffle. Callers filter and project first so the shuffle carries
only the rows and columns they need. Where many jobs follow each other, the students
are stored once with :func:`one_row_each`, and the jobs need not look for copies.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from choicelab.functions.columns import non_blank
from choicelab.sources.tables import N_SLOTS

RANK_BASES = ("slot", "complete", "has_school")

CODE_COLS = [f"school_code_{k}" for k in range(1, N_SLOTS + 1)]
PROGRAM_COLS = [f"program_{k}" for k in range(1, N_SLOTS + 1)]
LIST_COLS = CODE_COLS + PROGRAM_COLS

# Metadata of the student_id column in tables that have no copies of students.
NO_COPIES = "no_copies"


def distinct_students(applicants: DataFrame, columns: Sequence[str] | None = None, by_hash: bool = False) -> DataFrame:
    """One row per student keeping ``columns`` (all columns when None).

    Rows of one ``student_id`` are copies, so dropping duplicate rows of the
    projection leaves exactly one row per student. ``by_hash`` finds them in hash
    tables instead of by sorting, for reports that only count students.
    """
    if columns is not None:
        keep = ["student_id"] + [c for c in columns if c != "student_id"]
        applicants = applicants.select(*keep)
    return _without_copies(applicants, by_hash)


def _without_copies(rows: DataFrame, by_hash: bool = False) -> DataFrame:
    """Drop copies of a student's row; a stream then keeps no more than the student's id as state."""
    if rows.schema["student_id"].metadata.get(NO_COPIES):
        return rows
    if rows.isStreaming:
        return rows.dropDuplicates(["student_id"])
    if by_hash:
        return rows.repartition("student_id").distinct()
    # The student comes first, as that alone settles nearly every comparison of the sort.
    equal = Window.partitionBy("student_id", *[c for c in rows.columns if c != "student_id"]).orderBy("student_id")
    return rows.repartition("student_id").withColumn("_copy", F.row_number().over(equal)).where("_copy = 1").drop("_copy")


def repeated_students(applicants: DataFrame) -> DataFrame:
    """The ids that stand on more than one row."""
    return (applicants.select("student_id").repartition("student_id").groupBy("student_id")
            .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).select("student_id"))


def one_row_each(applicants: DataFrame, repeated: DataFrame) -> DataFrame:
    """The applicants without copies, marked as such, also when stored and read back.

    ``repeated`` comes from :func:`repeated_students`. As a stored table its
    size is known, so it is broadcast while it is small, and then only the
    rows of repeated students are shuffled.
    """
    single = applicants.join(repeated, "student_id", "left_anti")
    copied = applicants.join(repeated, "student_id", "left_semi")
    return single.unionByName(_without_copies(copied)).withMetadata("student_id", {NO_COPIES: True})


def slot_entries(n_slots: int = N_SLOTS) -> Column:
    """Array of (slot, school_code, program) structs, one per slot, in rank order."""
    return F.array(*[
        F.struct(F.lit(k).alias("slot"),
                 F.col(f"school_code_{k}").alias("school_code"),
                 F.col(f"program_{k}").alias("program"))
        for k in range(1, n_slots + 1)])


def is_complete(entry: Column) -> Column:
    """A complete entry names a school and a non-blank program."""
    return entry["school_code"].isNotNull() & non_blank(entry["program"])


def is_school(entry: Column) -> Column:
    return entry["school_code"].isNotNull()


def ranked_entries(basis: str = "slot", n_slots: int = N_SLOTS) -> Column:
    """The entries that count as positions under a placement basis.

    * ``slot``: all six slots, empty ones included (placement p is slot p)
    * ``complete``: entries with a school and a non-blank program
    * ``has_school``: entries that name a school, whatever their program
    """
    if basis not in RANK_BASES:
        raise ValueError(f"basis must be one of {RANK_BASES}, got {basis!r}")
    entries = slot_entries(n_slots)
    if basis == "complete":
        return F.filter(entries, is_complete)
    if basis == "has_school":
        return F.filter(entries, is_school)
    return entries


def placed_entry(basis: str = "slot", placement: str = "placement", n_slots: int = N_SLOTS) -> Column:
    """The entry at position ``placement`` under ``basis``; NULL when there is none.

    Placements outside 1..n_slots (NULL, the 99 sentinel, 0, 7, ...) give NULL.
    """
    p = F.col(placement)
    return F.when(p.between(1, n_slots), F.try_element_at(ranked_entries(basis, n_slots), p))


def first_school(n_slots: int = N_SLOTS) -> Column:
    """Code of the lowest-numbered slot that names a school."""
    return F.coalesce(*[F.col(f"school_code_{k}") for k in range(1, n_slots + 1)])


def first_school_entry(n_slots: int = N_SLOTS) -> Column:
    """The lowest-numbered entry that names a school (NULL if none)."""
    return F.try_element_at(F.filter(slot_entries(n_slots), is_school), F.lit(1))


def n_listed(n_slots: int = N_SLOTS) -> Column:
    """Number of slots that name a school."""
    return sum((F.col(f"school_code_{k}").isNotNull().cast("int") for k in range(1, n_slots + 1)),
               F.lit(0))


def ranked_choices(students: DataFrame, keep: Sequence[str] = ("score", "home_district", "placement"),
                   n_slots: int = N_SLOTS) -> DataFrame:
    """Wide lists to long: one row per student and slot 1..n, empty slots included.

    Columns: ``student_id``, ``keep``..., ``slot``, ``school_code``, ``program``.
    A single ``inline`` generator; no join and no shuffle.
    """
    return students.select("student_id", *keep, F.inline(slot_entries(n_slots)))


def admitted_choice(applicants: DataFrame, basis: str = "slot") -> DataFrame:
    """The entry each placed student was admitted to, one row per student.

    Columns: ``student_id, placement, slot, school_code, program, score``.
    ``slot`` is the entry's original slot number. Under ``slot`` an empty slot
    still gives a row.

    The placement is resolved on the wide row before de-duplication, so the
    shuffle on ``student_id`` carries only placed students and seven columns.
    """
    entry = placed_entry(basis)
    resolved = (applicants
                .where(F.col("placement").between(1, N_SLOTS))
                .select("student_id", "placement", "score", entry.alias("e"))
                .where(F.col("e").isNotNull()))
    resolved = resolved.select("student_id", "placement", F.col("e.slot").alias("slot"),
                               F.col("e.school_code").alias("school_code"),
                               F.col("e.program").alias("program"), "score")
    return _without_copies(resolved)


def admitted_students(applicants: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Admitted students: placement p in 1..6 and slot p names a school.

    Columns: ``student_id, school_code, score`` and ``extra``; no others are shuffled.
    """
    resolved = (applicants.where(F.col("placement").between(1, N_SLOTS))
                .select("student_id", placed_entry("slot")["school_code"].alias("school_code"), "score", *extra)
                .where(F.col("school_code").isNotNull()))
    return _without_copies(resolved, by_hash=True)
